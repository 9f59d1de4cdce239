SELECT
    species_variety,
    nullif(corr(light_dli_accumulated, fresh_biomass_est), 'NaN') AS r_light_growth,
    nullif(corr(air_temp_internal, essential_oil_yield), 'NaN') AS r_temp_quality,
    nullif(corr(co2_level_ambient, relative_growth_rate), 'NaN') AS r_co2_speed,
    nullif(corr(nutrient_k_potassium, stomatal_conductance), 'NaN') AS r_k_stomata,
    count(*) AS sample_size,
    sample_size >= 100 AS significant,
    CASE WHEN abs(r_light_growth) > 0.8 THEN 'STRONG_LINK'
         WHEN abs(r_light_growth) > 0.5 THEN 'MODERATE_LINK'
         ELSE 'NO_LINK'
    END AS conclusion
FROM telemetry
WHERE data_integrity_flag = 0 AND event_ts > (SELECT max(event_ts) FROM telemetry) - INTERVAL 30 DAY
GROUP BY 1

SELECT
    date_trunc('hour', event_ts) AS hour_start, farm_id, rack_id, spectral_recipe_id,
    avg(light_dli_accumulated) AS avg_dli,
    avg(vapor_pressure_deficit) AS avg_vpd,
    avg(co2_level_ambient) AS avg_co2,
    avg(fresh_biomass_est) AS biomass_est_g,
    avg(relative_growth_rate) AS rgr,
    avg(chlorophyll_index_spad) AS chlorophyll_index,
    nullif(corr(light_intensity_ppfd, net_assimilation_rate), 'NaN') AS efficiency_correlation,
    avg(health_score) AS health_score_avg,
    max(tip_burn_risk) AS max_stress_risk
FROM telemetry
WHERE data_integrity_flag = 0
GROUP BY ALL

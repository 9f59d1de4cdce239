SELECT
    record_id,
    if(ref_ca_target + nutrient_ca_calcium + air_humidity + light_intensity_ppfd IS NULL, NULL, least(1,
        0.6 * if(ref_ca_target > 0, greatest(0, ref_ca_target - nutrient_ca_calcium) / ref_ca_target, 0)
        + 0.3 * if(air_humidity > 80, 1, 0.5) + 0.1 * if(light_intensity_ppfd > 600, 1, 0.3))) AS tip_burn,
    if(air_humidity + leaf_area_index_lai IS NULL, NULL,
        0.4 * if(air_humidity > 70, 0.5, 0.2)
        + 0.4 * if(leaf_area_index_lai > 0, least(1, leaf_area_index_lai / 4), 0.5)
        + 0.2 * (1 - health_score)) AS pest_risk,
    24 * energy_footprint_hourly * energy_price_kwh + 0.002 * (1 - water_recycled_rate / 100)
        + 0.115 * fresh_biomass_est AS daily_cost,
    6 * (1 - exp(-days_since_planting / 30)) * health_score * nutrient_solution_ec / 1.8 AS yield_kg_m2,
    if(air_temp_internal > 10 AND ref_sum_thermal_target + thermal_sum_accumulated IS NOT NULL,
        greatest(0, (ref_sum_thermal_target - thermal_sum_accumulated) / (air_temp_internal - 10)),
        NULL) AS days_to_target
FROM telemetry

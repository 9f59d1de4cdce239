SELECT
    species_variety, spectral_recipe_id, batch_id,
    min(event_ts) AS cycle_start,
    max(event_ts) AS last_update,
    last_update::DATE - cycle_start::DATE AS cycle_duration_days,
    max(fresh_biomass_est) AS final_biomass_g,
    avg(fresh_biomass_est) / nullif(cycle_duration_days, 0) AS daily_growth_rate_g,
    avg(health_score) AS avg_health_score,
    sum(light_dli_accumulated) AS total_light_integral_mol,
    sum(energy_footprint_hourly) AS total_energy_kwh,
    final_biomass_g / nullif(total_energy_kwh, 0) AS energy_efficiency_g_per_kwh,
    avg(essential_oil_yield) AS avg_oil_yield_pct,
    arg_max(quality_grade_prediction, (event_ts, record_id)) AS predicted_final_grade
FROM telemetry
WHERE data_integrity_flag = 0
GROUP BY 1, 2, 3

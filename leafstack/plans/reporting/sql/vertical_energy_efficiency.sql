SELECT
    date_trunc('hour', event_ts) AS hour_start, rack_id, level_index,
    sum(energy_footprint_hourly) AS energy_consumed_kwh,
    avg(fresh_biomass_est) AS avg_biomass_g,
    avg(air_temp_internal) AS avg_temp,
    avg(hvac_load_pct) AS hvac_effort_pct,
    energy_consumed_kwh / nullif(avg_biomass_g, 0) AS kwh_per_gram_biomass
FROM telemetry
WHERE data_integrity_flag = 0
GROUP BY 1, 2, 3

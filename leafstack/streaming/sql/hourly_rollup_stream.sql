SELECT
    date_trunc('hour', event_ts) AS hour_start, farm_id, rack_id, species_variety, count(*) AS readings,
    avg(air_temp_internal) AS avg_temp, max(air_temp_internal) AS max_temp, min(air_temp_internal) AS min_temp,
    avg(air_humidity) AS avg_humidity, sum(light_intensity_ppfd) AS total_par_light,
    avg(fresh_biomass_est) AS avg_biomass_est
FROM telemetry
WHERE data_integrity_flag = 0
GROUP BY ALL

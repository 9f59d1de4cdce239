SELECT
    count(*) AS records, min(event_ts) AS first_record, max(event_ts) AS last_record,
    count(DISTINCT zone_id) AS zones, count(DISTINCT rack_id) AS racks, count(DISTINCT batch_id) AS batches,
    avg(air_temp_internal) AS avg_temp, avg(air_humidity) AS avg_humidity, avg(co2_level_ambient) AS avg_co2,
    avg(water_ph) AS avg_ph, avg(nutrient_solution_ec) AS avg_ec,
    count(*) FILTER (ext_temp_nasa > 0) AS weather_records,
    100 * weather_records / nullif(records, 0) AS weather_coverage_pct
FROM telemetry

SELECT
    date_trunc('minute', event_ts) AS minute_start, farm_id, zone_id, sensor_type, count(*) AS readings,
    avg(reading_value) AS avg_value, min(reading_value) AS min_value, max(reading_value) AS max_value,
    stddev_pop(reading_value) AS std_value
FROM sensor_readings
GROUP BY ALL

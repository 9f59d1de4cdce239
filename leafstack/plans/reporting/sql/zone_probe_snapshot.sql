SELECT
    farm_id, zone_id, sensor_type, count(reading_value) AS readings,
    avg(reading_value) AS avg_value, min(reading_value) AS min_value, max(reading_value) AS max_value,
    stddev_pop(reading_value) AS std_value
FROM (SELECT DISTINCT * FROM sensor_readings)
WHERE event_ts > (SELECT max(event_ts) FROM sensor_readings) - INTERVAL 1 HOUR
GROUP BY ALL

SELECT DISTINCT
    reading_id, sensor_id, reading_value,
    list_filter([
        if(reading_value IS NULL, 'MISSING_VALUE', NULL),
        if(NOT CASE sensor_type
            WHEN 'temperature' THEN reading_value BETWEEN -10 AND 50
            WHEN 'humidity' THEN reading_value BETWEEN 0 AND 100
            WHEN 'co2' THEN reading_value BETWEEN 0 AND 5000
            WHEN 'ph' THEN reading_value BETWEEN 0 AND 14
        END, 'OUT_OF_RANGE', NULL),
        if(event_ts > received_at, 'FUTURE_TIME', NULL),
        if(known_sensor, NULL, 'UNKNOWN_SENSOR'),
        if(known_farm, NULL, 'UNKNOWN_FARM')
    ], lambda fault: fault IS NOT NULL) AS violations
FROM (
    SELECT
        *,
        sensor_id IN (SELECT sensor_id FROM sensors) AS known_sensor,
        farm_id IN (SELECT farm_id FROM sensors) AS known_farm
    FROM sensor_readings
)
WHERE len(violations) > 0

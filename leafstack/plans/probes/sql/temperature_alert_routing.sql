WITH levels(severity, threshold, below, channels) AS (
    VALUES ('critical', 32, 'Infinity'::DOUBLE, ['sms', 'email', 'slack']), ('warning', 28, 32, ['email', 'slack'])
)
SELECT DISTINCT
    reading_id, unnest(channels) AS channel, sensor_id, event_ts,
    severity, threshold::DOUBLE AS threshold, reading_value
FROM sensor_readings
JOIN levels ON reading_value >= threshold AND reading_value < below
WHERE sensor_type = 'temperature'

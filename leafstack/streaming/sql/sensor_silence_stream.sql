SELECT
    sensor_id, event_ts AS last_seen,
    lead(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS resumed_at,
    (epoch_us(coalesce(resumed_at, max(event_ts) OVER ())) - epoch_us(event_ts)) / 1e6 AS silent_seconds,
    silent_seconds > 600 AS alarm
FROM (SELECT DISTINCT sensor_id, event_ts FROM sensor_readings)
QUALIFY silent_seconds > 300

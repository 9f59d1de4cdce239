SELECT sensor_id, event_ts, reading_id, reading_value, count(*) OVER instant - 1 AS duplicates
FROM sensor_readings
WINDOW instant AS (PARTITION BY sensor_id, event_ts)
QUALIFY row_number() OVER (instant ORDER BY reading_id) = 1

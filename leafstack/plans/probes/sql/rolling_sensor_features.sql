WITH kept AS (
    FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY sensor_id, event_ts ORDER BY reading_id) = 1
)
SELECT
    sensor_id, event_ts, reading_value,
    avg(reading_value) OVER (probe ROWS 2 PRECEDING) AS avg_3_rows,
    avg(reading_value) OVER (probe RANGE INTERVAL 5 MINUTE PRECEDING) AS avg_5m,
    avg(reading_value) OVER (probe RANGE INTERVAL 15 MINUTE PRECEDING) AS avg_15m,
    avg(reading_value) OVER (probe RANGE INTERVAL 60 MINUTE PRECEDING) AS avg_1h,
    (reading_value - lag(reading_value) OVER probe)
        / ((epoch_us(event_ts) - epoch_us(lag(event_ts) OVER probe)) / 60e6) AS change_per_minute
FROM kept
WHERE reading_value IS NOT NULL
WINDOW probe AS (PARTITION BY sensor_id ORDER BY event_ts)

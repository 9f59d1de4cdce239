WITH kept AS (
    FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY sensor_id, event_ts ORDER BY reading_id) = 1
),
judged AS (
    SELECT kept.*, coalesce(CASE kept.sensor_type
        WHEN 'temperature' THEN abs(reading_value - target_value) > 5
        WHEN 'humidity' THEN abs(reading_value - target_value) > 15
        WHEN 'co2' THEN reading_value > 2000
    END, false) AS breach
    FROM kept LEFT JOIN sensors USING (sensor_id)
    WHERE reading_value IS NOT NULL
),
linked AS (
    SELECT *, lag(breach) OVER probe AND event_ts <= lag(event_ts) OVER probe + INTERVAL 300 SECOND AS goes_on
    FROM judged
    WINDOW probe AS (PARTITION BY sensor_id, sensor_type ORDER BY event_ts)
),
episodes AS (
    SELECT
        *, max(if(goes_on, NULL, event_ts)) OVER (PARTITION BY sensor_id, sensor_type ORDER BY event_ts) AS started_at
    FROM linked
    WHERE breach
)
SELECT
    sensor_id, started_at,
    min(event_ts) FILTER (event_ts >= started_at + to_minutes(if(sensor_type = 'co2', 5, 10))) AS fired_at,
    max(event_ts) AS ended_at,
    sensor_type,
    if(sensor_type = 'co2', 'critical', 'warning') AS severity,
    count(*) AS readings,
    max(reading_value) AS peak_value
FROM episodes
GROUP BY sensor_id, sensor_type, started_at
HAVING fired_at IS NOT NULL

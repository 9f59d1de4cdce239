WITH marked AS (
    SELECT
        sensor_id, metadata.alert_type AS alert_type, raised_at,
        lag(raised_at) OVER (PARTITION BY sensor_id, alert_type ORDER BY raised_at) AS previous,
        if(raised_at < previous + INTERVAL 300 SECOND, 0, 1) AS opens
    FROM alerts
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY sensor_id, alert_type ORDER BY raised_at) AS burst FROM marked)
SELECT
    sensor_id, alert_type,
    min(raised_at) AS first_occurrence, max(raised_at) AS last_occurrence, count(*) AS alert_count
FROM numbered
GROUP BY sensor_id, alert_type, burst

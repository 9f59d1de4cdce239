SELECT
    date_trunc('hour', raised_at) AS hour_start,
    count(*) AS alert_count,
    count(*) FILTER (severity = 'CRITICAL') AS critical_count,
    count(*) FILTER (severity = 'HIGH') AS high_count,
    avg(metadata.criticality_score) AS avg_criticality
FROM alerts
WHERE raised_at >= (SELECT max(raised_at) FROM alerts) - INTERVAL 168 HOUR
GROUP BY ALL

SELECT
    date_trunc('hour', event_ts) AS hour_start,
    count(*) FILTER (quality_grade_prediction = 'Premium') AS premium,
    count(*) FILTER (quality_grade_prediction = 'Standard') AS standard,
    count(*) FILTER (quality_grade_prediction = 'Rejet') AS rejet,
    avg(predicted_yield_kg_m2) AS avg_yield,
    avg(health_score) AS avg_health,
    avg(100 * anomaly_confidence_score) AS anomaly_pct,
    avg(module_integrity_score) AS avg_integrity
FROM telemetry
WHERE event_ts >= (SELECT max(event_ts) FROM telemetry) - INTERVAL 7 DAY
GROUP BY ALL

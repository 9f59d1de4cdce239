SELECT
    batch_id,
    row_number() OVER (ORDER BY max(event_ts) DESC, batch_id) AS list_position,
    max(event_ts) AS last_update,
    avg(predicted_yield_kg_m2) AS yield_pred,
    avg(health_score) AS health,
    avg(anomaly_confidence_score) AS anomaly,
    arg_max(quality_grade_prediction, (event_ts, record_id)) AS quality
FROM telemetry
WHERE batch_id IS NOT NULL AND event_ts >= (SELECT max(event_ts) FROM telemetry) - INTERVAL 24 HOUR
GROUP BY batch_id
QUALIFY list_position <= 10

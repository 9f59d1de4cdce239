WITH last_day AS (
    SELECT *, max(event_ts) OVER () AS latest, predicted_yield_kg_m2 > 0 AS predicted
    FROM telemetry
    QUALIFY event_ts >= latest - INTERVAL 24 HOUR
)
SELECT
    count(*) FILTER (predicted) AS yield_predictions,
    count(*) FILTER (predicted AND event_ts::DATE = latest::DATE) AS predictions_today,
    avg(predicted_yield_kg_m2) AS avg_yield,
    max(predicted_yield_kg_m2) AS max_yield,
    100 - 100 * stddev_pop(predicted_yield_kg_m2) FILTER (predicted)
        / avg(predicted_yield_kg_m2) FILTER (predicted) AS yield_precision,
    100 * count(*) FILTER (quality_grade_prediction = 'Premium') / nullif(count(*), 0) AS premium_pct,
    100 * count(*) FILTER (quality_grade_prediction = 'Standard') / nullif(count(*), 0) AS standard_pct,
    100 * count(*) FILTER (quality_grade_prediction = 'Rejet') / nullif(count(*), 0) AS reject_pct,
    avg(health_score) AS avg_health,
    avg(100 * anomaly_confidence_score) AS anomaly_pct,
    avg(module_integrity_score) AS avg_integrity,
    avg(maintenance_urgency_score) AS avg_urgency,
    avg(100 * source_reliability_score) AS reliability_pct,
    avg(predicted_energy_need_24h) FILTER (event_ts >= latest - INTERVAL 1 HOUR) AS energy_need_kwh
FROM last_day

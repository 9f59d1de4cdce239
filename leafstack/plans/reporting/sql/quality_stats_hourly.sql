SELECT
    date_trunc('hour', predicted_at) AS hour_start,
    count(*) FILTER (predicted_grade = 'PREMIUM') AS premium_count,
    count(*) FILTER (predicted_grade = 'STANDARD') AS standard_count,
    count(*) FILTER (predicted_grade = 'REJECT') AS reject_count,
    count(*) AS total_classifications,
    100 * premium_count / total_classifications AS premium_rate_pct,
    avg(confidence) AS avg_confidence
FROM (SELECT DISTINCT * FROM ml_predictions)
WHERE prediction_type = 'quality_grade'
    AND predicted_at > (SELECT max(predicted_at) FROM ml_predictions) - INTERVAL 24 HOUR
GROUP BY 1

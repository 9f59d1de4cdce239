SELECT
    prediction_id, model_name, model_version, batch_id,
    prediction_value AS predicted_yield_g,
    count(actual) OVER model AS calibration_pairs,
    greatest(0, prediction_value + coalesce(avg(actual - prediction_value) OVER model, 0)) AS calibrated_yield_g
FROM (SELECT DISTINCT * FROM ml_predictions)
LEFT JOIN (SELECT batch_id, avg(actual_yield_g) AS actual FROM harvests GROUP BY 1) USING (batch_id)
WHERE prediction_type = 'yield_g' AND prediction_value IS NOT NULL
WINDOW model AS (PARTITION BY model_name, model_version)
QUALIFY actual IS NULL

SELECT
    zone_id, batch_id,
    max(predicted_at) AS last_prediction_time,
    arg_max(prediction_value, (predicted_at, prediction_id)) AS latest_yield_prediction,
    arg_max(confidence, (predicted_at, prediction_id)) AS latest_confidence,
    count(DISTINCT prediction_id) AS total_predictions,
    coalesce(latest_yield_prediction < 40, false) AS below_target
FROM ml_predictions
WHERE prediction_type = 'yield_g' AND predicted_at > (SELECT max(predicted_at) FROM ml_predictions) - INTERVAL 7 DAY
GROUP BY 1, 2

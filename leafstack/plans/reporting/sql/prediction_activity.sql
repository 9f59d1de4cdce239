WITH inputs AS (
    SELECT DISTINCT
        prediction_id, model_name,
        try_cast(features_json AS JSON) ->> 'temperature' AS temperature,
        try_cast(features_json AS JSON) ->> 'humidity' AS humidity
    FROM ml_predictions
    WHERE predicted_at >= (SELECT max(predicted_at) FROM ml_predictions) - INTERVAL 24 HOUR
)
SELECT
    model_name, count(*) AS predictions,
    avg(try_cast(temperature AS DOUBLE)) AS avg_temperature,
    avg(try_cast(humidity AS DOUBLE)) AS avg_humidity
FROM inputs
GROUP BY ALL

WITH states AS (
    SELECT 'YIELD_LOW' AS alert_name, batch_id AS subject_id, predicted_at AS instant,
        arg_max(prediction_value, prediction_id) < 40 AS breached, (SELECT max(predicted_at) FROM ml_predictions) AS latest
    FROM ml_predictions
    WHERE prediction_type = 'yield_g' AND prediction_value IS NOT NULL AND batch_id IS NOT NULL
    GROUP BY 2, 3
    UNION
    SELECT 'QUALITY_DECLINING', rack_id, event_ts,
        0.9 * avg(health_score) OVER (rack RANGE to_microseconds(604799999999) PRECEDING)
            - avg(health_score) OVER (rack RANGE to_microseconds(86399999999) PRECEDING) > 1e-9,
        (SELECT max(event_ts) FROM telemetry)
    FROM telemetry
    WHERE data_integrity_flag = 0 AND health_score IS NOT NULL AND rack_id IS NOT NULL
    WINDOW rack AS (PARTITION BY rack_id ORDER BY event_ts)
),
ended AS (
    SELECT *, min(if(breached, NULL, instant)) OVER (PARTITION BY alert_name, subject_id ORDER BY instant DESC) AS resolved_at
    FROM states
)
SELECT alert_name, subject_id, min(instant) AS started_at, started_at + INTERVAL 1 HOUR AS fired_at, resolved_at,
    count(*) AS breaches
FROM ended
WHERE breached
GROUP BY alert_name, subject_id, resolved_at, latest
HAVING coalesce(resolved_at, latest) >= min(instant) + INTERVAL 1 HOUR

WITH runs AS (
    SELECT
        landed_at, file_id, try_cast(file_text AS JSON) AS doc, unnest(['accuracy', 'f1', 'rmse', 'r2']) AS metric
    FROM landing_files WHERE folder = 'model_metrics'
),
ends AS (
    SELECT
        doc ->> 'model_name' AS model_name, metric,
        first(try_cast(doc ->> metric AS DOUBLE) ORDER BY landed_at, file_id) AS baseline_value,
        last(try_cast(doc ->> metric AS DOUBLE) ORDER BY landed_at, file_id) AS current_value
    FROM runs
    WHERE model_name IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    *,
    abs(current_value - baseline_value) / nullif(baseline_value, 0) AS drift,
    coalesce(round(drift, 9) > 0.05, false) AS drifted,
    metric = 'accuracy' AND round(baseline_value - current_value, 9) > 0.05 AS accuracy_dropped,
    bool_or(drifted AND metric != 'f1') OVER (PARTITION BY model_name) AS retrain
FROM ends
WHERE baseline_value IS NOT NULL AND current_value IS NOT NULL

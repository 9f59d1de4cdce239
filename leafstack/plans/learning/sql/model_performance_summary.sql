WITH runs AS (
    SELECT landed_at, (landed_at, file_id) AS turn, try_cast(file_text AS JSON) AS doc
    FROM landing_files WHERE folder = 'model_metrics'
)
SELECT
    doc ->> 'model_name' AS model_name,
    arg_max(doc ->> 'model_version', turn) AS current_version,
    arg_max(try_cast(doc ->> 'accuracy' AS DOUBLE), turn) AS current_accuracy,
    arg_max(try_cast(doc ->> 'r2' AS DOUBLE), turn) AS current_r2,
    arg_max(try_cast(doc ->> 'rmse' AS DOUBLE), turn) AS current_rmse,
    max(landed_at) AS last_training,
    coalesce(sum(try_cast(doc ->> 'training_samples' AS DOUBLE)), 0)::BIGINT AS total_samples_trained
FROM runs
WHERE model_name IS NOT NULL
GROUP BY 1

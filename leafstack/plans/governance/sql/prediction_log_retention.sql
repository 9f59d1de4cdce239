WITH runs AS (
    SELECT latest + to_days(days) AS run_at, latest + to_days(lag(days) OVER (ORDER BY days)) AS run_before
    FROM (SELECT max(predicted_at) AS latest FROM ml_predictions), (VALUES (0), (60), (330)) AS ahead(days)
),
judged AS (
    SELECT *, if(prediction_type = 'yield_g', INTERVAL 90 DAY, INTERVAL 1 YEAR) AS lifetime,
        predicted_at >= run_at - lifetime AS stays,
        coalesce(predicted_at >= run_before - lifetime, true) AS was_stored
    FROM ml_predictions, runs
)
SELECT run_at, prediction_type, (year(predicted_at) * 100 + month(predicted_at))::INT AS year_month,
    count(*) FILTER (was_stored AND NOT stays) AS deleted, count(*) FILTER (stays) AS kept,
    min(predicted_at) FILTER (stays) AS oldest_kept
FROM judged
GROUP BY ALL

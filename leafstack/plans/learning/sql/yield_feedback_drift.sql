WITH actuals AS (SELECT batch_id, avg(actual_yield_g) AS actual FROM harvests GROUP BY 1),
paired AS (
    SELECT *, prediction_value - actual AS miss, round(abs(miss) / nullif(abs(actual), 0), 9) AS share
    FROM (SELECT DISTINCT * FROM ml_predictions) JOIN actuals USING (batch_id)
    WHERE prediction_type = 'yield_g' AND miss IS NOT NULL
)
SELECT
    model_name, model_version,
    count(*) AS pairs,
    count(*) FILTER (confidence > 0.75) AS confident_pairs,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    avg(miss) AS bias,
    if(min(actual) = max(actual), 0, 1 - sum(miss * miss) / regr_sxx(actual, actual)) AS r2,
    100 * avg(share) AS mape_pct,
    100 * count(*) FILTER (share <= 0.15) / nullif(count(share), 0) AS within_15_pct,
    coalesce(mae > 5 OR mape_pct > 20, false) AS drifted,
    drifted AND pairs >= 100 AS retrain,
    coalesce(mape_pct > 15, false) AS review
FROM paired
GROUP BY 1, 2

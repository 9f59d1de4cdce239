WITH answers AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM external_fetches WHERE success AND source_name = 'air_quality'
),
limits(parameter, good, moderate, poor) AS (
    VALUES ('pm25', 15, 35, 55), ('pm10', 45, 75, 100), ('no2', 40, 100, 200), ('o3', 60, 100, 140)
),
results AS (
    SELECT fetch_id, result ->> 'parameter' AS parameter, try_cast(result ->> 'value' AS DOUBLE) AS amount
    FROM (SELECT fetch_id, unnest(doc -> '$.results[*]') AS result FROM answers)
),
rated AS (
    SELECT
        fetch_id, parameter, count(*) AS measurements,
        avg(amount) AS avg_value, min(amount) AS min_value, max(amount) AS max_value,
        1 + (round(avg_value, 9) > good)::INT + (round(avg_value, 9) > moderate)::INT
            + (round(avg_value, 9) > poor)::INT AS rating
    FROM results LEFT JOIN limits USING (parameter)
    WHERE parameter != '' AND amount IS NOT NULL
    GROUP BY fetch_id, parameter, good, moderate, poor
)
SELECT
    * EXCLUDE (rating),
    coalesce(['good', 'moderate', 'poor', 'very_poor'][rating], 'unknown') AS quality,
    ['good', 'moderate', 'poor', 'very_poor'][coalesce(max(rating) OVER (PARTITION BY fetch_id), 1)] AS overall_quality
FROM rated

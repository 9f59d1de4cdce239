WITH answers AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM external_fetches WHERE success AND source_name = 'grid_carbon'
),
zones AS (
    SELECT fetch_id, grid_zone, try_cast(doc -> 'zones' -> grid_zone ->> 'carbonIntensity' AS DOUBLE) AS intensity
    FROM (SELECT *, unnest(json_keys(doc, 'zones')) AS grid_zone FROM answers)
)
SELECT
    *,
    CASE WHEN intensity < 100 THEN 'LOW' WHEN intensity < 300 THEN 'MODERATE' ELSE 'HIGH' END AS band,
    intensity > 500 AS consider_storage,
    avg(intensity) OVER (PARTITION BY fetch_id) AS average_intensity,
    first_value(grid_zone) OVER (PARTITION BY fetch_id ORDER BY intensity, grid_zone) AS lowest_zone,
    first_value(grid_zone) OVER (PARTITION BY fetch_id ORDER BY intensity DESC, grid_zone) AS highest_zone
FROM zones
WHERE intensity != 0

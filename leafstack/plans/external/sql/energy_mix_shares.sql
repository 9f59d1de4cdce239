WITH answers AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM external_fetches WHERE success AND source_name = 'grid_mix'
),
outputs AS (
    SELECT fetch_id, plant ->> 'production_type' AS kind, try_cast(plant ->> '$.values[#-1].value' AS DOUBLE) AS mw
    FROM (SELECT fetch_id, unnest(doc -> '$.actual_generations_per_production_type[*]') AS plant FROM answers)
),
totals AS (
    SELECT
        fetch_id, sum(mw) AS total,
        sum(mw) FILTER (kind IN ('WIND', 'SOLAR', 'HYDRAULIC', 'BIOENERGY')) AS renewable,
        sum(mw) FILTER (kind = 'NUCLEAR') AS nuclear,
        sum(mw) FILTER (kind IN ('GAS', 'COAL', 'OIL')) AS fossil
    FROM outputs
    GROUP BY 1
    HAVING total > 0
)
SELECT
    fetch_id, subject_id AS region, coalesce(total, 0) AS total_mw,
    coalesce(100 * renewable / total, 0) AS renewable_pct,
    coalesce(100 * nuclear / total, 0) AS nuclear_pct,
    coalesce(100 * fossil / total, 0) AS fossil_pct
FROM answers LEFT JOIN totals USING (fetch_id)
WHERE json_type(doc) = 'OBJECT'

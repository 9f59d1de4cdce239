WITH newest AS (
    SELECT *, recipe_type = 'optimal' AS tuned, recipe_type = 'initial' AS untuned
    FROM plant_recipes
    QUALIFY row_number() OVER (
        PARTITION BY recipe_id, species_variety, growth_stage ORDER BY recipe_version DESC, recipe_row_id DESC) = 1
)
SELECT
    species_variety, count(*) AS recipes, count(*) FILTER (tuned) AS optimal_recipes, count(DISTINCT author) AS authors,
    avg(optimization_score) FILTER (untuned) AS initial_score,
    avg(optimization_score) FILTER (tuned) AS optimal_score,
    avg(target_temp_day) FILTER (tuned) - avg(target_temp_day) FILTER (untuned) AS temp_shift,
    avg(target_ec) FILTER (tuned) - avg(target_ec) FILTER (untuned) AS ec_shift,
    avg(target_dli) FILTER (tuned) - avg(target_dli) FILTER (untuned) AS dli_shift,
    coalesce(max(reports), 0) AS records,
    max(health) AS avg_health
FROM newest
LEFT JOIN (
    SELECT species_variety, count(*) AS reports, avg(health_score) AS health
    FROM telemetry WHERE data_integrity_flag = 0 GROUP BY 1
) USING (species_variety)
WHERE is_active = 1
GROUP BY 1

WITH newest AS (
    FROM plant_recipes
    QUALIFY row_number() OVER (
        PARTITION BY recipe_id, species_variety, growth_stage ORDER BY recipe_version DESC, recipe_row_id DESC) = 1
)
SELECT
    recipe_id, species_variety, growth_stage, recipe_version,
    species_variety || ' (' || recipe_type || ')' AS label,
    target_temp_day, target_ec,
    avg(target_temp_day) OVER (PARTITION BY growth_stage) AS stage_avg_temp,
    avg(target_ec) OVER (PARTITION BY growth_stage) AS stage_avg_ec,
    count(*) OVER (PARTITION BY recipe_type) AS type_recipes,
    avg(optimization_score) OVER (PARTITION BY recipe_type) AS type_avg_score
FROM newest
WHERE is_active = 1

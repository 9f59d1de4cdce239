WITH newest AS (
    FROM plant_recipes
    QUALIFY row_number() OVER (
        PARTITION BY recipe_id, species_variety, growth_stage ORDER BY recipe_version DESC, recipe_row_id DESC) = 1
)
SELECT recipe_id, species_variety, growth_stage, author, optimization_score,
    (rank() OVER (PARTITION BY growth_stage ORDER BY optimization_score DESC NULLS LAST))::INT AS score_rank,
    count(*) OVER (PARTITION BY author) AS author_recipes
FROM newest
WHERE is_active = 1

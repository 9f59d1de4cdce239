WITH recipes AS (
    FROM plant_recipes
    QUALIFY row_number() OVER (
        PARTITION BY species_variety, growth_stage ORDER BY recipe_version DESC, recipe_row_id DESC) = 1
)
SELECT
    sensors.farm_id, recipe_row_id, recipe_id,
    count(*) AS records,
    avg(air_temp_internal) AS avg_temp,
    target_temp_day AS optimal_temp,
    avg_temp / nullif(target_temp_day, 0) AS efficiency
FROM telemetry
JOIN sensors ON sensor_id = sensor_hardware_id
JOIN recipes ON recipes.species_variety = cultivar AND recipes.growth_stage = telemetry.growth_stage
GROUP BY 1, 2, 3, target_temp_day

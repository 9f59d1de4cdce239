WITH newest AS (
    FROM plant_recipes
    QUALIFY row_number() OVER (
        PARTITION BY recipe_id, species_variety, growth_stage ORDER BY recipe_version DESC, recipe_row_id DESC) = 1
),
in_force AS (
    FROM newest WHERE is_active = 1
    QUALIFY row_number() OVER (PARTITION BY species_variety, growth_stage ORDER BY recipe_id) = 1
),
compared AS (
    SELECT
        record_id, recipe_id,
        unnest(['temperature', 'humidity']) AS parameter,
        unnest([air_temp_internal, air_humidity]) AS current_value,
        unnest([target_temp_night, target_humidity_min]) AS low,
        unnest([target_temp_day, target_humidity_max]) AS high
    FROM telemetry JOIN in_force USING (species_variety, growth_stage)
    WHERE data_integrity_flag = 0
)
SELECT
    record_id, parameter, recipe_id,
    CASE WHEN current_value < low THEN 'increase' WHEN current_value > high THEN 'decrease' END AS action,
    current_value,
    if(action = 'increase', low, high) AS target_value
FROM compared
WHERE action IS NOT NULL

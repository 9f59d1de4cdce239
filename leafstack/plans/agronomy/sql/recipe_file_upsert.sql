WITH store AS (
    FROM plant_recipes
    QUALIFY row_number() OVER (PARTITION BY recipe_id ORDER BY recipe_version DESC, recipe_row_id DESC) = 1
),
files AS (
    SELECT *, try_cast(file_text AS JSON) AS doc, if(json_type(doc) = 'ARRAY', doc -> '$[*]', [doc]) AS records
    FROM landing_files WHERE folder = 'recipes'
),
records AS (SELECT landed_at, file_id, generate_subscripts(records, 1) AS place, unnest(records) AS record FROM files),
changes AS (
    SELECT
        record ->> 'recipe_id' AS recipe_id,
        arg_max(record ->> 'species_variety', turn) AS species_variety,
        arg_max(record ->> 'growth_stage', turn) AS growth_stage,
        arg_max(try_cast(record ->> 'target_temp_day' AS DOUBLE), turn) AS target_temp_day,
        arg_max(try_cast(record ->> 'target_ec' AS DOUBLE), turn) AS target_ec,
        arg_max(try_cast(record ->> 'target_ph' AS DOUBLE), turn) AS target_ph,
        arg_max(try_cast(record ->> 'target_dli' AS DOUBLE), turn) AS target_dli,
        max(landed_at) AS updated_at
    FROM (SELECT *, (landed_at, file_id, place) AS turn FROM records)
    WHERE recipe_id IS NOT NULL
    GROUP BY 1
)
SELECT
    recipe_id,
    coalesce(changes.species_variety, store.species_variety, 'Basil') AS species_variety,
    coalesce(changes.growth_stage, store.growth_stage, 'Unknown') AS growth_stage,
    coalesce(changes.target_temp_day, if(recipe_row_id IS NULL, 0, store.target_temp_day)) AS target_temp_day,
    coalesce(changes.target_ec, if(recipe_row_id IS NULL, 0, store.target_ec)) AS target_ec,
    coalesce(changes.target_ph, if(recipe_row_id IS NULL, 0, store.target_ph)) AS target_ph,
    coalesce(changes.target_dli, if(recipe_row_id IS NULL, 0, store.target_dli)) AS target_dli,
    CASE WHEN recipe_row_id IS NULL THEN 'INSERTED' WHEN updated_at IS NULL THEN 'KEPT' ELSE 'UPDATED'
    END AS change_kind,
    updated_at
FROM store FULL JOIN changes USING (recipe_id)

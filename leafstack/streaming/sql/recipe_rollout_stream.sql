WITH store AS (
    FROM plant_recipes
    QUALIFY row_number() OVER (PARTITION BY recipe_id ORDER BY recipe_version DESC, recipe_row_id DESC) = 1
),
files AS (
    SELECT *, try_cast(file_text AS JSON) AS doc, if(json_type(doc) = 'ARRAY', doc -> '$[*]', [doc]) AS records
    FROM landing_files WHERE folder = 'recipes'
),
records AS (SELECT landed_at, file_id, generate_subscripts(records, 1) AS place, unnest(records) AS record FROM files),
messages AS (SELECT *, try_cast(payload AS JSON) AS doc FROM raw_messages WHERE topic = 'edge.raw'),
changes AS (
    SELECT
        message_id, record ->> 'recipe_id' AS recipe_id,
        arg_max(record ->> 'species_variety', turn) AS variety,
        arg_max(record ->> 'growth_stage', turn) AS stage,
        arg_max(try_cast(record ->> 'target_temp_day' AS DOUBLE), turn) AS new_temp,
        arg_max(try_cast(record ->> 'target_ph' AS DOUBLE), turn) AS new_ph,
        max(landed_at) AS recipe_updated_at
    FROM (SELECT *, (landed_at, file_id, place) AS turn FROM records) JOIN messages ON landed_at <= received_at
    WHERE recipe_id IS NOT NULL
    GROUP BY 1, 2
),
seen AS (
    SELECT
        message_id, recipe_id, recipe_updated_at,
        coalesce(variety, species_variety, 'Basil') AS variety, coalesce(stage, growth_stage, 'Unknown') AS stage,
        coalesce(new_temp, if(recipe_row_id IS NULL, 0, target_temp_day)) AS target_temp_day,
        coalesce(new_ph, if(recipe_row_id IS NULL, 0, target_ph)) AS target_ph
    FROM (SELECT message_id, store.* FROM messages, store) FULL JOIN changes USING (message_id, recipe_id)
),
scored AS (
    SELECT
        *, try_cast(doc ->> 'air_temp_internal' AS DOUBLE) AS t, try_cast(doc ->> 'water_ph' AS DOUBLE) AS ph,
        1 - coalesce(try_cast(doc ->> 'air_humidity' AS DOUBLE), 60) / 100 AS dryness,
        round(0.6108 * exp(17.27 * coalesce(t, 25) / (coalesce(t, 25) + 237.3)) * dryness, 3) AS vpd
    FROM messages JOIN seen USING (message_id)
    WHERE variety = (doc ->> 'species_variety') AND stage = (doc ->> 'growth_stage')
    QUALIFY recipe_id = min(recipe_id) OVER (PARTITION BY message_id)
)
SELECT
    message_id, recipe_id, recipe_updated_at, target_temp_day, target_ph,
    t - target_temp_day AS temp_deviation, ph - target_ph AS ph_deviation,
    round(100 - 2 * abs(temp_deviation) - 10 * abs(ph_deviation) - 5 * abs(vpd - 1), 6) AS health_score,
    coalesce(health_score < 80 OR ph < 5.5 OR ph > 7 OR (doc ->> 'drift_type') IS NOT NULL, false) AS has_anomaly
FROM scored

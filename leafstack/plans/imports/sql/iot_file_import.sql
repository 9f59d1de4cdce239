WITH files AS (
    SELECT *, try_cast(file_text AS JSON) AS doc, if(json_type(doc) = 'ARRAY', doc -> '$[*]', [doc]) AS records
    FROM landing_files WHERE folder IN ('led_spectrum', 'nutrient_data')
),
records AS (
    SELECT
        file_id, record_no, folder,
        coalesce(date_trunc('second', try_cast(record ->> 'timestamp' AS TIMESTAMPTZ)), to_timestamp(0)) AS event_ts,
        record
    FROM (SELECT *, generate_subscripts(records, 1) AS record_no, unnest(records) AS record FROM files)
    WHERE json_type(record) = 'OBJECT'
)
SELECT
    * EXCLUDE (record),
    regexp_replace(coalesce(record ->> 'farm_id', ''), '[\t\r\n]', ' ', 'g') AS farm_id,
    regexp_replace(coalesce(record ->> 'rack_id', ''), '[\t\r\n]', ' ', 'g') AS rack_id,
    regexp_replace(coalesce(record ->> 'level_id', record ->> 'level_index', ''), '[\t\r\n]', ' ', 'g') AS level_id,
    regexp_replace(coalesce(record ->> 'spectral_recipe_id', ''), '[\t\r\n]', ' ', 'g') AS spectral_recipe_id,
    coalesce(try_cast(record ->> 'light_intensity_ppfd' AS DOUBLE), 0) AS light_intensity_ppfd,
    coalesce(try_cast(record ->> 'light_ratio_red_blue' AS DOUBLE), 0) AS light_ratio_red_blue
FROM records WHERE folder = 'led_spectrum'
UNION ALL BY NAME
SELECT
    * EXCLUDE (record),
    regexp_replace(coalesce(record ->> 'zone_id', ''), '[\t\r\n]', ' ', 'g') AS zone_id,
    regexp_replace(coalesce(record ->> 'tank_id', ''), '[\t\r\n]', ' ', 'g') AS tank_id,
    coalesce(try_cast(record ->> 'nutrient_n_total' AS DOUBLE), 0) AS nutrient_n_total,
    coalesce(try_cast(record ->> 'nutrient_p_phosphorus' AS DOUBLE), 0) AS nutrient_p_phosphorus
FROM records WHERE folder = 'nutrient_data'

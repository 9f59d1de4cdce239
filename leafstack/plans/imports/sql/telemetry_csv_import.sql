WITH files AS (
    SELECT *, list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda line: line != '') AS lines
    FROM landing_files WHERE folder = 'telemetry_csv'
),
split AS (
    SELECT file_id, folder, landed_at, place, [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM (SELECT *, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM files)
),
typed AS (
    SELECT
        *,
        [if(trim(field) NOT IN ('', 'nan'), trim(field), 'UNKNOWN') FOR field IN list_resize(fields, 11)] AS texts,
        [coalesce(try_cast(regexp_extract(field, '^[-+]?[\d.]+$') AS DOUBLE), 0)
            FOR field IN list_resize(fields, 82)] AS numbers
    FROM split
)
SELECT
    file_id, place AS line_no, date_trunc('second', try_cast(fields[1] AS TIMESTAMPTZ)) AS event_ts,
    texts[2] AS farm_id, texts[3] AS greenhouse_id, texts[6] AS zone_id, texts[7] AS rack_id, texts[9] AS sensor_id,
    texts[10] AS batch_id, texts[11] AS plant_species, trunc(numbers[8])::INT AS level_index,
    numbers[4] AS latitude, numbers[5] AS longitude, numbers[12] AS plant_age_days, numbers[14] AS air_temp_internal,
    numbers[15] AS water_temp, numbers[16] AS air_humidity, numbers[17] AS co2_level_ambient,
    numbers[18] AS light_intensity_ppfd, numbers[19] AS water_ph, numbers[20] AS nutrient_solution_ec,
    numbers[31] AS nutrient_n_total, numbers[32] AS nutrient_p_phosphorus, numbers[33] AS nutrient_k_potassium,
    numbers[60] AS light_dli_accumulated, numbers[82] AS ext_temp_nasa
FROM typed

WITH files AS (
    SELECT *, list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda line: line != '') AS lines
    FROM landing_files WHERE folder = 'climate_archive'
),
split AS (
    SELECT file_id, folder, landed_at, place, [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM (SELECT *, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM files)
),
records AS (
    SELECT
        line.file_id, line.folder, line.landed_at, line.place - 1 AS line_no,
        map(header.fields, [nullif(line.fields[i], '') FOR i IN range(1, len(header.fields) + 1)]) AS record
    FROM split AS line JOIN split AS header ON header.file_id = line.file_id AND header.place = 1 AND line.place > 1
),
measured AS (
    SELECT
        *,
        [try_cast(regexp_extract(record[name], '^[-+]?[\d.]+$') AS DOUBLE)
            FOR name IN ['temp_c', 'relative_humidity_%', 'dewpoint']] AS numbers
    FROM records
)
SELECT
    file_id, line_no,
    coalesce(try_strptime(record['date'] || record['time'], '%Y%m%d%H:%M:%S')::TIMESTAMPTZ, landed_at) AS event_ts,
    'ARCHIVE-' || record['container'] AS farm_id,
    printf('R%02d', try_cast(record['bay'] AS BIGINT) % 100) AS rack_id,
    'BAY-' || record['bay'] || '-' || upper(record['placement']) AS module_id,
    'REP-' || record['rep'] AS batch_id,
    upper(record['crop'][1]) || lower(record['crop'][2:]) AS species_variety,
    CASE record['placement'] WHEN 'mid' THEN 2 WHEN 'top' THEN 3 ELSE 1 END AS level_index,
    if(numbers[1] < 50, nullif(numbers[1], 0), NULL) AS air_temp_internal,
    numbers[2] AS air_humidity,
    numbers[3] AS dew_point,
    0.6108 * exp(17.27 * air_temp_internal / (air_temp_internal + 237.3))
        * (1 - air_humidity / 100) AS vapor_pressure_deficit
FROM measured

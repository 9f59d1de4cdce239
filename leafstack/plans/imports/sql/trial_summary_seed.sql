WITH files AS (
    SELECT *, list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda line: line != '') AS lines
    FROM landing_files WHERE folder IN ('trial_plants', 'trial_meta')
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
trials AS (
    SELECT
        record['container'] AS container, record['crop'] AS crop,
        count(DISTINCT record['date']) AS crop_cycle_days,
        count(DISTINCT record['plant']) AS plant_count,
        avg(try_cast(regexp_extract(record['harvest_fresh_mass_g'], '^[-+]?[\d.]+$') AS DOUBLE)) AS fresh_weight_g,
        avg(try_cast(regexp_extract(record['harvest_dry_mass_g'], '^[-+]?[\d.]+$') AS DOUBLE)) AS dry_weight_g,
        min(try_strptime(record['date'], '%Y-%m-%d'))::DATE AS experiment_date
    FROM records WHERE folder = 'trial_plants'
    GROUP BY ALL
),
setups AS (
    SELECT record['container'] AS container, record['bay'] AS bay, record['res_design'] AS res_design
    FROM records WHERE folder = 'trial_meta'
    QUALIFY row_number() OVER (PARTITION BY container ORDER BY file_id, line_no) = 1
)
SELECT * FROM trials LEFT JOIN setups USING (container)

WITH files AS (
    SELECT *, list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda line: line != '') AS lines
    FROM landing_files WHERE folder IN ('leaf_traits', 'gas_dark', 'gas_light')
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
measures(folder, field, measure, factor) AS (
    VALUES
        ('leaf_traits', 'amass', 'fresh_biomass_est', 1000),
        ('leaf_traits', 'rmass', 'dry_biomass_est', 1000),
        ('leaf_traits', 'area', 'leaf_area_index_lai', 0.1),
        ('leaf_traits', 'leafn', 'nutrient_n_total', 100),
        ('leaf_traits', 'leafc', 'chlorophyll_index_spad', 1.2),
        ('gas_dark', 'gsw', 'stomatal_conductance', 1),
        ('gas_dark', 'E_apparent', 'transpiration', 1),
        ('gas_light', 'gsw', 'stomatal_conductance', 1),
        ('gas_light', 'E_apparent', 'transpiration', 1),
        ('gas_light', 'ETR', 'net_photosynthesis', 1)
)
SELECT
    file_id, line_no, measure, folder, record['sample'] AS sample_id,
    factor * try_cast(regexp_extract(record[field], '^[-+]?[\d.]+$') AS DOUBLE) AS measure_value
FROM records JOIN measures USING (folder)
WHERE measure_value IS NOT NULL

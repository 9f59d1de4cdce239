WITH files AS (
    SELECT *, list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda line: line != '') AS lines
    FROM landing_files WHERE folder = 'sensory'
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
scores AS (
    SELECT *, try_cast(regexp_extract(record[heading], '^[-+]?[\d.]+$') AS DOUBLE) AS score
    FROM (SELECT *, generate_subscripts(map_keys(record), 1) AS place, unnest(map_keys(record)) AS heading FROM records)
    WHERE ends_with(heading, '_Aroma')
)
SELECT
    file_id, line_no, record['Sample_Name'] AS sample_name,
    avg(score) / 100 AS aroma_compounds_ratio,
    max(score) * 0.008 AS essential_oil_yield,
    try_cast(regexp_extract(record['Leaf_Thickness'], '^[-+]?[\d.]+$') AS DOUBLE) / 100 AS health_score,
    array_to_string(list(heading[:-7] ORDER BY coalesce(score, 0) DESC, place)[:3], ', ') AS flavor_profile
FROM scores
GROUP BY ALL

WITH files AS (
    SELECT *, list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda line: line != '') AS lines
    FROM landing_files WHERE folder = 'audit_export'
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
pads AS (
    SELECT
        unhex(string_agg(printf('%02x', xor(byte, 54)), '' ORDER BY place)) AS inner_pad,
        unhex(string_agg(printf('%02x', xor(byte, 92)), '' ORDER BY place)) AS outer_pad
    FROM (SELECT place, ascii('test-key'[place]) AS byte FROM range(1, 65) AS block(place))
),
canonical AS (
    SELECT
        *, [(entry.key, coalesce(entry.value, '')) FOR entry IN map_entries(record)] AS entries,
        array_to_string([
            if(unicode(letter) < 127, letter, printf('\u%04x', unicode(letter)))
            FOR letter IN string_split(to_json(map_from_entries(list_sort(entries)))::VARCHAR, '')], '') AS content
    FROM records
)
SELECT
    file_id, line_no, sha256(content) AS blockchain_hash,
    sha256(outer_pad || unhex(sha256(inner_pad || encode(
        concat('v1.0:', blockchain_hash, ':', record['timestamp'], ':', record['farm_id']))))) AS audit_trail_signature
FROM canonical, pads

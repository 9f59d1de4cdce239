WITH texts AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS raw FROM texts),
lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
        trim(raw, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS line
    FROM numbered),
-- One edit cannot touch both the first four and the last four characters of a line of ten.
ends AS (
    SELECT place, line, unnest([left(line, 4), right(line, 4)]) AS part FROM lines WHERE length(line) >= 10),
removed AS (
    SELECT place FROM lines WHERE line != '' QUALIFY place > min(place) OVER (PARTITION BY line)
    UNION
    SELECT b.place
    FROM ends a JOIN ends b ON a.part = b.part AND a.place < b.place
    WHERE CASE WHEN abs(length(a.line) - length(b.line)) <= 1 THEN levenshtein(a.line, b.line) = 1 END),
judged AS (SELECT *, place IN (FROM removed) AS goes FROM lines)
SELECT doc_id, count(raw) AS n_lines, count(*) FILTER (WHERE goes) AS n_lines_removed,
    if(count(raw) = 0, NULL, coalesce(string_agg(raw, chr(10) ORDER BY line_no) FILTER (WHERE NOT goes), '')) AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id

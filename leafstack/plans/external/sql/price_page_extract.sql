WITH sheets AS (
    SELECT *, regexp_matches(sheet, '(?i)^<table[^>]*class="[^"]*(cotation|prix|tableau)') AS marked
    FROM (
        SELECT fetch_id, subject_id, generate_subscripts(found, 1) AS sheet_no, unnest(found) AS sheet
        FROM (SELECT *, regexp_extract_all(body, '(?s)<table.*?</table>') AS found FROM external_fetches)
        WHERE success AND source_name = 'price_page'
    )
    QUALIFY marked = bool_or(marked) OVER (PARTITION BY fetch_id)
),
lines AS (
    SELECT fetch_id, subject_id, sheet_no, row_no, [
        trim(replace(replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '&nbsp;', chr(160)), '&amp;', '&'))
        FOR cell IN regexp_extract_all(markup, '(?s)<t[hd].*?</t[hd]>')] AS cells
    FROM (
        SELECT *, generate_subscripts(found, 1) AS row_no, unnest(found) AS markup
        FROM (SELECT *, regexp_extract_all(sheet, '(?s)<tr.*?</tr>') AS found FROM sheets)
    )
),
headers AS (
    SELECT fetch_id, sheet_no, row_no AS header_no, [
        CASE WHEN regexp_matches(cell, '(?i)variete|variety') THEN 'variety'
             WHEN cell ILIKE '%origine%' THEN 'origin'
             WHEN regexp_matches(cell, '(?i)marche|market') THEN 'market'
             WHEN cell ILIKE '%min%' THEN 'min'
             WHEN cell ILIKE '%max%' THEN 'max'
             WHEN regexp_matches(cell, '(?i)moy|avg') THEN 'avg'
        END FOR cell IN cells] AS headings
    FROM lines
    WHERE regexp_matches(array_to_string(cells, ' '), '(?i)prix|min')
    QUALIFY row_number() OVER (PARTITION BY fetch_id, sheet_no ORDER BY row_no) = 1
),
entries AS (
    SELECT
        *,
        [try_cast(replace(regexp_replace(cell, '[^\d.,]', '', 'g'), ',', '.') AS DOUBLE) FOR cell IN cells] AS prices,
        prices[list_position(headings, 'min')] AS price_min,
        prices[list_position(headings, 'max')] AS price_max,
        prices[list_position(headings, 'avg')] AS stated_avg
    FROM lines JOIN headers USING (fetch_id, sheet_no)
    WHERE row_no > header_no AND len(cells) >= 3
)
SELECT
    fetch_id,
    row_number() OVER (PARTITION BY fetch_id ORDER BY sheet_no, row_no) AS entry_no,
    subject_id AS product,
    cells[list_position(headings, 'variety')] AS variety,
    cells[list_position(headings, 'origin')] AS origin,
    cells[list_position(headings, 'market')] AS market,
    price_min, price_max,
    if(cells[list_position(headings, 'avg')] IS NULL, (nullif(price_min, 0) + nullif(price_max, 0)) / 2, stated_avg)
        AS price_avg
FROM entries
WHERE coalesce(price_min, price_max, stated_avg) IS NOT NULL

WITH scraped AS (
    SELECT
        fetch_id,
        regexp_extract_all(array_to_string(regexp_extract_all(body, '(?s)<table.*?</table>'), ''), '(?s)<tr.*?</tr>')
            AS found
    FROM external_fetches
    WHERE success AND source_name = 'tariff_page'
),
lines AS (
    SELECT fetch_id, row_no, [
        trim(replace(replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '&nbsp;', chr(160)), '&amp;', '&'))
        FOR cell IN regexp_extract_all(markup, '(?s)<t[hd].*?</t[hd]>')] AS cells
    FROM (SELECT fetch_id, generate_subscripts(found, 1) AS row_no, unnest(found) AS markup FROM scraped)
),
contents AS (
    SELECT
        *, try_cast(replace(regexp_extract(cell, '\d+[.,]\d+'), ',', '.') AS DOUBLE) AS amount,
        CASE WHEN cell ILIKE '%industriel%' THEN 'Industriel'
             WHEN cell ILIKE '%professionnel%' THEN 'Professionnel'
             WHEN cell ILIKE '%residentiel%' OR cell ILIKE '%domestique%' THEN 'Residentiel'
             WHEN cell ILIKE '%agricole%' THEN 'Agricole'
        END AS keyword
    FROM (SELECT fetch_id, row_no, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell FROM lines)
)
SELECT
    fetch_id, row_no,
    coalesce(arg_max(keyword, place), 'Non specifie') AS category,
    arg_min(nullif(amount, 0), place) AS price_dh_kwh,
    0.092 * price_dh_kwh AS price_eur_kwh
FROM contents
GROUP BY 1, 2
HAVING price_dh_kwh IS NOT NULL

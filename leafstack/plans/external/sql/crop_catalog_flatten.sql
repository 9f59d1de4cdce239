WITH answers AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM external_fetches WHERE success AND source_name = 'crop_catalog'
),
newest AS (
    FROM answers
    WHERE subject_id IS NOT NULL AND json_type(doc) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT
    subject_id AS crop_id,
    coalesce(doc ->> '$.data.attributes.name', 'Unknown') AS crop_name,
    doc ->> '$.data.attributes.binomial_name' AS binomial_name,
    try_cast(doc ->> '$.data.attributes.height' AS DOUBLE) AS height,
    doc ->> '$.data.attributes.tags_array[*]' AS tags,
    [id FOR id IN (doc ->> '$.data.relationships.companions.data[*].id') IF id != ''] AS companions,
    doc ->> 'suitability' AS suitability,
    count(*) OVER (PARTITION BY suitability) AS crops_alike
FROM newest

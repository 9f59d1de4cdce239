WITH answers AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM external_fetches WHERE success AND source_name = 'weather_api'
),
entries AS (
    SELECT *, doc -> 'daily' AS series, unnest(range(json_array_length(doc, '$.daily.time')::INT)) AS place FROM answers
)
SELECT
    subject_id AS farm_id,
    try_cast(series -> 'time' ->> place AS DATE) AS weather_date,
    fetch_id,
    try_cast(series -> 'temperature_2m_max' ->> place AS DOUBLE) AS temp_max,
    try_cast(series -> 'temperature_2m_min' ->> place AS DOUBLE) AS temp_min,
    try_cast(series -> 'precipitation_sum' ->> place AS DOUBLE) AS precipitation_mm,
    try_cast(series -> 'et0_fao_evapotranspiration' ->> place AS DOUBLE) AS et0_mm
FROM entries
WHERE farm_id IS NOT NULL AND weather_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY farm_id, weather_date ORDER BY fetched_at DESC, fetch_id DESC, place DESC) = 1

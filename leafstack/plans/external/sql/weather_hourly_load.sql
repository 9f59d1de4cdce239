WITH answers AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM external_fetches WHERE success AND source_name = 'weather_api'
),
entries AS (
    SELECT *, doc -> 'hourly' AS series, unnest(range(json_array_length(doc, '$.hourly.time')::INT)) AS place
    FROM answers
)
SELECT
    subject_id AS farm_id,
    try_cast(series -> 'time' ->> place AS TIMESTAMPTZ) AS observed_at,
    fetch_id,
    try_cast(series -> 'temperature_2m' ->> place AS DOUBLE) AS temp_c,
    try_cast(series -> 'relative_humidity_2m' ->> place AS DOUBLE) AS humidity_pct,
    try_cast(series -> 'precipitation' ->> place AS DOUBLE) AS precipitation_mm,
    try_cast(series -> 'wind_speed_10m' ->> place AS DOUBLE) AS wind_speed,
    try_cast(series -> 'shortwave_radiation' ->> place AS DOUBLE) AS solar_radiation
FROM entries
WHERE farm_id IS NOT NULL AND observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY farm_id, observed_at ORDER BY fetched_at DESC, fetch_id DESC, place DESC) = 1

WITH messages AS (
    SELECT *, try_cast(payload AS JSON) AS doc, string_split(payload, ';') AS parts, (doc ->> 'm') IS NOT NULL AS short
    FROM raw_messages WHERE topic = 'device.compact'
)
SELECT
    message_id,
    try_cast(doc ->> 't' AS TIMESTAMPTZ) AS event_ts,
    upper(doc ->> 'id') AS sensor_hardware_id,
    try_cast(doc ->> if(short, '$.m.t', '$.val.temp') AS DOUBLE) AS air_temp_internal,
    try_cast(doc ->> if(short, '$.m.h', '$.val.hum') AS DOUBLE) AS air_humidity,
    trunc(try_cast(doc ->> if(short, '$.m.c', '$.val.co2') AS DOUBLE))::INT AS co2_level_ambient,
    try_cast(doc ->> '$.val.ppfd' AS DOUBLE) AS light_intensity_ppfd,
    try_cast(doc ->> '$.val.ec' AS DOUBLE) AS nutrient_solution_ec,
    try_cast(doc ->> '$.val.ph' AS DOUBLE) AS water_ph,
    try_cast(doc ->> '$.meta.bat' AS DOUBLE) AS ups_battery_health
FROM messages WHERE json_type(doc) = 'OBJECT'
UNION ALL BY NAME
SELECT
    message_id,
    try_cast(parts[3] AS TIMESTAMPTZ) AS event_ts,
    upper(parts[2]) AS sensor_hardware_id,
    try_cast(parts[1] AS DOUBLE) AS air_temp_internal
FROM messages WHERE NOT starts_with(payload, '{') AND len(parts) = 3

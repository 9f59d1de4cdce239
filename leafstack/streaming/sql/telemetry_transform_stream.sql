WITH messages AS (
    SELECT *, try_cast(payload AS JSON) AS doc FROM raw_messages WHERE topic = 'sensor.raw'
),
parsed AS (
    SELECT
        *, doc ->> 'sensor_id' AS sensor_id, doc ->> 'timestamp' AS clock,
        CASE WHEN json_type(doc, 'timestamp') != 'VARCHAR' THEN to_timestamp(try_cast(clock AS DOUBLE))
             WHEN regexp_full_match(clock, '\d+') THEN make_timestamptz(try_cast(clock AS BIGINT) * 1000)
             ELSE try_cast(clock AS TIMESTAMPTZ)
        END AS event_ts,
        doc -> 'metrics' ->> ['temperature_value', 'humidity_pct', 'co2_ppm', 'pressure_value', 'light_value'] AS given,
        [try_cast(written AS DOUBLE) FOR written IN given] AS numbers,
        upper(coalesce(doc ->> '$.metrics.temperature_unit', 'C')) AS temperature_unit,
        upper(coalesce(doc ->> '$.metrics.pressure_unit', 'PA')) AS pressure_unit,
        upper(coalesce(doc ->> '$.metrics.light_unit', 'LUX')) AS light_unit,
        CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'BAD_JSON'
             WHEN sensor_id IS NULL OR clock IS NULL OR given[1] IS NULL OR given[2] IS NULL THEN 'MISSING_FIELD'
             WHEN event_ts IS NULL THEN 'BAD_TIMESTAMP'
             WHEN list_count(numbers) < list_count(given) THEN 'BAD_NUMBER'
             WHEN temperature_unit NOT IN ('C', 'CELSIUS', 'F', 'FAHRENHEIT')
                 OR pressure_unit NOT IN ('PA', 'PASCAL', 'PASCALS', 'KPA', 'BAR')
                 OR light_unit NOT IN ('LUX', 'PPFD', 'UMOL') THEN 'BAD_UNIT'
        END AS reason
    FROM messages
)
SELECT
    message_id, event_ts, sensor_id,
    coalesce(nullif(doc ->> 'facility_id', ''), sensors.farm_id) AS facility_id,
    coalesce(nullif(doc ->> 'zone_id', ''), sensors.zone_id) AS zone_id,
    coalesce(nullif(doc ->> 'cultivar', ''), sensors.cultivar) AS cultivar,
    if(temperature_unit LIKE 'F%', (numbers[1] - 32) / 1.8, numbers[1]) AS temperature_c,
    numbers[2] AS humidity_pct,
    coalesce(numbers[3], 400) AS co2_ppm,
    coalesce(numbers[4], 101325)
        * CASE pressure_unit WHEN 'KPA' THEN 1 WHEN 'BAR' THEN 100 ELSE 0.001 END AS pressure_kpa,
    coalesce(numbers[5], 0) * if(light_unit = 'LUX', 0.0185, 1) AS light_ppfd,
    greatest(0, 0.6108 * exp(17.27 * temperature_c / (temperature_c + 237.3)) * (1 - humidity_pct / 100)) AS vpd_kpa,
    if(humidity_pct <= 0, temperature_c - 30, 243.12 / (17.62 / (
        17.62 * temperature_c / (243.12 + temperature_c) + ln(greatest(humidity_pct, 1e-300) / 100)) - 1))
        AS dew_point_c,
    greatest(0, 1
        - greatest(0, abs(temperature_c - 24) - 2) / 10 - greatest(0, abs(humidity_pct - 65) - 5) / 20
        - greatest(0, abs(co2_ppm - 900) - 100) / 500 - greatest(0, abs(vpd_kpa - 0.9) - 0.2) / 1.5) AS growth_score
FROM parsed LEFT JOIN sensors USING (sensor_id)
WHERE reason IS NULL

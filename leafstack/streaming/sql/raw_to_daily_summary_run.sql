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
),
readings AS (
    SELECT
        event_ts::DATE AS metric_date,
        coalesce(nullif(doc ->> 'facility_id', ''), farm_id) AS facility_id,
        if(temperature_unit LIKE 'F%', (numbers[1] - 32) / 1.8, numbers[1]) AS t,
        numbers[2] AS h,
        coalesce(numbers[3], 400) AS co2,
        greatest(0, 0.6108 * exp(17.27 * t / (t + 237.3)) * (1 - h / 100)) AS vpd,
        greatest(0, 1 - greatest(0, abs(t - 24) - 2) / 10 - greatest(0, abs(h - 65) - 5) / 20
            - greatest(0, abs(co2 - 900) - 100) / 500 - greatest(0, abs(vpd - 0.9) - 0.2) / 1.5) AS score
    FROM parsed LEFT JOIN sensors USING (sensor_id)
    WHERE reason IS NULL
)
SELECT
    metric_date, facility_id,
    avg(t) AS avg_temperature_c, max(t) AS max_temperature_c, min(t) AS min_temperature_c,
    avg(h) AS avg_humidity_pct, avg(vpd) AS avg_vpd_kpa, avg(co2) AS avg_co2_ppm, avg(score) AS avg_growth_score,
    count(*) AS sample_count
FROM readings
GROUP BY ALL

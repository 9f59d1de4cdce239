WITH answers AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM external_fetches WHERE success AND source_name = 'weather_api'
),
entries AS (
    SELECT *, doc -> 'daily' AS series, unnest(range(json_array_length(doc, '$.daily.time')::INT)) AS place FROM answers
),
weather AS (
    SELECT
        subject_id AS farm_id,
        try_cast(series -> 'time' ->> place AS DATE) AS report_date,
        arg_max(try_cast(series -> 'et0_fao_evapotranspiration' ->> place AS DOUBLE), (fetched_at, fetch_id, place))
            AS et0_mm
    FROM entries
    GROUP BY 1, 2
),
batch_days AS (
    SELECT farm_id, batch_id, event_ts::DATE AS report_date, max(days_since_planting) AS age_days
    FROM telemetry
    WHERE batch_id IS NOT NULL AND days_since_planting IS NOT NULL
    GROUP BY ALL
)
SELECT
    batch_days.*,
    CASE WHEN age_days <= 5 THEN 0.35 WHEN age_days <= 13 THEN 0.70 WHEN age_days <= 27 THEN 1.05 ELSE 0.90
    END::DOUBLE AS kc,
    et0_mm, kc * et0_mm AS water_need_mm
FROM batch_days LEFT JOIN weather USING (farm_id, report_date)

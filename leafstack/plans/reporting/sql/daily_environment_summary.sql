WITH scored AS (
    SELECT
        event_ts::DATE AS metric_date, farm_id AS facility_id,
        air_temp_internal AS t, air_humidity AS h, coalesce(co2_level_ambient, 400) AS co2,
        greatest(0, 0.6108 * exp(17.27 * t / (t + 237.3)) * (1 - h / 100)) AS vpd,
        greatest(0, 1 - greatest(0, abs(t - 24) - 2) / 10 - greatest(0, abs(h - 65) - 5) / 20
            - greatest(0, abs(co2 - 900) - 100) / 500 - greatest(0, abs(vpd - 0.9) - 0.2) / 1.5) AS score
    FROM telemetry
    WHERE t IS NOT NULL AND h IS NOT NULL AND metric_date < (SELECT max(event_ts)::DATE FROM telemetry)
)
SELECT
    metric_date, facility_id,
    avg(t) AS avg_temperature_c, max(t) AS max_temperature_c, min(t) AS min_temperature_c,
    avg(h) AS avg_humidity_pct, avg(vpd) AS avg_vpd_kpa, avg(co2) AS avg_co2_ppm, avg(score) AS avg_growth_score,
    count(*) AS sample_count
FROM scored
GROUP BY ALL

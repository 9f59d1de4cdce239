WITH scored AS (
    SELECT
        event_ts::DATE AS metric_date, farm_id AS facility_id, zone_id, species_variety, light_intensity_ppfd,
        air_temp_internal AS t, air_humidity AS h, coalesce(co2_level_ambient, 400) AS co2,
        greatest(0, 0.6108 * exp(17.27 * t / (t + 237.3)) * (1 - h / 100)) AS vpd,
        greatest(0, 1 - greatest(0, abs(t - 24) - 2) / 10 - greatest(0, abs(h - 65) - 5) / 20
            - greatest(0, abs(co2 - 900) - 100) / 500 - greatest(0, abs(vpd - 0.9) - 0.2) / 1.5) AS score,
        count(*) OVER (PARTITION BY metric_date, farm_id, zone_id, species_variety) AS alike
    FROM telemetry
    WHERE t IS NOT NULL AND h IS NOT NULL AND metric_date < (SELECT max(event_ts)::DATE FROM telemetry)
)
SELECT
    metric_date, facility_id, zone_id,
    avg(score) AS avg_growth_score,
    avg(light_intensity_ppfd) AS avg_light_ppfd,
    list_sort(list(score))[95 * count(*) // 100 + 1] AS p95_growth_score,
    list_sort(list(score))[5 * count(*) // 100 + 1] AS p05_growth_score,
    arg_min(species_variety, (-alike, species_variety)) AS dominant_cultivar,
    count(*) AS observations
FROM scored
GROUP BY 1, 2, 3

WITH zone_names(logical_zone, zone_id) AS (
    VALUES ('ZONE_A', 'Z1'), ('ZONE_GERMINATION', 'Z1'), ('ZONE_B', 'Z2'), ('ZONE_CROISSANCE', 'Z2'), ('NURSERY', 'Z3')
),
reports AS (SELECT *, max(event_ts) OVER () AS latest FROM telemetry),
conditions AS (
    SELECT
        farm_id, zone_id, latest, count(*) AS n,
        coalesce(nullif(avg(air_temp_internal), 0), 22) AS t,
        coalesce(nullif(avg(air_humidity), 0), 65) AS h,
        coalesce(nullif(avg(light_intensity_ppfd), 0), 300) AS p
    FROM reports
    WHERE event_ts > latest - INTERVAL 24 HOUR
    GROUP BY 1, 2, 3
    HAVING count(air_temp_internal) > 0
),
daily_heat AS (
    SELECT farm_id, zone_id, greatest(0, avg(air_temp_internal) - 10) AS heat
    FROM reports
    WHERE event_ts > latest - INTERVAL 20 DAY
    GROUP BY farm_id, zone_id, event_ts::DATE
),
total_heat AS (SELECT farm_id, zone_id, coalesce(nullif(sum(heat), 0), 280) AS g FROM daily_heat GROUP BY 1, 2)
SELECT
    farm_id, logical_zone,
    greatest(0, 0.6108 * exp(17.27 * t / (t + 237.3)) * (1 - h / 100)) AS vpd_kpa,
    0.0576 * p AS dli_mol,
    least(1.2, greatest(0.5, 0.4 * exp(-2 * pow(vpd_kpa - 1, 2)) + 0.6 * CASE
        WHEN dli_mol < 12 THEN dli_mol / 12
        WHEN dli_mol > 25 THEN 1 - 0.2 * (dli_mol - 25) / 25
        ELSE least(1, dli_mol / 17)
    END)) AS stress_factor,
    g AS gdd_accumulated,
    if(t <= 10, 999, greatest(0, 550 - g) / ((t - 10) * stress_factor)) AS days_to_harvest,
    (latest + to_microseconds((least(days_to_harvest, 999) * 86400e6)::BIGINT))::DATE AS harvest_date,
    60 * exp(-exp(0.0025 * exp(1) * (50 - g) + 1)) AS biomass_g,
    0.5 + 0.3 * least(1, n / 100) + 0.2 * stress_factor AS confidence,
    CASE WHEN g < 150 THEN 'SEEDLING' WHEN g < 450 THEN 'VEGETATIVE' WHEN g < 550 THEN 'MATURE' ELSE 'HARVEST_READY'
    END AS growth_stage
FROM conditions
JOIN total_heat USING (farm_id, zone_id)
JOIN zone_names USING (zone_id)

WITH last_hour AS (
    SELECT *, count(DISTINCT species_variety) OVER (PARTITION BY farm_id) AS varieties
    FROM telemetry
    WHERE data_integrity_flag = 0 AND event_ts >= (SELECT max(event_ts) FROM telemetry) - INTERVAL 1 HOUR
)
SELECT
    date_trunc('minute', event_ts) AS minute_start, species_variety, farm_id,
    count(DISTINCT module_id) AS active_trays_count,
    20 * active_trays_count AS estimated_plant_count,
    count(DISTINCT rack_id) AS active_racks_count,
    avg(health_score) AS avg_health,
    max(varieties) AS total_species_on_site
FROM last_hour
GROUP BY 1, 2, 3

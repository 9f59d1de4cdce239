WITH zones(zone_id, share) AS (VALUES ('Z1', 0.5), ('Z2', 0.3), ('Z3', 0.2)),
budgets(resource, budget) AS (VALUES ('light_hours', 16), ('water_liters', 1000), ('nutrients_ml', 500)),
needs AS (
    SELECT farm_id, zone_id, count(DISTINCT module_id) AS modules
    FROM telemetry JOIN zones USING (zone_id)
    WHERE event_ts > (SELECT max(event_ts) FROM telemetry) - INTERVAL 24 HOUR
    GROUP BY ALL
),
farms AS (SELECT farm_id, sum(modules) AS total FROM needs GROUP BY 1 HAVING total > 0)
SELECT
    farm_id, zone_id, resource, coalesce(modules, 0) AS need,
    budget * share::DOUBLE AS planned, budget * need / total AS reallocated
FROM (FROM farms, zones, budgets) LEFT JOIN needs USING (farm_id, zone_id)

SELECT filter_name, choice
FROM telemetry UNPIVOT (choice FOR filter_name IN (farm_id, zone_id, rack_id, batch_id))
WHERE choice != ''
UNION
SELECT filter_name, choice
FROM alerts UNPIVOT (choice FOR filter_name IN (severity, module_id))
WHERE choice != ''

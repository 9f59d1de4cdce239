SELECT
    farm_id, rack_id, module_id, record_id, event_ts AS last_update,
    batch_id, air_temp_internal, air_humidity, water_ph, nutrient_n_total, health_score
FROM telemetry
WHERE rack_id IS NOT NULL AND module_id IS NOT NULL AND air_temp_internal IS NOT NULL AND nutrient_n_total IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY farm_id, rack_id, module_id ORDER BY event_ts DESC, record_id DESC) = 1
    AND event_ts >= (SELECT max(event_ts) FROM telemetry) - INTERVAL 7 DAY

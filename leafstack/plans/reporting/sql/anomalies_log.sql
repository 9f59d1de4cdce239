SELECT
    record_id,
    row_number() OVER (ORDER BY event_ts DESC, record_id DESC) AS list_position,
    event_ts, farm_id, rack_id, sensor_hardware_id, anomaly_confidence_score, data_integrity_flag,
    air_temp_internal, nutrient_n_total, data_source_type
FROM telemetry
WHERE data_integrity_flag > 0 OR anomaly_confidence_score > 0.5
QUALIFY list_position <= 10000

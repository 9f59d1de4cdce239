SELECT
    message_id,
    coalesce(try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ), received_at) AS event_ts,
    coalesce(doc ->> 'farm_id', '') AS farm_id,
    coalesce(doc ->> 'parcel_id', '') AS parcel_id,
    coalesce(doc ->> 'rack_id', '') AS rack_id,
    coalesce(doc ->> 'sensor_hardware_id', '') AS sensor_hardware_id,
    coalesce(trunc(try_cast(doc ->> 'level_index' AS DOUBLE)), 1)::INT AS level_index,
    coalesce(trunc(try_cast(doc ->> 'co2_level_ambient' AS DOUBLE)), 0)::INT AS co2_level_ambient,
    coalesce(trunc(try_cast(doc ->> 'data_integrity_flag' AS DOUBLE)), 0)::INT AS data_integrity_flag,
    coalesce(list_position(['Semis', 'Végétatif', 'Bouton', 'Récolte'], doc ->> 'growth_stage'), 2) AS stage_code,
    coalesce(list_position(['Premium', 'Standard', 'Rejet'], doc ->> 'quality_grade_prediction'), 2) AS grade_code,
    coalesce(list_position(['IoT', 'API', 'ML', 'Lab'], doc ->> 'data_source_type'), 1) AS source_code,
    coalesce(try_cast(doc ->> 'air_temp_internal' AS DOUBLE), 0) AS air_temp_internal,
    coalesce(try_cast(doc ->> 'air_humidity' AS DOUBLE), 0) AS air_humidity,
    coalesce(try_cast(doc ->> 'water_ph' AS DOUBLE), 0) AS water_ph,
    coalesce(try_cast(doc ->> 'health_score' AS DOUBLE), 0) AS health_score,
    coalesce(
        try_strptime(coalesce(doc ->> 'last_calibration_date', '2026-01-01'), '%Y-%m-%d')::DATE,
        received_at::DATE) AS last_calibration_date
FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM raw_messages WHERE topic = 'telemetry.full')
WHERE json_type(doc) = 'OBJECT'

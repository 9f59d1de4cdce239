SELECT
    message_id,
    try_cast(list_any_value(doc ->> ['event_ts', 'timestamp', 'event_time', 'time']) AS TIMESTAMPTZ) AS event_ts,
    list_any_value(doc ->> ['farm_id', 'farmId', 'farm']) AS farm_id,
    list_any_value(doc ->> ['sensor_hardware_id', 'sensorId', 'sensor_id', 'hardwareId']) AS sensor_hardware_id,
    coalesce(list_any_value(doc ->> ['data_source_type', 'sourceType', 'source']), 'IoT') AS data_source_type,
    try_cast(coalesce(list_any_value(doc ->> ['data_integrity_flag', 'dataIntegrityFlag', 'integrity_flag']), '0')
        AS INT) AS data_integrity_flag,
    try_cast(list_any_value(doc ->> [
        'air_temp_internal', 'airTempInternal', 'temp_air', 'temperature', 'temp', 'air_temperature', '$.metrics.t_air'
    ]) AS DOUBLE) AS air_temp_internal,
    try_cast(list_any_value(doc ->> [
        'air_humidity', 'airHumidity', 'humidity', 'rh', 'relative_humidity', '$.metrics.h_air'
    ]) AS DOUBLE) AS air_humidity,
    try_cast(list_any_value(doc ->> ['water_ph', 'waterPh', 'ph', 'pH', '$.metrics.ph']) AS DOUBLE) AS water_ph,
    try_cast(list_any_value(doc ->> [
        'nutrient_solution_ec', 'nutrientSolutionEc', 'ec', 'EC', 'electrical_conductivity', '$.metrics.ec'
    ]) AS DOUBLE) AS nutrient_solution_ec
FROM (SELECT message_id, try_cast(payload AS JSON) AS doc FROM raw_messages WHERE topic = 'device.aliased')
WHERE json_type(doc) = 'OBJECT'

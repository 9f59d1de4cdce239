WITH revised AS (
    FROM weather_history
    QUALIFY row_number() OVER (PARTITION BY location_id, observed_at ORDER BY ingested_at DESC, observation_id DESC) = 1
),
weather AS (SELECT location_id, observed_at, temp_c FROM revised WHERE temp_c BETWEEN -50 AND 60),
placed AS (
    SELECT
        record_id, 'FULL' AS enrichment_status, sensors.farm_id, sensors.parcel_id, sensors.rack_id, location_id,
        event_ts, air_temp_internal
    FROM telemetry JOIN sensors ON sensor_id = sensor_hardware_id
    UNION ALL
    SELECT record_id, 'PARTIAL_UNKNOWN_DEVICE', 'UNKNOWN', parcel_id, rack_id, NULL, event_ts, air_temp_internal
    FROM telemetry ANTI JOIN sensors ON sensor_id = sensor_hardware_id
)
SELECT
    placed.* EXCLUDE (event_ts, air_temp_internal),
    hourly.temp_c AS hour_temp_c,
    newest.observed_at AS asof_observed_at,
    newest.temp_c AS asof_temp_c,
    air_temp_internal - newest.temp_c AS temp_delta_isolation
FROM placed
LEFT JOIN weather AS hourly
    ON hourly.location_id = placed.location_id AND hourly.observed_at = date_trunc('hour', event_ts)
ASOF LEFT JOIN weather AS newest ON newest.location_id = placed.location_id AND event_ts >= newest.observed_at

SELECT
    record_id, farm_id, coalesce(nullif(telemetry.parcel_id, ''), 'RACK-' || rack_id) AS parcel_id,
    rack_id, level_index, event_ts, air_temp_internal, count(*) OVER same_key AS versions
FROM telemetry
WINDOW same_key AS (PARTITION BY farm_id, telemetry.parcel_id, rack_id, level_index, event_ts)
QUALIFY row_number() OVER (same_key ORDER BY ingested_at DESC, record_id DESC) = 1

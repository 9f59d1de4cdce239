WITH last_hour AS (
    SELECT *, (event_ts, record_id) AS recency, max(event_ts) OVER () AS latest
    FROM telemetry
    QUALIFY event_ts >= latest - INTERVAL 1 HOUR
)
SELECT
    rack_id, level_index, zone_id,
    arg_max(air_temp_internal, recency) AS current_temp,
    arg_max(air_humidity, recency) AS current_humidity,
    arg_max(nutrient_solution_ec, recency) AS current_ec,
    arg_max(water_ph, recency) AS current_ph,
    arg_max(maintenance_urgency_score, recency) AS urgency_score,
    arg_max(leak_detection_status, recency) AS is_leaking,
    arg_max(emergency_stop_status, recency) AS is_emergency_stop,
    max(event_ts) AS last_seen,
    epoch_ms(max(latest)) // 1000 - epoch_ms(last_seen) // 1000 AS latency_seconds
FROM last_hour
GROUP BY 1, 2, 3

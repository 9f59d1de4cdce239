WITH actions AS (
    SELECT record_id, rack_id, 1 AS place, 'FLOOD_DETECTED' AS reason, 'pump_main' AS device, 'OFF' AS command
    FROM telemetry WHERE leak_detection_status = 1
    UNION ALL
    SELECT record_id, rack_id, 2, 'MANUAL_EMERGENCY', 'power_24v', 'CUT' FROM telemetry WHERE emergency_stop_status = 1
    UNION ALL
    SELECT record_id, rack_id, 3, 'OVER_PRESSURE', 'valve_relief', 'OPEN'
    FROM telemetry WHERE irrigation_line_pressure > 5
)
SELECT
    record_id, reason,
    'control/' || coalesce(rack_id, 'UNKNOWN') || '/' || device AS control_topic,
    command, triggers
FROM actions
JOIN (SELECT record_id, list(reason ORDER BY place) AS triggers FROM actions GROUP BY 1) USING (record_id)

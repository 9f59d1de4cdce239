WITH breaches AS (
    SELECT *, 'N_DEFICIENCY' AS alert_code, 'CRITICAL' AS priority, 'INJECT_N_SOLUTION' AS action
    FROM telemetry WHERE 10 * nutrient_n_total < 9 * ref_n_target
    UNION ALL
    SELECT *, 'HIGH_VPD_STRESS', 'WARNING', 'ACTIVATE_MISTING' FROM telemetry WHERE vapor_pressure_deficit > 1.5
    UNION ALL
    SELECT *, 'LOW_VPD_RISK', 'WARNING', 'INCREASE_VENTILATION' FROM telemetry WHERE vapor_pressure_deficit < 0.4
)
SELECT
    record_id, alert_code, farm_id, module_id, priority, action,
    row_number() OVER (PARTITION BY farm_id, module_id ORDER BY priority, event_ts, record_id) AS queue_position
FROM breaches
WHERE module_id IS NOT NULL

WITH states AS (
    SELECT
        farm_id, module_id, event_ts, record_id,
        unnest(['INJECT_N_SOLUTION', 'ACTIVATE_MISTING', 'INCREASE_VENTILATION']) AS action,
        unnest([10 * nutrient_n_total < 9 * ref_n_target, vapor_pressure_deficit > 1.5, vapor_pressure_deficit < 0.4])
            AS breached
    FROM (FROM telemetry QUALIFY record_id = max(record_id) OVER (PARTITION BY farm_id, module_id, event_ts))
    WHERE module_id IS NOT NULL
),
followed AS (
    SELECT *, lead(breached) OVER sign AS still, lead(event_ts) OVER sign - event_ts AS waited
    FROM states
    WHERE breached IS NOT NULL
    WINDOW sign AS (PARTITION BY farm_id, module_id, action ORDER BY event_ts, record_id)
)
SELECT
    farm_id, action, count(*) AS followed_up, count(*) FILTER (NOT still) AS cleared,
    100 * cleared / followed_up AS cleared_pct, avg(epoch(waited) / 60) AS avg_follow_up_minutes
FROM followed
WHERE breached AND still IS NOT NULL
GROUP BY 1, 2

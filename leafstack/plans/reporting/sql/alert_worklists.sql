WITH candidates AS (
    SELECT *, unnest([
        {name: 'critical', member: severity = 'CRITICAL' AND NOT resolved, low: 1, high: 50},
        {name: 'high', member: severity = 'HIGH' AND NOT resolved, low: 1, high: 20},
        {name: 'active', member: NOT resolved, low: 1, high: 100},
        {name: 'parameters', member: metadata.alert_type = 'PARAMETER_ISSUE', low: 1, high: 50},
        {name: 'recent', member: true, low: 1, high: 100},
        {name: 'page_2', member: true, low: 101, high: 200}
    ]) AS worklist
    FROM alerts
)
SELECT
    worklist.name AS list_name,
    row_number() OVER (PARTITION BY list_name ORDER BY raised_at DESC, alert_id DESC) AS list_position,
    alert_id, raised_at, module_id, severity,
    count(*) OVER (PARTITION BY list_name) AS list_total
FROM candidates
WHERE worklist.member
QUALIFY list_position BETWEEN worklist.low AND worklist.high

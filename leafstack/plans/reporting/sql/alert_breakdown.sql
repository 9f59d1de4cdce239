WITH members AS (
    SELECT
        unnest(['total', 'severity', 'type', 'module']) AS facet,
        unnest(['all', severity, metadata.alert_type, module_id]) AS label,
        alert_id, resolved
    FROM alerts
    UNION ALL
    SELECT 'severity', unnest(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW']), NULL, NULL
    UNION ALL
    SELECT 'total', 'all', NULL, NULL
)
SELECT
    facet, label,
    count(alert_id) AS alert_count,
    count(*) FILTER (NOT resolved) AS active_count,
    count(*) FILTER (resolved) AS resolved_count,
    100 * resolved_count / greatest(alert_count, 1) AS resolution_rate_pct
FROM members
WHERE label != ''
GROUP BY 1, 2
QUALIFY facet != 'module' OR row_number() OVER (PARTITION BY facet ORDER BY alert_count DESC, label) <= 10

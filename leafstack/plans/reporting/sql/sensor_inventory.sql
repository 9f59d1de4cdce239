SELECT
    CASE grouping(sensor_status, sensor_type) WHEN 1 THEN 'status' WHEN 2 THEN 'type' ELSE 'total' END AS facet,
    coalesce(sensor_status, sensor_type, 'all') AS label,
    count(*) AS sensor_count,
    count(DISTINCT zone_id) AS zones,
    avg(health) AS avg_health
FROM (SELECT *, if(sensor_status = 'offline', NULL, health_score) AS health FROM sensors)
GROUP BY GROUPING SETS ((), (sensor_status), (sensor_type))
QUALIFY facet != 'type' OR row_number() OVER (PARTITION BY facet ORDER BY sensor_count DESC, label) <= 5

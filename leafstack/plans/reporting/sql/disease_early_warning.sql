SELECT
    date_trunc('hour', event_ts) AS hour_start, rack_id, species_variety,
    avg(vapor_pressure_deficit) AS avg_vpd,
    avg(leaf_wetness_duration) AS wetness_duration_min,
    avg(health_score) AS ai_health_score,
    max(anthocyanin_index) AS stress_pigment_level,
    count(*) FILTER (risk_pest_outbreak > 0.7) AS high_risk_alerts_count,
    CASE WHEN round(ai_health_score, 9) < 0.6 THEN 'CRITICAL'
         WHEN round(ai_health_score, 9) < 0.8 THEN 'WARNING'
         WHEN ai_health_score IS NOT NULL THEN 'HEALTHY'
    END AS health_status
FROM telemetry
WHERE data_integrity_flag = 0
GROUP BY 1, 2, 3

SELECT
    record_id, coalesce(batch_id, 'UNKNOWN') AS batch_id,
    CASE WHEN health_score > 0.85 THEN 'PREMIUM' WHEN health_score > 0.60 THEN 'STANDARD' ELSE 'REJECT'
    END AS predicted_quality_grade,
    coalesce(nullif(health_score, 0), 0.5) AS health_score_input,
    coalesce(nullif(air_temp_internal, 0), 22) AS air_temp,
    coalesce(nullif(vapor_pressure_deficit, 0), 1) AS vpd,
    coalesce(nullif(light_dli_accumulated, 0), 14) AS dli,
    coalesce(nullif(nutrient_solution_ec, 0), 1.8) AS ec,
    coalesce(nullif(days_since_planting, 0), 20) AS days_since_planting
FROM telemetry

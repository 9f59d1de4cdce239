SELECT
    batch_id, record_id,
    air_temp_internal, vapor_pressure_deficit, light_dli_accumulated, nutrient_solution_ec, days_since_planting,
    CASE WHEN score >= 80 THEN 'PREMIUM' WHEN score >= 60 THEN 'STANDARD' ELSE 'REJECT' END AS quality_grade
FROM telemetry
JOIN (SELECT batch_id, avg(quality_score) AS score FROM harvests GROUP BY 1) USING (batch_id)
WHERE data_integrity_flag = 0 AND score IS NOT NULL

SELECT
    event_ts::DATE AS report_date, rack_id,
    avg(nutrient_n_total) AS n_actual_ppm,
    avg(ref_n_target) AS n_target_ppm,
    n_actual_ppm - n_target_ppm AS n_deviation,
    avg(nutrient_p_phosphorus) AS p_actual_ppm,
    avg(ref_p_target) AS p_target_ppm,
    avg(nutrient_k_potassium) AS k_actual_ppm,
    avg(ref_k_target) AS k_target_ppm,
    avg(root_shoot_ratio) AS root_health_indicator,
    avg(water_ph) AS avg_ph
FROM telemetry
WHERE data_integrity_flag = 0
GROUP BY 1, 2

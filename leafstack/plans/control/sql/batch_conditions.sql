SELECT
    batch_id,
    avg(air_temp_internal) AS temperature, max(light_dli_accumulated) AS dli, avg(nutrient_solution_ec) AS ec, yield_g
FROM telemetry
JOIN (SELECT batch_id, avg(actual_yield_g) AS yield_g FROM harvests GROUP BY 1) USING (batch_id)
WHERE data_integrity_flag = 0
GROUP BY batch_id, yield_g
HAVING temperature + dli + ec + yield_g IS NOT NULL

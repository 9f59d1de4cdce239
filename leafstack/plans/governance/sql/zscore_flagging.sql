WITH scored AS (
    SELECT record_id, data_integrity_flag AS stored_flag, [
        {field: 'air_temp_internal', z: abs(air_temp_internal - 24) / 3.5},
        {field: 'air_humidity', z: abs(air_humidity - 60) / 15},
        {field: 'nutrient_solution_ec', z: abs(nutrient_solution_ec - 1.8) / 0.4},
        {field: 'water_ph', z: abs(water_ph - 6) / 0.5}
    ] AS scores
    FROM telemetry
)
SELECT
    record_id,
    [score.field FOR score IN scores IF round(score.z, 9) > 3] AS outlier_fields,
    list_max([score.z FOR score IN scores]) AS max_abs_z,
    least(1, len(outlier_fields) / 2) AS anomaly_confidence_score,
    if(len(outlier_fields) > 0, 1, stored_flag) AS data_integrity_flag
FROM scored

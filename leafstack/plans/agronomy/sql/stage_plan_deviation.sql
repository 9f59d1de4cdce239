WITH growing_plan(stage, first_day, last_day, temperature, conductivity) AS (
    VALUES
        ('GERMINATION', 0, 3, 24, 0),
        ('EMERGENCE', 4, 7, 23, 0.8),
        ('VEGETATIVE_EARLY', 8, 14, 24, 1.4),
        ('VEGETATIVE_RAPID', 15, 24, 25, 2.2),
        ('PRE_HARVEST_FINISHING', 25, 28, 22, 1.8),
        ('HARVEST_HOLD', 29, 30, 18, 0)
)
SELECT
    batch_id, coalesce(stage, 'UNPLANNED') AS plan_stage, count(*) AS records,
    avg(air_temp_internal - temperature) AS temp_deviation,
    avg(nutrient_solution_ec - conductivity) AS ec_deviation
FROM telemetry
LEFT JOIN growing_plan ON days_since_planting BETWEEN first_day AND last_day
WHERE data_integrity_flag = 0 AND batch_id IS NOT NULL
GROUP BY ALL

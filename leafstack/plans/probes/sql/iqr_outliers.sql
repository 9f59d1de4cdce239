WITH readings AS (SELECT DISTINCT reading_id, sensor_id, reading_value FROM sensor_readings),
quartiles AS (
    SELECT sensor_id, quantile_cont(reading_value, 0.25) AS q1, quantile_cont(reading_value, 0.75) AS q3
    FROM readings
    GROUP BY 1
)
SELECT readings.*, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM readings JOIN quartiles USING (sensor_id)
WHERE reading_value < lower_bound - 1e-9 OR reading_value > upper_bound + 1e-9

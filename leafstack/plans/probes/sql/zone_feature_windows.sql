WITH readings AS (
    SELECT DISTINCT
        *, to_timestamp(epoch_ms(event_ts) // 2700000 * 2700) AS window_start,
        (epoch_us(event_ts) - epoch_us(window_start)) / 3600e6 AS elapsed
    FROM sensor_readings
    WHERE reading_value IS NOT NULL
)
SELECT
    farm_id, zone_id, window_start,
    avg(reading_value) FILTER (sensor_type = 'temperature') AS temp_mean,
    min(reading_value) FILTER (sensor_type = 'temperature') AS temp_min,
    max(reading_value) FILTER (sensor_type = 'temperature') AS temp_max,
    stddev_pop(reading_value) FILTER (sensor_type = 'temperature') AS temp_std,
    nullif(regr_slope(reading_value, elapsed) FILTER (sensor_type = 'temperature'), 'NaN') AS temp_trend,
    avg(reading_value) FILTER (sensor_type = 'humidity') AS humidity_mean,
    stddev_pop(reading_value) FILTER (sensor_type = 'humidity') AS humidity_std,
    avg(reading_value) FILTER (sensor_type = 'co2') AS co2_mean,
    max(reading_value) FILTER (sensor_type = 'light') AS light_peak,
    sum(reading_value * 30 / 1e6) FILTER (sensor_type = 'light') AS light_integral,
    hour(window_start) AS hour_of_day,
    isodow(window_start) AS day_of_week
FROM readings
GROUP BY 1, 2, 3

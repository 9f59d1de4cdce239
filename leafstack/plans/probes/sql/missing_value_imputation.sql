WITH kept AS (
    FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY sensor_id, event_ts ORDER BY reading_id) = 1
),
candidates AS (
    SELECT
        *,
        lag(reading_value IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS earlier,
        avg(reading_value) OVER (PARTITION BY sensor_id) AS usual
    FROM kept
)
SELECT
    sensor_id, event_ts,
    coalesce(reading_value, earlier, usual) AS filled_value,
    CASE WHEN reading_value IS NOT NULL THEN 'MEASURED'
         WHEN earlier IS NOT NULL THEN 'CARRIED'
         WHEN usual IS NOT NULL THEN 'MEAN'
         ELSE 'NONE'
    END AS fill_method
FROM candidates

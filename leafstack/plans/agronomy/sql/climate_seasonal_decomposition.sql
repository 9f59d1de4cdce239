WITH hourly AS (
    SELECT farm_id, date_trunc('hour', event_ts) AS hour_start, avg(air_temp_internal) AS observed
    FROM telemetry
    WHERE data_integrity_flag = 0 AND air_temp_internal IS NOT NULL
    GROUP BY ALL
),
smoothed AS (
    SELECT *, avg(observed) OVER (
        PARTITION BY farm_id ORDER BY hour_start
        RANGE BETWEEN INTERVAL 12 HOUR PRECEDING AND INTERVAL 11 HOUR FOLLOWING) AS trend
    FROM hourly
)
SELECT
    *,
    avg(observed - trend) OVER (PARTITION BY farm_id, hour(hour_start)) AS seasonal,
    observed - trend - seasonal AS residual
FROM smoothed

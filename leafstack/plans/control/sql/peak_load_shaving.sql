SELECT
    farm_id, hour_start,
    CASE WHEN hour(hour_start) <= 6 OR hour(hour_start) = 23 THEN 'OFF_PEAK'
         WHEN hour(hour_start) <= 16 THEN 'DAY'
         WHEN hour(hour_start) = 22 THEN 'EVENING'
         WHEN month(hour_start) IN (12, 1, 2) THEN 'PEAK'
         ELSE 'UNPRICED'
    END AS band,
    energy_kwh,
    1.5 * avg(energy_kwh) OVER (PARTITION BY farm_id, hour_start::DATE) AS limit_kwh,
    energy_kwh - limit_kwh AS excess_kwh,
    excess_kwh * MAP {'OFF_PEAK': 0, 'DAY': 0.375, 'PEAK': 0.7899, 'EVENING': 0.375}[band] AS off_peak_saving_dh
FROM (
    SELECT farm_id, date_trunc('hour', event_ts) AS hour_start, sum(energy_footprint_hourly) AS energy_kwh
    FROM telemetry GROUP BY ALL
)
QUALIFY excess_kwh > 1e-9

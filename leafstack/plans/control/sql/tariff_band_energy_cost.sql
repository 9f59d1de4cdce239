WITH hourly AS (
    SELECT
        farm_id, event_ts::DATE AS report_date, hour(event_ts) AS hr,
        sum(energy_footprint_hourly) AS used,
        sum(energy_footprint_hourly * (1 - coalesce(renewable_energy_pct, 0) / 100)) AS drawn
    FROM telemetry
    WHERE energy_footprint_hourly IS NOT NULL
    GROUP BY ALL
)
SELECT
    farm_id, report_date,
    CASE WHEN hr <= 6 OR hr = 23 THEN 'OFF_PEAK'
         WHEN hr <= 16 THEN 'DAY'
         WHEN hr = 22 THEN 'EVENING'
         WHEN month(report_date) IN (12, 1, 2) THEN 'PEAK'
         ELSE 'UNPRICED'
    END AS band,
    sum(used) AS energy_kwh, max(used) AS peak_hour_kwh, sum(drawn) AS grid_kwh,
    energy_kwh * MAP {'OFF_PEAK': 0.6792, 'DAY': 1.0542, 'PEAK': 1.4691, 'EVENING': 1.0542}[band] AS cost_dh,
    0.092 * cost_dh AS cost_eur
FROM hourly
GROUP BY 1, 2, 3

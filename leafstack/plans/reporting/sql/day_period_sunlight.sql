SELECT
    farm_id,
    CASE WHEN hour(event_ts) < 6 OR hour(event_ts) > 18 THEN 'NIGHT'
         WHEN hour(event_ts) < 10 THEN 'MORNING'
         WHEN hour(event_ts) < 15 THEN 'MIDDAY'
         ELSE 'AFTERNOON'
    END AS day_period,
    count(*) AS records, avg(ext_solar_radiation) AS solar_radiation
FROM telemetry
WHERE ext_solar_radiation > 0
GROUP BY ALL

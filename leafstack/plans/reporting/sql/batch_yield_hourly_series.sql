SELECT date_trunc('hour', event_ts) AS hour_start, batch_id, avg(predicted_yield_kg_m2) AS predicted_yield_kg_m2
FROM telemetry
WHERE batch_id IS NOT NULL AND event_ts > (SELECT max(event_ts) FROM telemetry) - INTERVAL 7 DAY
GROUP BY 1, 2
HAVING count(telemetry.predicted_yield_kg_m2) > 0

SELECT
    date_trunc('minute', event_ts) AS minute_start, rack_id, count(*) AS records, avg(100 * health_score) AS health_pct
FROM telemetry
WHERE health_score IS NOT NULL AND event_ts > (SELECT max(event_ts) FROM telemetry) - INTERVAL 24 HOUR
GROUP BY ALL

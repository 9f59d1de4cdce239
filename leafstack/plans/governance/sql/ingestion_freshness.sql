SELECT
    ingested_at::DATE AS arrival_date, data_source_type, count(*) AS records,
    avg(epoch(ingested_at - event_ts)) AS avg_delay_seconds,
    max(epoch(ingested_at - event_ts)) AS max_delay_seconds,
    100 * avg((ingested_at BETWEEN event_ts AND event_ts + INTERVAL 10 SECOND)::INT) AS on_time_pct,
    count(*) FILTER (ingested_at < event_ts) AS ahead_of_clock
FROM telemetry
GROUP BY ALL

SELECT
    strftime(event_ts, '%Y%m')::INT AS year_month,
    CASE WHEN event_ts < latest - INTERVAL 5 YEAR THEN 'DELETE'
         WHEN event_ts < latest - INTERVAL 1 YEAR THEN 'ARCHIVE'
         ELSE 'KEEP'
    END AS action,
    count(*) AS records, min(event_ts) AS oldest, max(event_ts) AS newest
FROM (SELECT event_ts, max(event_ts) OVER () AS latest FROM telemetry)
GROUP BY ALL

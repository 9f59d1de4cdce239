WITH rated AS (
    SELECT rack_id, event_ts::DATE AS report_date, health_score
    FROM telemetry
    WHERE data_integrity_flag = 0 AND rack_id IS NOT NULL AND health_score IS NOT NULL
)
SELECT
    today.rack_id, today.report_date,
    avg(health_score) FILTER (rated.report_date = today.report_date) AS day_avg,
    avg(health_score) AS week_avg,
    day_avg < 0.9 * week_avg - 1e-9 AS declining
FROM (SELECT DISTINCT rack_id, report_date FROM rated) AS today
JOIN rated ON rated.rack_id = today.rack_id AND today.report_date - rated.report_date BETWEEN 0 AND 6
GROUP BY 1, 2

WITH reports AS (
    SELECT
        record_id, batch_id, event_ts,
        air_temp_internal, light_intensity_ppfd, nutrient_solution_ec, days_since_planting,
        (epoch_us(first_cut) - epoch_us(event_ts)) / 86400e6 AS days_to_harvest
    FROM telemetry
    JOIN (SELECT batch_id, min(harvested_at) AS first_cut FROM harvests GROUP BY 1) USING (batch_id)
    WHERE data_integrity_flag = 0 AND days_to_harvest >= 0
)
SELECT report.*, avg(earlier.air_temp_internal) AS temp_mean_24h
FROM reports AS report
JOIN reports AS earlier
    ON earlier.batch_id = report.batch_id
    AND earlier.event_ts >= report.event_ts - INTERVAL 24 HOUR
    AND (earlier.event_ts, earlier.record_id) <= (report.event_ts, report.record_id)
GROUP BY ALL

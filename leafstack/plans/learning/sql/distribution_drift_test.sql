WITH cuts AS (SELECT batch_id, min(harvested_at) AS cut, avg(actual_yield_g) AS actual FROM harvests GROUP BY 1),
samples AS (
    SELECT event_ts AS timed,
        unnest(['air_temp_internal', 'light_intensity_ppfd', 'air_humidity', 'co2_level_ambient']) AS measure,
        unnest([air_temp_internal, light_intensity_ppfd, air_humidity, co2_level_ambient]) AS value
    FROM telemetry
    WHERE data_integrity_flag = 0
    UNION ALL
    SELECT cut, 'yield_error', round(prediction_value - actual, 6)
    FROM (SELECT DISTINCT * FROM ml_predictions) JOIN cuts USING (batch_id)
    WHERE prediction_type = 'yield_g'
),
dated AS (
    SELECT *, timed > latest - INTERVAL 7 DAY AS recent
    FROM samples, (SELECT max(event_ts) AS latest FROM telemetry)
    WHERE value IS NOT NULL AND timed > latest - INTERVAL 12 MONTH
),
gaps AS (
    SELECT *, abs(sum(recent::INT) OVER up_to / nullif(sum(recent::INT) OVER whole, 0)
        - sum(1 - recent::INT) OVER up_to / nullif(sum(1 - recent::INT) OVER whole, 0)) AS gap
    FROM dated
    WINDOW whole AS (PARTITION BY measure), up_to AS (PARTITION BY measure ORDER BY value)
)
SELECT measure, count(*) FILTER (recent) AS recent_count, count(*) FILTER (NOT recent) AS baseline_count,
    max(gap) AS ks_statistic,
    1.358 * sqrt((recent_count + baseline_count) / nullif(recent_count * baseline_count, 0)) AS critical_value,
    coalesce(ks_statistic > critical_value, false) AS drifted
FROM unnest(['air_temp_internal', 'light_intensity_ppfd', 'air_humidity', 'co2_level_ambient', 'yield_error'])
    AS measures(measure)
LEFT JOIN gaps USING (measure)
GROUP BY measure

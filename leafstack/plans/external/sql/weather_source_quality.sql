WITH revised AS (
    FROM weather_history
    QUALIFY row_number() OVER (PARTITION BY location_id, observed_at ORDER BY ingested_at DESC, observation_id DESC) = 1
),
compared AS (
    SELECT
        *, if(temp_c BETWEEN -50 AND 60, temp_c, NULL) AS valid_temp,
        epoch_ms(observed_at) // 3600000 AS clock_hour,
        max(clock_hour) OVER () - min(clock_hour) OVER () + 1 AS all_hours,
        avg(valid_temp) OVER (PARTITION BY observed_at) AS consensus,
        lag(observed_at) OVER (PARTITION BY location_id ORDER BY observed_at) AS previous
    FROM revised
)
SELECT
    location_id,
    count(DISTINCT clock_hour) / max(all_hours) AS completeness,
    count(valid_temp) / count(*) AS validity,
    count(*) FILTER (round(abs(valid_temp - consensus), 9) <= 5) / greatest(count(valid_temp), 1) AS consistency,
    count(*) FILTER (ingested_at <= observed_at + INTERVAL 1 HOUR) / count(*) AS timeliness,
    count(*) FILTER (observed_at > previous + INTERVAL 1 HOUR) AS gaps,
    0.30 * completeness + 0.25 * validity + 0.25 * consistency + 0.15 * timeliness + 0.05 AS quality_score,
    CASE WHEN round(quality_score, 9) >= 0.95 THEN 'EXCELLENT'
         WHEN round(quality_score, 9) >= 0.85 THEN 'GOOD'
         WHEN round(quality_score, 9) >= 0.70 THEN 'ACCEPTABLE'
         ELSE 'POOR'
    END AS band
FROM compared
GROUP BY 1

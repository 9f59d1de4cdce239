WITH revised AS (
    FROM weather_history
    QUALIFY row_number() OVER (PARTITION BY location_id, observed_at ORDER BY ingested_at DESC, observation_id DESC) = 1
)
SELECT
    location_id,
    lag(observed_at) OVER (PARTITION BY location_id ORDER BY observed_at) AS last_observed_at,
    observed_at AS resumed_at,
    epoch(resumed_at - last_observed_at) / 3600 AS gap_hours,
    (SELECT count(DISTINCT farm_id) FROM sensors WHERE sensors.location_id = revised.location_id) AS farms_affected
FROM revised
WHERE temp_c BETWEEN -50 AND 60
QUALIFY gap_hours > 1

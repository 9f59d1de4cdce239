WITH first_cuts AS (SELECT batch_id, min(harvested_at) AS first_cut FROM harvests GROUP BY 1),
reports AS (
    SELECT
        *,
        [fresh_biomass_est, nutrient_solution_ec, vapor_pressure_deficit, light_intensity_ppfd, air_temp_internal]
            AS step
    FROM telemetry JOIN first_cuts USING (batch_id)
    WHERE event_ts <= first_cut AND list_count(step) = 5
)
SELECT
    record_id, batch_id,
    list(step) OVER (
        PARTITION BY batch_id ORDER BY event_ts, record_id ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS feature_steps,
    (epoch_us(first_cut) - epoch_us(event_ts)) / 86400e6 AS days_to_harvest
FROM reports
QUALIFY len(feature_steps) = 14

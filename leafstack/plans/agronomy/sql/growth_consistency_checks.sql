WITH measured AS (
    SELECT
        record_id, batch_id, event_ts,
        unnest(['BIOMASS_DECREASED', 'STAGE_BACKWARD']) AS rule_name,
        unnest([fresh_biomass_est, list_position(['Semis', 'Végétatif', 'Bouton', 'Récolte'], growth_stage)]) AS amount
    FROM telemetry
    WHERE batch_id IS NOT NULL
)
SELECT
    record_id, rule_name, batch_id,
    lag(record_id) OVER batch AS previous_record_id,
    lag(amount) OVER batch AS previous_value,
    amount AS current_value
FROM measured
WHERE amount IS NOT NULL
WINDOW batch AS (PARTITION BY batch_id, rule_name ORDER BY event_ts, record_id)
QUALIFY current_value < previous_value

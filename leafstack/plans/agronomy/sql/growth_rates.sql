WITH closing AS (
    SELECT *, event_ts::DATE AS report_date, fresh_biomass_est AS biomass_g
    FROM telemetry
    WHERE data_integrity_flag = 0 AND batch_id IS NOT NULL AND fresh_biomass_est > 0
    QUALIFY row_number() OVER (PARTITION BY batch_id, report_date ORDER BY event_ts DESC, record_id DESC) = 1
),
steps AS (
    SELECT
        *, lag(biomass_g) OVER batch AS previous,
        (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER batch)) / 86400e6 AS elapsed
    FROM closing
    WINDOW batch AS (PARTITION BY batch_id ORDER BY report_date)
)
SELECT
    batch_id, report_date, biomass_g,
    biomass_g - previous AS gain_g,
    (ln(biomass_g) - ln(previous)) / elapsed AS rgr,
    CASE WHEN previous IS NULL THEN NULL
         WHEN leaf_area_index_lai <= 0 THEN 0
         ELSE gain_g / (leaf_area_index_lai * elapsed)
    END AS nar
FROM steps

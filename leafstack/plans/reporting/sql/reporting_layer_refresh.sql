WITH reports AS (
    SELECT *, date_trunc('hour', event_ts) AS hr, event_ts::DATE AS dy, date_trunc('month', event_ts) AS mth
    FROM telemetry
),
valid AS (FROM reports WHERE data_integrity_flag = 0)
SELECT
    'executive_finance_daily' AS view_name,
    count(DISTINCT (dy, farm_id, parcel_id)) AS rows_written,
    count(*) AS source_rows
FROM reports WHERE data_integrity_flag IN (0, 1)
UNION ALL
SELECT 'science_lab_hourly', count(DISTINCT (hr, farm_id, rack_id, spectral_recipe_id)), count(*) FROM valid
UNION ALL
SELECT 'crop_cycle_analysis', count(DISTINCT (species_variety, spectral_recipe_id, batch_id)), count(*) FROM valid
UNION ALL
SELECT 'vertical_energy_efficiency', count(DISTINCT (hr, rack_id, level_index)), count(*) FROM valid
UNION ALL
SELECT 'disease_early_warning', count(DISTINCT (hr, rack_id, species_variety)), count(*) FROM valid
UNION ALL
SELECT 'nutrient_balance_daily', count(DISTINCT (dy, rack_id)), count(*) FROM valid
UNION ALL
SELECT 'labor_efficiency_monthly', count(DISTINCT (mth, zone_id)), count(*) FROM valid
UNION ALL
SELECT 'compliance_audit_monthly', count(DISTINCT (mth, parcel_id)), count(*) FROM valid

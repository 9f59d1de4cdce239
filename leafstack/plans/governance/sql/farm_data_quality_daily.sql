WITH ranges AS (
    SELECT unnest(names) AS name, low, high
    FROM (VALUES
        (['health_score', 'tip_burn_risk', 'risk_pest_outbreak', 'module_integrity_score', 'anomaly_confidence_score',
            'leak_detection_status', 'emergency_stop_status'], 0, 1),
        (['data_integrity_flag'], 0, 2), (['vapor_pressure_deficit', 'nutrient_solution_ec'], 0, 5),
        (['light_ratio_red_blue', 'irrigation_line_pressure', 'leaf_area_index_lai'], 0, 10),
        (['nutrient_fe_iron'], 0, 20), (['light_dli_accumulated'], 0, 50),
        (['air_humidity', 'nutrient_mg_magnesium', 'water_recycled_rate', 'chlorophyll_index_spad',
            'renewable_energy_pct'], 0, 100),
        (['nutrient_p_phosphorus'], 0, 200), (['nutrient_ca_calcium'], 0, 300),
        (['nutrient_n_total', 'nutrient_k_potassium'], 0, 500), (['light_intensity_ppfd'], 0, 2000),
        (['level_index'], 1, 10), (['water_ph'], 3, 10), (['water_temp'], 5, 35), (['air_temp_internal'], -10, 60),
        (['co2_level_ambient'], 200, 5000), (['air_pressure'], 900, 1100),
        (['fresh_biomass_est', 'days_since_planting'], 0, NULL)) AS listed(names, low, high)
),
cells AS (UNPIVOT (SELECT record_id AS id, COLUMNS(*)::VARCHAR FROM telemetry) ON * EXCLUDE (id)),
broken AS (
    SELECT id AS record_id, name
    FROM cells JOIN ranges USING (name)
    WHERE try_cast(value AS DOUBLE) < low OR try_cast(value AS DOUBLE) > high
),
days AS (
    SELECT farm_id, event_ts::DATE AS report_date, count(DISTINCT record_id) AS records,
        count(DISTINCT record_id) FILTER (name IS NOT NULL) AS failed_records, count(name) AS violations,
        list_sort(list_distinct(list(name))) AS violated_columns,
        100 * (records - failed_records) / records AS pass_pct
    FROM telemetry LEFT JOIN broken USING (record_id)
    GROUP BY 1, 2
)
SELECT *, pass_pct >= 99.5 AS meets_target,
    avg(pass_pct) OVER (PARTITION BY farm_id ORDER BY report_date RANGE INTERVAL 6 DAY PRECEDING) AS week_pass_pct
FROM days

"""Explicit schemas for the input tables. No inference is needed, so a stream can start on an empty folder."""

SCHEMAS = {
    "telemetry": """
        record_id bigint, event_ts timestamp, ingested_at timestamp, farm_id string, parcel_id string,
        zone_id string, rack_id string, level_index int, module_id string, sensor_hardware_id string,
        batch_id string, species_variety string, position_x_y string, spectral_recipe_id string,
        growth_stage string, quality_grade_prediction string, data_source_type string,
        data_integrity_flag int, air_temp_internal double, air_humidity double, vapor_pressure_deficit double,
        co2_level_ambient int, air_pressure double, ext_temp_nasa double, ext_humidity_nasa double,
        ext_solar_radiation double, hvac_load_pct double, water_temp double, water_ph double,
        water_recycled_rate double, irrigation_line_pressure double, nutrient_solution_ec double,
        nutrient_n_total double, nutrient_p_phosphorus double, nutrient_k_potassium double,
        nutrient_ca_calcium double, nutrient_mg_magnesium double, nutrient_fe_iron double,
        light_intensity_ppfd double, light_dli_accumulated double, light_ratio_red_blue double,
        light_far_red_intensity double, days_since_planting int, fresh_biomass_est double,
        biomass_accumulation_daily double, target_harvest_weight double, leaf_area_index_lai double,
        root_shoot_ratio double, relative_growth_rate double, net_assimilation_rate double,
        thermal_sum_accumulated double, predicted_yield_kg_m2 double, health_score double,
        chlorophyll_index_spad double, stomatal_conductance double, anthocyanin_index double,
        tip_burn_risk double, risk_pest_outbreak double, leaf_temp_delta double, leaf_wetness_duration double,
        essential_oil_yield double, energy_footprint_hourly double, predicted_energy_need_24h double,
        renewable_energy_pct double, energy_price_kwh double, market_price_kg double,
        lease_index_value double, daily_rent_cost double, lease_profitability_index double,
        labor_cost_pro_rata double, carbon_credit_value double, operational_cost_total double,
        master_compliance_index double, is_compliant_lease int, leak_detection_status int,
        emergency_stop_status int, system_reboot_count int, module_integrity_score double,
        anomaly_confidence_score double, source_reliability_score double, maintenance_urgency_score double,
        ref_n_target double, ref_p_target double, ref_k_target double, ref_ca_target double,
        ref_sum_thermal_target double, last_calibration_date date
    """,
    "sensor_readings": """
        reading_id bigint, event_ts timestamp, received_at timestamp, sensor_id string, farm_id string,
        zone_id string, sensor_type string, reading_value double, unit string, quality_score double
    """,
    "chamber_readings": """
        reading_id bigint, event_ts timestamp, received_at timestamp, sensor_id string, farm_id string,
        zone_id string, sensor_type string, reading_value double
    """,
    "raw_messages": """
        message_id bigint, topic string, received_at timestamp, message_key string, payload string
    """,
    "landing_files": """
        file_id bigint, folder string, file_name string, landed_at timestamp, file_text string
    """,
    "external_fetches": """
        fetch_id bigint, source_name string, category string, subject_id string, fetched_at timestamp,
        success boolean, duration_seconds double, error_text string, body string
    """,
    "sensors": """
        sensor_id string, sensor_type string, farm_id string, parcel_id string, zone_id string,
        rack_id string, level_index int, cultivar string, target_value double, latitude double,
        longitude double, location_id string, sensor_status string, health_score double, battery_level double,
        firmware_version string
    """,
    "plant_recipes": """
        recipe_row_id bigint, recipe_id string, recipe_version int, species_variety string,
        growth_stage string, recipe_type string, is_active int, target_temp_day double,
        target_temp_night double, target_humidity_min double, target_humidity_max double, target_vpd double,
        target_dli double, target_n_ppm double, target_ec double, target_ph double, optimization_score double,
        author string, validation_date date
    """,
    "harvests": """
        harvest_id bigint, batch_id string, rack_id string, harvested_at timestamp, actual_yield_g double,
        quality_score double, plants_harvested int, sale_date date, revenue_usd double, cogs_usd double,
        gross_margin_usd double, ebitda_usd double, yield_kg_m2_year double, cost_per_kg_usd double
    """,
    "ml_predictions": """
        prediction_id bigint, predicted_at timestamp, model_name string, model_version string,
        prediction_type string, zone_id string, batch_id string, prediction_value double,
        predicted_grade string, confidence double, features_json string, execution_time_ms int
    """,
    "alerts": """
        alert_id bigint, raised_at timestamp, farm_id string, module_id string, sensor_id string,
        severity string, resolved boolean, alert_text string,
        metadata struct<alert_type:string,criticality_score:double,affected:array<string>>
    """,
    "weather_history": """
        observation_id bigint, location_id string, observed_at timestamp, ingested_at timestamp,
        api_source string, latitude double, longitude double, temp_c double, humidity_pct double,
        pressure_hpa double, wind_speed_ms double, solar_radiation_w_m2 double
    """,
    "market_prices": """
        quote_id bigint, price_date date, product_code string, market_place string, country string,
        price_min_eur_kg double, price_max_eur_kg double, price_avg_eur_kg double, volume_tons double,
        quality_grade string
    """,
}


def get_column_types(table: str) -> dict[str, str]:
    """Map each column of an input table to its SQL type, in schema order."""
    tokens = [token.rstrip(",") for token in SCHEMAS[table].split()]
    return dict(zip(tokens[::2], tokens[1::2], strict=True))

SELECT
    record_id,
    sha256('test-salt:' || farm_id) AS farm_token,
    sha256('test-salt:' || parcel_id) AS parcel_token,
    right(sensor_hardware_id, 4) AS sensor_suffix,
    year(last_calibration_date) AS calibration_year,
    round(air_temp_internal) AS air_temp,
    trunc(fresh_biomass_est::VARCHAR::DECIMAL(36, 18) * 10)::DOUBLE / 10 AS biomass_g
FROM telemetry

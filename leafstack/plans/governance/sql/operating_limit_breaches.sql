SELECT
    record_id, event_ts, farm_id, rack_id,
    if(air_temp_internal < 18 OR air_temp_internal > 28, ['air_temp_internal'], [])
        || if(air_humidity < 50 OR air_humidity > 80, ['air_humidity'], [])
        || if(co2_level_ambient < 400 OR co2_level_ambient > 1200, ['co2_level_ambient'], []) AS breached,
    len(breached) AS breach_count
FROM telemetry
WHERE breach_count > 0

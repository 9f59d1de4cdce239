SELECT
    farm_id, max(event_ts) AS last_update,
    avg(ext_temp_nasa) FILTER (ext_temp_nasa > 0) AS outdoor_temp,
    avg(air_temp_internal) FILTER (air_temp_internal > 0) AS indoor_temp,
    avg(ext_humidity_nasa) FILTER (ext_humidity_nasa > 0) AS outdoor_humidity,
    avg(air_humidity) FILTER (air_humidity > 0) AS indoor_humidity,
    avg(ext_solar_radiation) FILTER (ext_solar_radiation > 0) AS solar_radiation,
    avg(light_intensity_ppfd) FILTER (light_intensity_ppfd > 0) AS led_ppfd,
    avg(vapor_pressure_deficit) FILTER (vapor_pressure_deficit > 0) AS vpd,
    avg(air_pressure) FILTER (air_pressure > 0) AS pressure,
    avg(air_temp_internal - ext_temp_nasa) FILTER (air_temp_internal > 0 AND ext_temp_nasa > 0) AS temp_delta
FROM telemetry
WHERE event_ts > (SELECT max(event_ts) FROM telemetry) - INTERVAL 6 HOUR
GROUP BY ALL

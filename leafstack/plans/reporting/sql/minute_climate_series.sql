SELECT
    date_trunc('minute', event_ts) AS minute_start, count(*) AS records,
    avg(air_temp_internal) AS air_temp, avg(water_temp) AS water_temp, avg(air_humidity) AS air_humidity,
    avg(co2_level_ambient) AS co2_ppm, avg(light_intensity_ppfd) AS ppfd, avg(light_dli_accumulated) AS dli,
    avg(light_far_red_intensity) AS far_red, avg(nutrient_n_total) AS nitrogen,
    avg(nutrient_p_phosphorus) AS phosphorus, avg(nutrient_k_potassium) AS potassium, avg(nutrient_fe_iron) AS iron,
    avg(leaf_temp_delta) AS leaf_delta, avg(100 * health_score) AS health_pct,
    avg(air_temp_internal - ext_temp_nasa) AS in_out_delta
FROM telemetry
GROUP BY 1

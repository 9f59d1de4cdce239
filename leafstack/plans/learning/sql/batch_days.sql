SELECT
    batch_id, event_ts::DATE AS event_date,
    avg(air_temp_internal) AS temp_mean, avg(light_intensity_ppfd) AS par_mean, avg(air_humidity) AS humidity_mean,
    avg(co2_level_ambient) AS co2_mean, stddev_pop(air_temp_internal) AS temp_stddev, yield_g
FROM telemetry
JOIN (SELECT batch_id, avg(actual_yield_g) AS yield_g FROM harvests GROUP BY 1) USING (batch_id)
WHERE data_integrity_flag = 0 AND yield_g IS NOT NULL
GROUP BY ALL

SELECT
    farm_id, zone_id,
    coalesce(avg(air_temp_internal), 0) AS temp_mean,
    coalesce(avg(light_intensity_ppfd), 0) AS par_mean,
    coalesce(avg(air_humidity), 0) AS humidity_mean,
    coalesce(avg(co2_level_ambient), 0) AS co2_mean,
    coalesce(stddev_pop(air_temp_internal), 0) AS temp_stddev
FROM telemetry
WHERE zone_id IN ('Z1', 'Z2', 'Z3') AND event_ts > (SELECT max(event_ts) FROM telemetry) - INTERVAL 24 HOUR
GROUP BY ALL

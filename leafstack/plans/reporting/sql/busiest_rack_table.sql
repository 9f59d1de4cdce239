SELECT
    row_number() OVER (ORDER BY count(*) DESC, zone_id, rack_id, species_variety) AS list_position,
    zone_id, rack_id, species_variety, count(*) AS records,
    avg(air_temp_internal) AS avg_temp, avg(air_humidity) AS avg_humidity, avg(water_ph) AS avg_ph,
    avg(nutrient_solution_ec) AS avg_ec, avg(co2_level_ambient) AS avg_co2, avg(light_intensity_ppfd) AS avg_ppfd,
    avg(health_score) AS avg_health
FROM telemetry
GROUP BY zone_id, rack_id, species_variety
QUALIFY list_position <= 50

SELECT
    farm_id, zone_id, count(*) AS samples,
    avg(nutrient_n_total / nullif(nutrient_p_phosphorus, 0)) AS n_p_ratio,
    avg(nutrient_n_total / nullif(nutrient_k_potassium, 0)) AS n_k_ratio,
    avg(nutrient_ca_calcium / nullif(nutrient_mg_magnesium, 0)) AS ca_mg_ratio,
    avg(light_intensity_ppfd) AS avg_ppfd,
    avg(light_ratio_red_blue) AS avg_red_blue
FROM telemetry
GROUP BY ALL

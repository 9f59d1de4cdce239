WITH reports AS (
    SELECT
        *, air_temp_internal AS t, light_intensity_ppfd AS p, co2_level_ambient AS c,
        0.6108 * exp(17.27 * t / nullif(t + 237.3, 0)) * (1 - air_humidity / 100) AS v,
        coalesce(list_position(['Semis', 'Végétatif', 'Bouton', 'Récolte'], growth_stage), 5) AS stage
    FROM telemetry
)
SELECT
    record_id,
    v AS vpd_kpa,
    100 * (0.05 * p / nullif(1 + 0.05 * p / 800, 0)) * (c / nullif(c + 400, 0))
        * exp(-0.5 * pow((t - 25) / 10, 2)) AS photosynthesis,
    if(v + p IS NULL, NULL, greatest(0, v * (p / 100) * exp(-v / 1.5))) AS transpiration,
    if(v + p + c IS NULL, NULL,
        0.3 * CASE WHEN v > 1.5 THEN 0.7 WHEN v < 0.8 THEN 0.9 ELSE 0.85 END
            * if(p > 0, least(1, p / 500), 0.1) * if(c > 0, 200 / nullif(c - 200, 0), 1)) AS conductance,
    fresh_biomass_est * [0.10, 0.12, 0.20, 0.22, 0.15][stage] AS dry_biomass_g,
    [30, 40, 45, 42, 35][stage] * CASE
        WHEN ref_n_target <= 0 THEN 1
        WHEN nutrient_n_total + ref_n_target IS NOT NULL THEN least(1.2, nutrient_n_total / ref_n_target)
    END AS chlorophyll
FROM reports

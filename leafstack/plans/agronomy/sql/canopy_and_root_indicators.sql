WITH newest AS (
    FROM plant_recipes
    QUALIFY row_number() OVER (
        PARTITION BY recipe_id, species_variety, growth_stage ORDER BY recipe_version DESC, recipe_row_id DESC) = 1
),
in_force AS (
    FROM newest WHERE is_active = 1
    QUALIFY row_number() OVER (PARTITION BY species_variety, growth_stage ORDER BY recipe_id) = 1
),
reports AS (
    SELECT
        *, vapor_pressure_deficit - 1 AS dryness,
        0.15 * abs(dryness) + 0.09 * abs(nutrient_solution_ec - coalesce(target_ec, 1.8)) AS boost,
        CASE WHEN growth_stage = 'Bouton' THEN 3.2 + fresh_biomass_est / 100
             WHEN days_since_planting < 15 THEN 0.5 + 0.15 * days_since_planting
             WHEN days_since_planting IS NOT NULL THEN 2.8 + (fresh_biomass_est - 40) / 60
        END AS leaves
    FROM telemetry LEFT JOIN in_force USING (species_variety, growth_stage)
)
SELECT
    record_id,
    if(leaves < 0.5, 0.5, leaves) AS leaf_area_index,
    CASE growth_stage WHEN 'Semis' THEN 0.6 WHEN 'Bouton' THEN 0.35 WHEN 'Récolte' THEN 0.3 ELSE 0.4 END
        * (1 + 0.1 * if(abs(dryness) > 2, 2 * sign(dryness), dryness)) AS root_shoot_ratio,
    0.015 * fresh_biomass_est * (1 + if(boost > 0.5, 0.5, boost)) AS oil_g,
    40000 * water_temp * (1 - abs(water_ph - 6.5) / 5) * (1 + water_recycled_rate / 100) AS microbes_per_ml
FROM reports

WITH recipes AS (
    FROM plant_recipes
    QUALIFY row_number() OVER (
        PARTITION BY species_variety, growth_stage ORDER BY recipe_version DESC, recipe_row_id DESC) = 1
),
messages AS (SELECT message_id, try_cast(payload AS JSON) AS doc FROM raw_messages WHERE topic = 'edge.raw'),
scored AS (
    SELECT
        message_id, doc, recipe_id,
        try_cast(doc ->> 'air_temp_internal' AS DOUBLE) AS t,
        try_cast(doc ->> 'air_humidity' AS DOUBLE) AS h,
        try_cast(doc ->> 'water_ph' AS DOUBLE) AS ph,
        0.6108 * exp(17.27 * coalesce(t, 25) / (coalesce(t, 25) + 237.3)) * (1 - coalesce(h, 60) / 100) AS exact_vpd,
        round(exact_vpd, 3) AS vpd,
        t - target_temp_day AS temp_deviation,
        ph - target_ph AS ph_deviation,
        round(100 - 2 * abs(temp_deviation) - 10 * abs(ph_deviation) - 5 * abs(vpd - 1), 6) AS health_score,
        upper(doc ->> 'drift_type') AS drift_type,
        coalesce(health_score < 80 OR ph < 5.5 OR ph > 7 OR drift_type IS NOT NULL, false) AS has_anomaly
    FROM messages
    JOIN recipes ON species_variety = (doc ->> 'species_variety') AND growth_stage = (doc ->> 'growth_stage')
)
SELECT
    message_id, recipe_id, vpd AS calculated_vpd,
    CASE WHEN exact_vpd < 0.4 THEN 'LOW' WHEN exact_vpd > 1.6 THEN 'HIGH' ELSE 'OPTIMAL' END AS vpd_status,
    temp_deviation, ph_deviation, health_score, drift_type, has_anomaly
FROM scored

WITH racks AS (
    SELECT
        rack_id, species_variety,
        count(*) AS sample_size,
        avg(fresh_biomass_est) AS avg_biomass,
        var_pop(fresh_biomass_est) AS var_biomass,
        stddev_pop(fresh_biomass_est) AS std_biomass,
        avg_biomass - 1.96 * std_biomass / sqrt(sample_size) AS ci_lower,
        avg_biomass + 1.96 * std_biomass / sqrt(sample_size) AS ci_upper,
        avg(essential_oil_yield) AS avg_oil_yield,
        avg_biomass * avg_oil_yield AS performance_score
    FROM telemetry
    WHERE data_integrity_flag = 0 AND fresh_biomass_est IS NOT NULL
        AND event_ts > (SELECT max(event_ts) FROM telemetry) - INTERVAL 30 DAY
    GROUP BY 1, 2
)
SELECT
    rack.*,
    count(*) FILTER (rack.ci_lower - other.ci_upper > 1e-9) AS racks_beaten,
    count(*) FILTER (other.ci_lower - rack.ci_upper > 1e-9) AS beaten_by
FROM racks AS rack
JOIN racks AS other ON rack.species_variety IS NOT DISTINCT FROM other.species_variety
GROUP BY ALL

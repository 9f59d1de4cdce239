WITH optimum AS (
    SELECT
        t / 10 AS temp_opt, e / 10 AS ec_target, d / 10 AS dli_target,
        0.6 * (100 - 1.5 * pow(temp_opt - 24, 2)) + 0.4 * (100 - 5 * pow(ec_target - 1.8, 2))
            - 2.5 * dli_target AS optimization_score
    FROM range(180, 281) AS temperatures(t), range(12, 26) AS conductivities(e), range(100, 201) AS lights(d)
    ORDER BY optimization_score DESC
    LIMIT 1
),
racks AS (
    SELECT
        rack_id, avg(fresh_biomass_est) AS avg_biomass_g, avg(essential_oil_yield) AS avg_oil_pct,
        avg_biomass_g / nullif(avg(energy_footprint_hourly), 0) AS efficiency
    FROM telemetry
    WHERE event_ts > (SELECT max(event_ts) FROM telemetry) - INTERVAL 30 DAY
    GROUP BY 1
)
SELECT * FROM racks, optimum

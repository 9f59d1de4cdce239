SELECT
    facet, label, count(*) AS records,
    100 * avg((data_integrity_flag > 0)::INT) AS flagged_pct,
    avg(source_reliability_score) AS avg_reliability
FROM telemetry UNPIVOT INCLUDE NULLS (label FOR facet IN (zone_id, species_variety, growth_stage, data_source_type))
GROUP BY ALL

SELECT
    date_trunc('month', event_ts)::DATE AS report_month, zone_id,
    sum(labor_cost_pro_rata) AS total_labor_cost_eur,
    sum(fresh_biomass_est) AS total_production_g,
    total_labor_cost_eur / nullif(total_production_g / 1000, 0) AS labor_cost_per_kg,
    sum(system_reboot_count)::BIGINT AS intervention_count_est
FROM telemetry
WHERE data_integrity_flag = 0
GROUP BY 1, 2

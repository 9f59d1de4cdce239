SELECT
    date_trunc('month', event_ts)::DATE AS audit_month, parcel_id,
    100 * avg(is_compliant_lease) AS lease_compliance_rate_pct,
    min(lease_index_value) AS lease_index_applied,
    sum(carbon_credit_value) AS total_carbon_credits,
    avg(water_recycled_rate) AS avg_water_recycling_pct,
    avg(renewable_energy_pct) AS avg_green_energy_usage,
    avg(master_compliance_index) AS global_compliance_score
FROM telemetry
WHERE data_integrity_flag = 0
GROUP BY ALL

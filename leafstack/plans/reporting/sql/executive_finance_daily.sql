SELECT
    event_ts::DATE AS report_date, farm_id, parcel_id,
    sum(energy_footprint_hourly * energy_price_kwh) AS total_energy_cost_eur,
    avg(daily_rent_cost) AS daily_lease_cost_eur,
    sum(operational_cost_total) AS total_opex_eur,
    avg(market_price_kg) AS market_price_avg,
    sum(biomass_accumulation_daily / 1000) AS production_kg_daily,
    production_kg_daily * market_price_avg AS potential_revenue_eur,
    avg(lease_profitability_index) AS profitability_index,
    avg(master_compliance_index) AS compliance_score_pct,
    sum(carbon_credit_value) AS carbon_credits_eur,
    avg(water_recycled_rate) AS water_efficiency_pct
FROM telemetry
WHERE data_integrity_flag IN (0, 1)
GROUP BY 1, 2, 3

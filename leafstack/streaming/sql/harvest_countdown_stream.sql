SELECT
    record_id, rack_id, batch_id,
    if(biomass_accumulation_daily > 0.1, biomass_accumulation_daily, 0.1) AS growth_rate,
    greatest(0, (coalesce(target_harvest_weight, 50) - fresh_biomass_est) / growth_rate) AS days_remaining,
    CASE WHEN epoch(event_ts) + 86400 * days_remaining < epoch(TIMESTAMP '10000-01-01')
        THEN make_timestamp(epoch_us(event_ts) + (days_remaining * 86400e6)::BIGINT)::DATE
    END AS predicted_harvest_date
FROM telemetry
WHERE fresh_biomass_est IS NOT NULL

SELECT
    sale_date,
    sum(revenue_usd) AS revenue_usd,
    sum(cogs_usd) AS cogs_usd,
    sum(gross_margin_usd) AS gross_margin_usd,
    sum(ebitda_usd) AS ebitda_usd,
    avg(yield_kg_m2_year) AS yield_kg_m2_year,
    avg(cost_per_kg_usd) AS cost_per_kg_usd,
    sum(plants_harvested)::BIGINT AS plants_harvested
FROM harvests
WHERE sale_date IS NOT NULL
GROUP BY ALL

WITH quotes AS (
    SELECT *, coalesce(price_avg_eur_kg, (price_min_eur_kg + price_max_eur_kg) / 2) AS quoted
    FROM market_prices
    QUALIFY row_number() OVER (PARTITION BY product_code, market_place, price_date ORDER BY quote_id DESC) = 1
),
countries AS (
    SELECT product_code, price_date, country, avg(quoted) AS price
    FROM quotes WHERE quoted > 0 AND country IS NOT NULL
    GROUP BY ALL
),
spreads AS (
    SELECT
        product_code, price_date,
        first(country ORDER BY round(price, 9), country) AS low_country,
        first(country ORDER BY round(price, 9) DESC, country) AS high_country,
        max(price) - min(price) AS spread_eur,
        100 * spread_eur / min(price) AS spread_pct,
        max(price) FILTER (country = 'MA') AS ma,
        max(price) FILTER (country = 'FR') AS fr
    FROM countries
    GROUP BY 1, 2
    HAVING count(*) >= 2
)
SELECT
    * EXCLUDE (ma, fr),
    round(spread_pct, 9) > 50 AS arbitrage,
    fr / ma AS export_ratio,
    round(export_ratio, 9) > 5 AS export_potential,
    if(fr IS NULL, NULL, 0.2 * ma) AS local_margin,
    fr - 0.8 * ma - 2 AS export_margin,
    CASE WHEN round(export_margin, 9) > round(2 * local_margin, 9) THEN 'export'
         WHEN export_ratio IS NOT NULL THEN 'local'
    END AS strategy
FROM spreads

WITH quotes AS (
    SELECT *, coalesce(price_avg_eur_kg, (price_min_eur_kg + price_max_eur_kg) / 2) AS price
    FROM market_prices
    QUALIFY row_number() OVER (PARTITION BY product_code, market_place, price_date ORDER BY quote_id DESC) = 1
)
SELECT
    product_code, market_place, price_date, price,
    median(price) OVER (series ORDER BY price_date RANGE INTERVAL 2 DAY PRECEDING) AS smoothed_price,
    round(abs(price - avg(price) OVER series), 9) > round(2 * stddev_pop(price) OVER series, 9) AS is_outlier,
    count(*) OVER same_day AS sources,
    sources < 3 OR round(stddev_pop(price) OVER same_day, 9) > round(0.15 * avg(price) OVER same_day, 9) AS gate_alert
FROM quotes
WHERE price > 0
WINDOW series AS (PARTITION BY product_code, market_place), same_day AS (PARTITION BY product_code, price_date)

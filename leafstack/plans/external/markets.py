"""Wholesale herb prices: cross-country spreads, smoothing and data quality checks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, collect_list, sort_array, stddev_pop, unix_date

from leafstack.functions.basics import alias_columns
from leafstack.jobs import job
from leafstack.operators.joins import lookup_join
from leafstack.sources.tables import read_table

HOME_COUNTRY, EXPORT_COUNTRY = "MA", "FR"
PRODUCTION_COST_SHARE = 0.8
HOME_MARGIN_SHARE = 0.2
EXPORT_COST_EUR_KG = 2


def resolve_effective_prices(quotes: DataFrame) -> DataFrame:
    """Return the latest price per product, market and day, using the min/max midpoint if the average is null."""
    price_sql = "coalesce(price_avg_eur_kg, (price_min_eur_kg + price_max_eur_kg) / 2)"
    latest_quote_aggs = alias_columns(
        price=f"max_by({price_sql}, quote_id)", country="max_by(country, quote_id)"
    )
    return (
        quotes.groupBy("product_code", "market_place", "price_date")
        .agg(*latest_quote_aggs)
        .filter("price > 0")
    )


def compute_price_spreads(quotes: DataFrame) -> DataFrame:
    """Compute the cross-country price spread and the export or local sales strategy per product and day."""
    country_prices = (
        resolve_effective_prices(quotes)
        .filter("country IS NOT NULL")
        .groupBy("product_code", "price_date", "country")
        .agg(avg("price").alias("price"))
    )
    spread_aggs = alias_columns(
        countries="count(*)",
        low_country="min_by(country, struct(round(price, 9), country))",
        high_country="min_by(country, struct(-round(price, 9), country))",
        spread_eur="max(price) - min(price)",
        spread_pct="100 * (max(price) - min(price)) / min(price)",
        home=f"max(price) FILTER (WHERE country = '{HOME_COUNTRY}')",
        abroad=f"max(price) FILTER (WHERE country = '{EXPORT_COUNTRY}')",
    )
    margins = alias_columns(
        export_ratio="abroad / home",
        local_margin=f"if(abroad IS NOT NULL, {HOME_MARGIN_SHARE} * home, NULL)",
        export_margin=f"abroad - {PRODUCTION_COST_SHARE} * home - {EXPORT_COST_EUR_KG}",
    )
    return (
        country_prices.groupBy("product_code", "price_date")
        .agg(*spread_aggs)
        .filter("countries >= 2")
        .select("*", *margins)
        .selectExpr(
            "product_code",
            "price_date",
            "low_country",
            "high_country",
            "spread_eur",
            "spread_pct",
            "round(spread_pct, 9) > 50 AS arbitrage",
            "export_ratio",
            "round(export_ratio, 9) > 5 AS export_potential",
            "local_margin",
            "export_margin",
            """CASE round(export_margin, 9) > round(2 * local_margin, 9)
                   WHEN true THEN 'export' WHEN false THEN 'local'
               END AS strategy""",
        )
    )


def smooth_prices(quotes: DataFrame) -> DataFrame:
    """Return each price with its three-day rolling median, an outlier flag and a daily data quality flag.

    Window partitions hold one row per day, so their size does not depend on the number of quotes or markets.
    """
    # The join below pushes this filter to one side. Applying it to both lets Spark reuse the shuffle of the quotes.
    prices = resolve_effective_prices(quotes).filter(
        "product_code IS NOT NULL AND price_date IS NOT NULL"
    )
    series_window = Window.partitionBy("product_code", "market_place")
    rolling_window = series_window.orderBy(unix_date("price_date")).rangeBetween(-2, 0)
    prices_with_stats = prices.withColumns(
        {
            "recent": sort_array(collect_list("price").over(rolling_window)),
            "usual": avg("price").over(series_window),
            "deviation": stddev_pop("price").over(series_window),
        }
    )
    daily_quality = prices.groupBy("product_code", "price_date").agg(
        *alias_columns(
            sources="count(*)",
            gate_alert="count(*) < 3 OR round(stddev_pop(price), 9) > round(0.15 * avg(price), 9)",
        )
    )
    return lookup_join(
        prices_with_stats, daily_quality, ["product_code", "price_date"]
    ).selectExpr(
        "product_code",
        "market_place",
        "price_date",
        "price",
        "(recent[int((size(recent) - 1) / 2)] + recent[int(size(recent) / 2)]) / 2 AS smoothed_price",
        "round(abs(price - usual), 9) > round(2 * deviation, 9) AS is_outlier",
        "sources",
        "gate_alert",
    )


@job
def market_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily price spreads between countries and recommend selling locally or exporting."""
    return compute_price_spreads(read_table(spark, data_dir, "market_prices"))


@job
def price_smoothing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth market prices, flagging outliers and days with too few sources or high price dispersion."""
    return smooth_prices(read_table(spark, data_dir, "market_prices"))

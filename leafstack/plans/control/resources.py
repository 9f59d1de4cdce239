"""Time-of-use energy costs and allocation of farm resource budgets to zones."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, date_trunc, expr, to_date

from leafstack.functions.aggregates import sum_aggs
from leafstack.functions.basics import TOLERANCE, first_match, alias_columns, translate
from leafstack.jobs import job
from leafstack.operators.picking import resolve_as_of, filter_lookback
from leafstack.sources.tables import read_table
from leafstack.vocabulary import EUR_PER_DIRHAM

# Tariff band -> (SQL predicate, price in dirhams per kWh). No price is published for the remaining hours.
TARIFF_BANDS = {
    "OFF_PEAK": ("hour(hour_start) NOT BETWEEN 7 AND 22", 0.6792),
    "DAY": ("hour(hour_start) BETWEEN 7 AND 16", 1.0542),
    "PEAK": (
        "hour(hour_start) BETWEEN 17 AND 21 AND month(hour_start) IN (12, 1, 2)",
        1.4691,
    ),
    "EVENING": ("hour(hour_start) = 22", 1.0542),
}
ZONE_PRIORITIES = {"Z1": 0.5, "Z2": 0.3, "Z3": 0.2}
FARM_BUDGETS = {"light_hours": 16, "water_liters": 1000, "nutrients_ml": 500}


def _tariff_price() -> Column:
    return translate("band", {name: price for name, (_, price) in TARIFF_BANDS.items()})


def _aggregate_hourly_energy(telemetry: DataFrame) -> DataFrame:
    grid_energy_sql = (
        "energy_footprint_hourly * (1 - coalesce(renewable_energy_pct, 0) / 100)"
    )
    band = first_match(
        ((expr(predicate), name) for name, (predicate, _) in TARIFF_BANDS.items()),
        "UNPRICED",
    )
    return (
        telemetry.filter("energy_footprint_hourly IS NOT NULL")
        .groupBy("farm_id", date_trunc("hour", "event_ts").alias("hour_start"))
        .agg(*sum_aggs(used="energy_footprint_hourly", drawn=grid_energy_sql))
        .withColumn("band", band)
    )


def energy_costs(telemetry: DataFrame) -> DataFrame:
    """Compute total, peak-hour and grid energy usage and total cost per farm, day and tariff band."""
    return (
        _aggregate_hourly_energy(telemetry)
        .groupBy("farm_id", to_date("hour_start").alias("report_date"), "band")
        .agg(
            *alias_columns(
                energy_kwh="sum(used)", peak_hour_kwh="max(used)", grid_kwh="sum(drawn)"
            )
        )
        .withColumn("cost_dh", col("energy_kwh") * _tariff_price())
        .withColumn("cost_eur", col("cost_dh") * EUR_PER_DIRHAM)
    )


def find_peak_usage_hours(telemetry: DataFrame, headroom: float) -> DataFrame:
    """Return the hours in which a farm's usage exceeds ``headroom`` times its hourly mean for that day."""
    farm_day_window = Window.partitionBy("farm_id", to_date("hour_start"))
    _, off_peak_price = TARIFF_BANDS["OFF_PEAK"]
    return (
        _aggregate_hourly_energy(telemetry)
        .selectExpr("farm_id", "hour_start", "band", "used AS energy_kwh")
        .withColumn("limit_kwh", headroom * avg("energy_kwh").over(farm_day_window))
        .withColumn("excess_kwh", expr("energy_kwh - limit_kwh"))
        .filter(col("excess_kwh") > TOLERANCE)
        .withColumn(
            "off_peak_saving_dh", col("excess_kwh") * (_tariff_price() - off_peak_price)
        )
    )


def allocate_zone_budgets(
    telemetry: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Allocate each farm's budgets to zones by priority (``planned``) and active module count (``reallocated``)."""
    recent = filter_lookback(
        telemetry,
        "event_ts",
        timedelta(days=1),
        resolve_as_of(telemetry, "event_ts", as_of),
    )
    active = recent.filter(
        col("zone_id").isin(*ZONE_PRIORITIES) & col("module_id").isNotNull()
    )
    zone_count_exprs = {
        f"need_{zone}": f"count_if(zone_id = '{zone}')" for zone in ZONE_PRIORITIES
    }
    module_count_aggs = alias_columns(total_need="count(*)", **zone_count_exprs)
    zones_sql = ", ".join(
        f"'{zone}', need_{zone}, {share}D" for zone, share in ZONE_PRIORITIES.items()
    )
    budgets_sql = ", ".join(
        f"'{resource}', {budget}D" for resource, budget in FARM_BUDGETS.items()
    )
    return (
        active.select("farm_id", "zone_id", "module_id")
        .distinct()
        .groupBy("farm_id")
        .agg(*module_count_aggs)
        .selectExpr(
            "farm_id",
            "total_need",
            f"stack({len(ZONE_PRIORITIES)}, {zones_sql}) AS (zone_id, need, share)",
        )
        .selectExpr(
            "*", f"stack({len(FARM_BUDGETS)}, {budgets_sql}) AS (resource, budget)"
        )
        .selectExpr(
            "farm_id",
            "zone_id",
            "resource",
            "need",
            "budget * share AS planned",
            "budget * need / total_need AS reallocated",
        )
    )


@job
def tariff_band_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each farm's daily energy cost by time-of-use tariff band."""
    return energy_costs(read_table(spark, data_dir, "telemetry"))


@job
def peak_load_shaving(
    spark: SparkSession, data_dir: str, *, headroom: float = 1.5
) -> DataFrame:
    """Find each farm's peak usage hours and the savings from shifting the excess load to the off-peak tariff."""
    return find_peak_usage_hours(read_table(spark, data_dir, "telemetry"), headroom)


@job
def zone_resource_allocation(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Allocate each farm's light, water and nutrient budgets to its zones, by priority and by demand."""
    return allocate_zone_budgets(read_table(spark, data_dir, "telemetry"), as_of)

"""Dashboard filter values and drilldowns by rack, batch, zone and time of day."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_trunc

from leafstack.functions.aggregates import mean_aggs
from leafstack.functions.basics import alias_columns
from leafstack.jobs import job
from leafstack.operators.picking import resolve_as_of, filter_lookback
from leafstack.plans.reporting.dashboards import (
    DAY_PERIOD_SQL,
    build_climate_weather_aggregates,
)
from leafstack.sources.tables import read_table

VOLUME_FACETS = ("zone_id", "species_variety", "growth_stage", "data_source_type")
TELEMETRY_FILTERS = ("farm_id", "zone_id", "rack_id", "batch_id")
ALERT_FILTERS = ("severity", "module_id")


def _filter_recent(df: DataFrame, hours: int, as_of: datetime | None) -> DataFrame:
    return filter_lookback(
        df, "event_ts", timedelta(hours=hours), resolve_as_of(df, "event_ts", as_of)
    )


def compute_volume_facets(telemetry: DataFrame) -> DataFrame:
    """Compute record count, flagged percentage and mean reliability for every facet value in a single scan."""
    partial_aggs = alias_columns(
        reports="count(*)",
        flagged="count_if(data_integrity_flag > 0)",
        reliability="sum(source_reliability_score)",
        rated="count(source_reliability_score)",
    )
    final_aggs = alias_columns(
        records="sum(reports)",
        flagged_pct="100 * sum(flagged) / sum(reports)",
        avg_reliability="try_divide(sum(reliability), sum(rated))",
    )
    return (
        telemetry.groupBy(*VOLUME_FACETS)
        .agg(*partial_aggs)
        .unpivot(
            ["reports", "flagged", "reliability", "rated"],
            VOLUME_FACETS,
            "facet",
            "label",
        )
        .groupBy("facet", "label")
        .agg(*final_aggs)
    )


def get_filter_values(telemetry: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the distinct non-empty values of each dashboard filter column."""

    def unpivot_filters(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        return (
            df.select(*columns).distinct().unpivot([], columns, "filter_name", "choice")
        )

    return (
        unpivot_filters(telemetry, TELEMETRY_FILTERS)
        .union(unpivot_filters(alerts, ALERT_FILTERS))
        .filter("choice != ''")
        .distinct()
    )


def compute_probe_statistics(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and compute count, mean, min, max and standard deviation per zone and probe type."""
    group_keys = ("farm_id", "zone_id", "sensor_type")
    aggs = alias_columns(
        readings="count(reading_value)",
        avg_value="avg(reading_value)",
        min_value="min(reading_value)",
        max_value="max(reading_value)",
        std_value="stddev_pop(reading_value)",
    )
    return (
        readings.select("reading_id", *group_keys, "reading_value")
        .distinct()
        .groupBy(*group_keys)
        .agg(*aggs)
    )


@job
def rack_health_minute_series(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 24,
    as_of: datetime | None = None
) -> DataFrame:
    """Compute mean plant health percentage per rack and minute, over the last day by default."""
    health_df = _filter_recent(
        read_table(spark, data_dir, "telemetry"), hours, as_of
    ).filter("health_score IS NOT NULL")
    minute_start = date_trunc("minute", "event_ts").alias("minute_start")
    return health_df.groupBy(minute_start, "rack_id").agg(
        *alias_columns(records="count(*)", health_pct="100 * avg(health_score)")
    )


@job
def batch_yield_hourly_series(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 168,
    as_of: datetime | None = None
) -> DataFrame:
    """Compute mean predicted yield per batch and hour, over the last week by default."""
    recent_df = _filter_recent(read_table(spark, data_dir, "telemetry"), hours, as_of)
    return (
        recent_df.filter("batch_id IS NOT NULL AND predicted_yield_kg_m2 IS NOT NULL")
        .groupBy(date_trunc("hour", "event_ts").alias("hour_start"), "batch_id")
        .agg(*mean_aggs(predicted_yield_kg_m2="predicted_yield_kg_m2"))
    )


@job
def farm_weather_tiles(
    spark: SparkSession, data_dir: str, *, hours: int = 6, as_of: datetime | None = None
) -> DataFrame:
    """Compute mean indoor climate and outdoor weather per farm, over the last six hours by default."""
    recent_df = _filter_recent(read_table(spark, data_dir, "telemetry"), hours, as_of)
    return recent_df.groupBy("farm_id").agg(
        *alias_columns(last_update="max(event_ts)"), *build_climate_weather_aggregates()
    )


@job
def day_period_sunlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean solar radiation per farm and period of day (morning, midday, afternoon, night)."""
    solar_df = read_table(spark, data_dir, "telemetry").filter(
        "ext_solar_radiation > 0"
    )
    day_period = alias_columns(day_period=DAY_PERIOD_SQL.format(time="event_ts"))
    aggs = alias_columns(records="count(*)", solar_radiation="avg(ext_solar_radiation)")
    return solar_df.groupBy("farm_id", *day_period).agg(*aggs)


@job
def telemetry_volume_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record counts and data quality metrics by zone, variety, growth stage and data source."""
    return compute_volume_facets(read_table(spark, data_dir, "telemetry"))


@job
def dashboard_filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard filter options for farm, zone, rack, batch, alert severity and alerting module."""
    return get_filter_values(
        read_table(spark, data_dir, "telemetry"), read_table(spark, data_dir, "alerts")
    )


@job
def zone_probe_snapshot(
    spark: SparkSession, data_dir: str, *, hours: int = 1, as_of: datetime | None = None
) -> DataFrame:
    """Compute probe statistics per zone, over the last hour by default."""
    return compute_probe_statistics(
        _filter_recent(read_table(spark, data_dir, "sensor_readings"), hours, as_of)
    )

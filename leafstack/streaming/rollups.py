"""Streaming aggregations that accept arbitrarily late data.

A watermark would drop late rows, and state would be unbounded without one, so state is kept in the output table
instead. Each micro-batch appends partial aggregates, which are compacted periodically and merged on read.
Means are stored with their sums and counts so that they can be merged.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_trunc, expr, try_divide

from leafstack.functions.aggregates import sum_aggs
from leafstack.functions.basics import alias_columns, year_month
from leafstack.jobs import job
from leafstack.sinks.output import Output
from leafstack.sources.tables import stream_table
from leafstack.streaming.runner import build_merge_on_read_query, run_streams

_RACK_KEYS = ("farm_id", "rack_id", "species_variety")
_RACK_HOUR_KEYS = ("hour_start", *_RACK_KEYS)
_RACK_MEANS = {
    "avg_temp": "air_temp_internal",
    "avg_humidity": "air_humidity",
    "avg_biomass_est": "fresh_biomass_est",
}
_ZONE_SENSOR_KEYS = ("farm_id", "zone_id", "sensor_type")
_ZONE_MINUTE_KEYS = ("minute_start", *_ZONE_SENSOR_KEYS)


def _mergeable_mean(name: str, sum_sql: str, count_sql: str) -> list[Column]:
    return alias_columns(
        **{
            name: f"try_divide({sum_sql}, {count_sql})",
            f"{name}_sum": sum_sql,
            f"{name}_count": count_sql,
        }
    )


def rack_hours(telemetry: DataFrame) -> DataFrame:
    """Aggregate valid reports by hour, rack and variety."""
    mean_aggs = [
        agg
        for name, col in _RACK_MEANS.items()
        for agg in _mergeable_mean(name, f"sum({col})", f"count({col})")
    ]
    other_aggs = alias_columns(
        readings="count(*)",
        max_temp="max(air_temp_internal)",
        min_temp="min(air_temp_internal)",
        total_par_light="sum(light_intensity_ppfd)",
    )
    return (
        telemetry.filter("data_integrity_flag = 0")
        .withColumns(
            {
                "year_month": year_month("event_ts"),
                "hour_start": date_trunc("hour", "event_ts"),
            }
        )
        .groupBy("year_month", *_RACK_HOUR_KEYS)
        .agg(*other_aggs, *mean_aggs)
    )


def merge_rack_hours(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`rack_hours`."""
    mean_aggs = [
        agg
        for name in _RACK_MEANS
        for agg in _mergeable_mean(name, f"sum({name}_sum)", f"sum({name}_count)")
    ]
    return parts.groupBy("year_month", *_RACK_HOUR_KEYS).agg(
        *sum_aggs(readings="readings", total_par_light="total_par_light"),
        *alias_columns(max_temp="max(max_temp)", min_temp="min(min_temp)"),
        *mean_aggs,
    )


@job
def hourly_rollup_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update hourly climate, light and biomass statistics per rack and variety."""
    output = Output(spark, output_dir)
    table = output.table("rack_hourly_stats", partition_by="year_month")
    reports = stream_table(spark, data_dir, "telemetry").select(
        "event_ts",
        "data_integrity_flag",
        *_RACK_KEYS,
        *_RACK_MEANS.values(),
        "light_intensity_ppfd",
    )
    run_streams(
        output, build_merge_on_read_query(reports, table, rack_hours, merge_rack_hours)
    )
    return merge_rack_hours(table.read()).select(
        *_RACK_HOUR_KEYS,
        "readings",
        "avg_temp",
        "max_temp",
        "min_temp",
        "avg_humidity",
        "total_par_light",
        "avg_biomass_est",
    )


def zone_minutes(readings: DataFrame) -> DataFrame:
    """Aggregate readings by minute, zone and sensor type."""
    aggs = alias_columns(
        readings="count(*)",
        value_count="count(reading_value)",
        avg_value="avg(reading_value)",
        min_value="min(reading_value)",
        max_value="max(reading_value)",
        std_value="if(min(reading_value) = max(reading_value), 0, stddev_pop(reading_value))",
    )
    time_keys = alias_columns(
        event_date="to_date(event_ts)", minute_start="date_trunc('minute', event_ts)"
    )
    return readings.groupBy(*time_keys, *_ZONE_SENSOR_KEYS).agg(*aggs)


def merge_zone_minutes(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`zone_minutes`, combining within-group and between-group variance."""
    window = Window.partitionBy("event_date", *_ZONE_MINUTE_KEYS)
    mean = try_divide(
        F.sum(expr("value_count * avg_value")).over(window),
        F.sum("value_count").over(window),
    )
    variance = "try_divide(sum(value_count * (pow(std_value, 2) + pow(avg_value - mean, 2))), sum(value_count))"
    aggs = alias_columns(
        readings="sum(readings)",
        value_count="sum(value_count)",
        avg_value="max(mean)",
        min_value="min(min_value)",
        max_value="max(max_value)",
        std_value=f"if(min(min_value) = max(max_value), 0, sqrt({variance}))",
    )
    return (
        parts.withColumn("mean", mean)
        .groupBy("event_date", *_ZONE_MINUTE_KEYS)
        .agg(*aggs)
    )


@job
def sensor_minute_rollup_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update per-minute statistics for each zone and sensor type."""
    output = Output(spark, output_dir)
    table = output.table("zone_minute_stats", partition_by="event_date")
    readings = stream_table(spark, data_dir, "sensor_readings").select(
        "event_ts", *_ZONE_SENSOR_KEYS, "reading_value"
    )
    run_streams(
        output,
        build_merge_on_read_query(readings, table, zone_minutes, merge_zone_minutes),
    )
    return merge_zone_minutes(table.read()).drop("event_date", "value_count")

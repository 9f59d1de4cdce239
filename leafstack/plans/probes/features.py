"""Moving averages, downsampled statistics and model features from probe readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_trunc, expr, stddev_pop

from leafstack.functions.basics import snap_to_zero, alias_columns, seconds_between
from leafstack.jobs import job
from leafstack.operators.scans import PrecedingValues
from leafstack.operators.series import Series
from leafstack.operators.trailing import TrailingMeans
from leafstack.plans.probes.cleaning import (
    deduplicate_by_probe_and_time,
    deduplicate_by_reading_id,
)
from leafstack.sources.tables import read_table

MOVING_AVERAGE_WINDOWS = {"avg_5m": 300, "avg_15m": 900, "avg_1h": 3600}
READING_INTERVAL_SECONDS = 30

# This divides a day evenly, so epoch-aligned windows also align with midnight.
_FEATURE_WINDOW_SECONDS = 45 * 60
# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def compute_rolling_features(readings: DataFrame) -> DataFrame:
    """Compute moving averages and the per-minute rate of change for each deduplicated, non-null reading."""
    deduped_df = deduplicate_by_probe_and_time(readings, "reading_value").filter(
        "reading_value IS NOT NULL"
    )
    scans = PrecedingValues(
        "earlier", "struct(event_ts, reading_value)", 2
    ), TrailingMeans("reading_value", MOVING_AVERAGE_WINDOWS)
    avg_3_rows_sql = """
        (coalesce(oldest.reading_value, 0) + coalesce(previous.reading_value, 0) + reading_value)
        / (int(oldest IS NOT NULL) + int(previous IS NOT NULL) + 1)"""
    change_rate = expr("reading_value - previous.reading_value") / (
        seconds_between("previous.event_ts", "event_ts") / 60
    )
    return (
        Series(["sensor_id"], ["event_ts"], like=readings)
        .scan(deduped_df, *scans)
        .selectExpr("*", "earlier[0] AS oldest", "earlier[1] AS previous")
        .select(
            *deduped_df.columns,
            *alias_columns(avg_3_rows=avg_3_rows_sql),
            *MOVING_AVERAGE_WINDOWS,
            *alias_columns(change_per_minute=change_rate),
        )
    )


def compute_hourly_percentiles(readings: DataFrame) -> DataFrame:
    """Compute hourly count, mean and standard deviation per probe, with p50 and p95 from a mergeable sketch."""
    percentiles_sql = (
        f"percentile_approx(reading_value, array(0.5, 0.95), {_PERCENTILE_ACCURACY})"
    )
    aggs = alias_columns(
        readings="count(*)",
        avg_value="avg(reading_value)",
        std_value="if(min(reading_value) = max(reading_value), 0, stddev_pop(reading_value))",
        p50=f"{percentiles_sql}[0]",
        p95=f"{percentiles_sql}[1]",
    )
    deduped_df = deduplicate_by_reading_id(
        readings.filter("reading_value IS NOT NULL"),
        "sensor_id",
        "event_ts",
        "reading_value",
    )
    return deduped_df.groupBy(
        "sensor_id", date_trunc("hour", "event_ts").alias("hour_start")
    ).agg(*aggs)


def build_zone_features(readings: DataFrame) -> DataFrame:
    """Build one feature row per zone and 45-minute tumbling window, combining readings across probe types."""
    columns = ("farm_id", "zone_id", "event_ts", "sensor_type", "reading_value")
    window_offset_sql = (
        f"pmod(unix_micros(event_ts), {_FEATURE_WINDOW_SECONDS * 1_000_000})"
    )
    wide_df = deduplicate_by_reading_id(
        readings.filter("reading_value IS NOT NULL"), *columns
    ).selectExpr(
        "farm_id",
        "zone_id",
        f"timestamp_micros(unix_micros(event_ts) - {window_offset_sql}) AS window_start",
        f"if(sensor_type = 'temperature', {window_offset_sql} / 3600e6, NULL) AS hours",
        *(
            f"if(sensor_type = '{sensor_type}', reading_value, NULL) AS {sensor_type}"
            for sensor_type in ("temperature", "humidity", "co2", "light")
        ),
    )
    feature_aggs = alias_columns(
        temp_mean="avg(temperature)",
        temp_min="min(temperature)",
        temp_max="max(temperature)",
        temp_std=snap_to_zero(stddev_pop("temperature")),
        temp_trend=snap_to_zero(
            expr("if(min(hours) < max(hours), regr_slope(temperature, hours), NULL)")
        ),
        humidity_mean="avg(humidity)",
        humidity_std=snap_to_zero(stddev_pop("humidity")),
        co2_mean="avg(co2)",
        light_peak="max(light)",
        light_integral=f"sum(light) * {READING_INTERVAL_SECONDS} / 1e6",
    )
    return (
        wide_df.groupBy("farm_id", "zone_id", "window_start")
        .agg(*feature_aggs)
        .selectExpr(
            "*",
            "hour(window_start) AS hour_of_day",
            "weekday(window_start) + 1 AS day_of_week",
        )
    )


@job
def rolling_sensor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and the rate of change for every probe reading."""
    return compute_rolling_features(read_table(spark, data_dir, "sensor_readings"))


@job
def hourly_sensor_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each probe's readings to hourly statistics, with approximate median and 95th percentile."""
    return compute_hourly_percentiles(read_table(spark, data_dir, "sensor_readings"))


@job
def zone_feature_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features per zone over 45-minute windows of probe readings."""
    return build_zone_features(read_table(spark, data_dir, "sensor_readings"))

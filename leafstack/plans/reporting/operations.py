"""Operational monitoring views of the current state of racks, trays and devices."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, date_trunc, desc, lit, size, unix_seconds

from leafstack.functions.aggregates import last_non_null_aggs
from leafstack.functions.basics import alias_columns, time_id_sort_key
from leafstack.jobs import job
from leafstack.operators.picking import resolve_as_of, rank_top_n, filter_lookback
from leafstack.sources.tables import read_table
from leafstack.vocabulary import PLANTS_PER_TRAY

_REPORT_ORDER = "event_ts, record_id"
_LIVE_WINDOW = timedelta(hours=1)


def get_live_rack_status(
    telemetry: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest non-null values and data freshness for each rack level that reported in the last hour."""
    now = resolve_as_of(telemetry, "event_ts", as_of)
    latest_aggs = last_non_null_aggs(
        _REPORT_ORDER,
        current_temp="air_temp_internal",
        current_humidity="air_humidity",
        current_ec="nutrient_solution_ec",
        current_ph="water_ph",
        urgency_score="maintenance_urgency_score",
        is_leaking="leak_detection_status",
        is_emergency_stop="emergency_stop_status",
    )
    return (
        filter_lookback(telemetry, "event_ts", _LIVE_WINDOW, now, closed=True)
        .groupBy("rack_id", "level_index", "zone_id")
        .agg(*latest_aggs, F.max("event_ts").alias("last_seen"))
        .withColumn(
            "latency_seconds", unix_seconds(lit(now)) - unix_seconds("last_seen")
        )
    )


def get_latest_grid_health(telemetry: DataFrame) -> DataFrame:
    """Return the latest non-null health score and variety per grid cell; positions have the format ``X10-Y13``.

    Reports are pre-aggregated by variety using only numeric aggregates, to avoid sorting the full history.
    """
    position_cols = alias_columns(
        pos_x="try_cast(regexp_extract(position_x_y, 'X([0-9]+)') AS int)",
        pos_y="try_cast(regexp_extract(position_x_y, 'Y([0-9]+)') AS int)",
    )
    level_keys = ("farm_id", "rack_id", "level_index")
    sort_key = time_id_sort_key("event_ts", "record_id")
    latest_aggs = alias_columns(
        last_report="max(report)",
        last_rated="max(report) FILTER (WHERE health_score IS NOT NULL)",
        health="max_by(health_score, report) FILTER (WHERE health_score IS NOT NULL)",
        latest="max(event_ts)",
    )
    per_variety = (
        telemetry.withColumn("report", sort_key)
        .groupBy(*level_keys, *position_cols, "species_variety")
        .agg(*latest_aggs)
    )
    return per_variety.groupBy(*level_keys, "pos_x", "pos_y").agg(
        *last_non_null_aggs("last_rated", latest_health="health"),
        *last_non_null_aggs("last_report", variety="species_variety"),
        F.max("latest").alias("last_update"),
    )


def get_latest_anomalies(telemetry: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` reports that were flagged or scored as likely anomalies at the source."""
    detail_cols = (
        "event_ts",
        "farm_id",
        "rack_id",
        "sensor_hardware_id",
        "anomaly_confidence_score",
        "data_integrity_flag",
        "air_temp_internal",
        "nutrient_n_total",
        "data_source_type",
    )
    anomalies = telemetry.filter(
        "data_integrity_flag > 0 OR anomaly_confidence_score > 0.5"
    )
    latest_df = rank_top_n(
        anomalies.select("record_id", *detail_cols),
        [desc("event_ts"), desc("record_id")],
        count,
    )
    return latest_df.select("record_id", "list_position", *detail_cols)


def aggregate_inventory_by_minute(
    telemetry: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Count active trays, racks and plants by minute, variety and farm over the last hour."""
    now = resolve_as_of(telemetry, "event_ts", as_of)
    aggs = alias_columns(
        active_trays_count="count(DISTINCT module_id)",
        estimated_plant_count=f"{PLANTS_PER_TRAY} * count(DISTINCT module_id)",
        active_racks_count="count(DISTINCT rack_id)",
        avg_health="avg(health_score)",
    )
    variety_count = size(
        collect_set("species_variety").over(Window.partitionBy("farm_id"))
    )
    return (
        filter_lookback(
            telemetry.filter("data_integrity_flag = 0"),
            "event_ts",
            _LIVE_WINDOW,
            now,
            closed=True,
        )
        .groupBy(
            date_trunc("minute", "event_ts").alias("minute_start"),
            "species_variety",
            "farm_id",
        )
        .agg(*aggs)
        .withColumn("total_species_on_site", variety_count.cast("bigint"))
    )


def compute_fleet_facets(sensors: DataFrame, top_n_types: int = 5) -> DataFrame:
    """Compute device counts and mean health overall, by status and for the top types. Health excludes offline devices."""
    aggs = alias_columns(
        sensor_count="count(*)",
        zones="count(DISTINCT zone_id)",
        avg_health="avg(health_score) FILTER (WHERE sensor_status != 'offline')",
    )
    overall = sensors.agg(*aggs).selectExpr("'total' AS facet", "'all' AS label", "*")
    by_status = sensors.groupBy(
        *alias_columns(facet="'status'", label="sensor_status")
    ).agg(*aggs)
    by_type = sensors.groupBy(*alias_columns(facet="'type'", label="sensor_type")).agg(
        *aggs
    )
    return overall.union(by_status).union(
        by_type.orderBy(desc("sensor_count"), "label").limit(top_n_types)
    )


@job
def operational_cockpit(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Report the current state and data freshness of every rack level with telemetry in the last hour."""
    return get_live_rack_status(read_table(spark, data_dir, "telemetry"), as_of)


@job
def rack_grid_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest plant health and variety per rack grid cell."""
    return get_latest_grid_health(read_table(spark, data_dir, "telemetry"))


@job
def anomalies_log(
    spark: SparkSession, data_dir: str, *, count: int = 10_000
) -> DataFrame:
    """List the latest suspected anomalies, for maintenance."""
    return get_latest_anomalies(read_table(spark, data_dir, "telemetry"), count)


@job
def live_inventory(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Count the trays, racks and plants in production per minute over the last hour."""
    return aggregate_inventory_by_minute(
        read_table(spark, data_dir, "telemetry"), as_of
    )


@job
def sensor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the device fleet overall, by status and for the five most common types."""
    return compute_fleet_facets(read_table(spark, data_dir, "sensors"))

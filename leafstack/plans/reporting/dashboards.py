"""KPIs, time series and tables for the telemetry dashboards. Each query serves multiple panels from one scan."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    date_trunc,
    desc,
    expr,
    to_date,
)

from leafstack.functions.aggregates import last_non_null_aggs, mean_aggs
from leafstack.functions.basics import snap_to_zero, alias_columns
from leafstack.jobs import job
from leafstack.operators.picking import resolve_as_of, rank_top_n, filter_lookback
from leafstack.sources.tables import read_table
from leafstack.vocabulary import REPORTED_GRADES

_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)
_WEEK = timedelta(days=7)

# A theta sketch of 2**14 hashes has a standard error below 1%. Unlike Spark's HLL sketch, it gives an estimate
# that depends only on the set of values, not on row order or partitioning.
_SKETCH_BITS = 14

DAY_PERIOD_SQL = """
    CASE WHEN hour({time}) BETWEEN 6 AND 9 THEN 'MORNING'
         WHEN hour({time}) BETWEEN 10 AND 14 THEN 'MIDDAY'
         WHEN hour({time}) BETWEEN 15 AND 18 THEN 'AFTERNOON'
         ELSE 'NIGHT'
    END"""


def build_fleet_overview(telemetry: DataFrame) -> DataFrame:
    """Summarize all telemetry in one row: counts, time range, mean conditions and weather coverage.

    Pre-aggregating by zone, rack and batch avoids running the three exact distinct counts on the full table,
    where Spark would expand every row once per distinct count.
    """
    mean_cols = {
        "avg_temp": "air_temp_internal",
        "avg_humidity": "air_humidity",
        "avg_co2": "co2_level_ambient",
        "avg_ph": "water_ph",
        "avg_ec": "nutrient_solution_ec",
    }
    preaggregated_df = telemetry.groupBy("zone_id", "rack_id", "batch_id").agg(
        *alias_columns(
            reports="count(*)",
            first="min(event_ts)",
            last="max(event_ts)",
            outdoor="count_if(ext_temp_nasa > 0)",
        ),
        *(
            expr(f"{agg_func}({source_col}) AS {name}_{agg_func}")
            for name, source_col in mean_cols.items()
            for agg_func in ("sum", "count")
        ),
    )
    return preaggregated_df.selectExpr(
        "coalesce(sum(reports), 0) AS records",
        "min(first) AS first_record",
        "max(last) AS last_record",
        "count(DISTINCT zone_id) AS zones",
        "count(DISTINCT rack_id) AS racks",
        "count(DISTINCT batch_id) AS batches",
        *(
            f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}"
            for name in mean_cols
        ),
        "coalesce(sum(outdoor), 0) AS weather_records",
        "100 * sum(outdoor) / sum(reports) AS weather_coverage_pct",
    )


def estimate_daily_distinct_counts(telemetry: DataFrame) -> DataFrame:
    """Compute daily record counts and approximate distinct counts of zones, racks, modules and batches."""
    id_cols = {
        "zones": "zone_id",
        "racks": "rack_id",
        "modules": "module_id",
        "batches": "batch_id",
    }
    # Prefix every value because the sketch ignores empty strings.
    estimates = {
        name: f"theta_sketch_estimate(theta_sketch_agg(concat('#', {source_col}), {_SKETCH_BITS}))"
        for name, source_col in id_cols.items()
    }
    return telemetry.groupBy(to_date("event_ts").alias("report_date")).agg(
        *alias_columns(records="count(*)", **estimates)
    )


def aggregate_climate_by_minute(telemetry: DataFrame) -> DataFrame:
    """Aggregate record counts and climate, light, nutrient and health metrics by minute across all farms."""
    return telemetry.groupBy(
        date_trunc("minute", "event_ts").alias("minute_start")
    ).agg(
        *alias_columns(records="count(*)"),
        *mean_aggs(
            air_temp="air_temp_internal",
            water_temp="water_temp",
            air_humidity="air_humidity",
            co2_ppm="co2_level_ambient",
            ppfd="light_intensity_ppfd",
            dli="light_dli_accumulated",
            far_red="light_far_red_intensity",
            nitrogen="nutrient_n_total",
            phosphorus="nutrient_p_phosphorus",
            potassium="nutrient_k_potassium",
            iron="nutrient_fe_iron",
        ),
        *alias_columns(
            leaf_delta=snap_to_zero(avg("leaf_temp_delta")),
            health_pct="100 * avg(health_score)",
            in_out_delta=snap_to_zero(expr("avg(air_temp_internal - ext_temp_nasa)")),
        ),
    )


def get_busiest_racks(telemetry: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` (zone, rack, variety) groups by record count, with their mean conditions."""
    group_keys = ("zone_id", "rack_id", "species_variety")
    rack_stats_df = telemetry.groupBy(*group_keys).agg(
        *alias_columns(records="count(*)"),
        *mean_aggs(
            avg_temp="air_temp_internal",
            avg_humidity="air_humidity",
            avg_ph="water_ph",
            avg_ec="nutrient_solution_ec",
            avg_co2="co2_level_ambient",
            avg_ppfd="light_intensity_ppfd",
            avg_health="health_score",
        ),
    )
    ranked_df = rank_top_n(
        rack_stats_df, [desc("records"), *map(asc_nulls_last, group_keys)], count
    )
    return ranked_df.select("list_position", *rack_stats_df.columns)


def build_forecast_tiles(
    telemetry: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return one row of yield, grade, health and energy KPIs for the last day. A yield of 0 means no prediction."""
    now = resolve_as_of(telemetry, "event_ts", as_of)
    grade_labels = zip(REPORTED_GRADES, ("premium", "standard", "reject"), strict=True)
    last_day_df = filter_lookback(
        telemetry, "event_ts", _DAY, now, closed=True
    ).withColumns(
        {
            "forecast": expr(
                "if(predicted_yield_kg_m2 > 0, predicted_yield_kg_m2, NULL)"
            ),
            "is_today": to_date("event_ts") == now.date(),
            "in_last_hour": col("event_ts") >= now - _HOUR,
        }
    )
    return last_day_df.selectExpr(
        "count(forecast) AS yield_predictions",
        "count(forecast) FILTER (WHERE is_today) AS predictions_today",
        "avg(predicted_yield_kg_m2) AS avg_yield",
        "max(predicted_yield_kg_m2) AS max_yield",
        "100 - 100 * stddev_pop(forecast) / avg(forecast) AS yield_precision",
        *(
            f"100 * avg(int(quality_grade_prediction <=> '{grade}')) AS {label}_pct"
            for grade, label in grade_labels
        ),
        "avg(health_score) AS avg_health",
        "100 * avg(anomaly_confidence_score) AS anomaly_pct",
        "avg(module_integrity_score) AS avg_integrity",
        "avg(maintenance_urgency_score) AS avg_urgency",
        "100 * avg(source_reliability_score) AS reliability_pct",
        "avg(predicted_energy_need_24h) FILTER (WHERE in_last_hour) AS energy_need_kwh",
    )


def aggregate_grades_by_hour(
    telemetry: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate predicted grades, yield and health by hour over the last week."""
    last_week_df = filter_lookback(
        telemetry,
        "event_ts",
        _WEEK,
        resolve_as_of(telemetry, "event_ts", as_of),
        closed=True,
    )
    return last_week_df.groupBy(date_trunc("hour", "event_ts").alias("hour_start")).agg(
        *alias_columns(
            **{
                grade.lower(): f"count_if(quality_grade_prediction = '{grade}')"
                for grade in REPORTED_GRADES
            }
        ),
        *mean_aggs(
            avg_yield="predicted_yield_kg_m2",
            avg_health="health_score",
            anomaly_pct="100 * anomaly_confidence_score",
            avg_integrity="module_integrity_score",
        ),
    )


def get_most_recent_batches(
    telemetry: DataFrame, count: int, as_of: datetime | None = None
) -> DataFrame:
    """Return the ``count`` most recently updated batches, with their prediction metrics over the last day."""
    last_day_df = filter_lookback(
        telemetry,
        "event_ts",
        _DAY,
        resolve_as_of(telemetry, "event_ts", as_of),
        closed=True,
    )
    batch_stats_df = (
        last_day_df.filter("batch_id IS NOT NULL")
        .groupBy("batch_id")
        .agg(
            F.max("event_ts").alias("last_update"),
            *mean_aggs(
                yield_pred="predicted_yield_kg_m2",
                health="health_score",
                anomaly="anomaly_confidence_score",
            ),
            *last_non_null_aggs(
                "event_ts, record_id", quality="quality_grade_prediction"
            ),
        )
    )
    ranked_df = rank_top_n(
        batch_stats_df, [desc("last_update"), asc("batch_id")], count
    )
    return ranked_df.select(
        "batch_id",
        "list_position",
        "last_update",
        "yield_pred",
        "health",
        "anomaly",
        "quality",
    )


def build_climate_weather_aggregates() -> list[Column]:
    """Build indoor climate and outdoor weather means over positive values only, as sources send 0 for missing data."""
    mean_cols = {
        "outdoor_temp": "ext_temp_nasa",
        "indoor_temp": "air_temp_internal",
        "outdoor_humidity": "ext_humidity_nasa",
        "indoor_humidity": "air_humidity",
        "solar_radiation": "ext_solar_radiation",
        "led_ppfd": "light_intensity_ppfd",
        "vpd": "vapor_pressure_deficit",
        "pressure": "air_pressure",
    }
    temp_delta_sql = "if(air_temp_internal > 0 AND ext_temp_nasa > 0, air_temp_internal - ext_temp_nasa, NULL)"
    return mean_aggs(
        **{
            name: f"if({source_col} > 0, {source_col}, NULL)"
            for name, source_col in mean_cols.items()
        },
        temp_delta=temp_delta_sql,
    )


def compare_indoor_outdoor_climate(
    telemetry: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Compute hourly means of indoor climate and outdoor weather over the last week."""
    return (
        filter_lookback(
            telemetry, "event_ts", _WEEK, resolve_as_of(telemetry, "event_ts", as_of)
        )
        .groupBy(date_trunc("hour", "event_ts").alias("hour_start"))
        .agg(*build_climate_weather_aggregates())
        .selectExpr(
            "hour_start",
            f"{DAY_PERIOD_SQL.format(time='hour_start')} AS day_period",
            "* EXCEPT (hour_start)",
        )
    )


def estimate_climate_from_sample(telemetry: DataFrame, one_in: int) -> DataFrame:
    """Estimate row count and mean climate, sampling by ``record_id`` hash so results are independent of file layout."""
    if one_in < 1:
        raise ValueError("one_in must be at least 1.")
    return telemetry.filter(f"pmod(xxhash64(record_id), {one_in}) = 0").selectExpr(
        "count(*) AS sample_rows",
        f"{one_in} * count(*) AS estimated_rows",
        "avg(air_humidity) AS avg_humidity",
        "avg(water_ph) AS avg_ph",
    )


@job
def fleet_overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary KPIs for the operations, system-health and weather dashboards."""
    return build_fleet_overview(read_table(spark, data_dir, "telemetry"))


@job
def approx_distinct_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct zones, racks, modules and batches reporting each day."""
    return estimate_daily_distinct_counts(read_table(spark, data_dir, "telemetry"))


@job
def minute_climate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-minute time series of record count, climate, light, nutrients and health."""
    return aggregate_climate_by_minute(read_table(spark, data_dir, "telemetry"))


@job
def busiest_rack_table(
    spark: SparkSession, data_dir: str, *, count: int = 50
) -> DataFrame:
    """Return the racks with the most records, with their mean conditions."""
    return get_busiest_racks(read_table(spark, data_dir, "telemetry"), count)


@job
def forecast_dashboard_kpis(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Compute the KPIs for the predictions dashboard over the last day."""
    return build_forecast_tiles(read_table(spark, data_dir, "telemetry"), as_of)


@job
def hourly_grade_trend(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Build hourly time series of predicted grades, yield and health over the last week."""
    return aggregate_grades_by_hour(read_table(spark, data_dir, "telemetry"), as_of)


@job
def latest_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the most recently updated batches, with predicted yield, grade and health."""
    return get_most_recent_batches(
        read_table(spark, data_dir, "telemetry"), count, as_of
    )


@job
def indoor_outdoor_hourly(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Compare indoor climate with outdoor weather by hour over the last week."""
    return compare_indoor_outdoor_climate(
        read_table(spark, data_dir, "telemetry"), as_of
    )


@job
def sampled_climate_estimate(
    spark: SparkSession, data_dir: str, *, one_in: int = 10
) -> DataFrame:
    """Estimate row count and mean climate from a deterministic sample of the telemetry."""
    return estimate_climate_from_sample(
        read_table(spark, data_dir, "telemetry"), one_in
    )

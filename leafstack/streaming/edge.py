"""Score edge messages against their crop's recipe and generate corrective actions."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, struct

from leafstack.functions.agronomy import vapour_pressure_deficit
from leafstack.functions.basics import alias_columns, year_month
from leafstack.functions.parsing import parse_iso_timestamp, parse_json_number
from leafstack.jobs import job
from leafstack.operators.evaluation import with_columns_once
from leafstack.operators.joins import as_of_join, lookup_join
from leafstack.operators.periods import min_active_value_history
from leafstack.plans.agronomy.recipe_store import (
    CHANGE_LOG_TABLE,
    load_store,
    file_changes,
    recipe_periods,
    recipes_as_changed,
    update_store,
)
from leafstack.plans.agronomy.recipes import CROP_KEY_COLUMNS, newest_recipe_per_crop
from leafstack.sinks.output import Output
from leafstack.sinks.table import MicroBatch, Table
from leafstack.sources.json_text import documents, build_string_schema
from leafstack.sources.tables import read_dropped_files, read_table, stream_topic
from leafstack.streaming.runner import (
    Query,
    Transform,
    append_routes,
    run_streams,
    unchanged,
)

TOPIC = "edge.raw"

_MIN_TIMESTAMP = datetime(1901, 1, 1, tzinfo=UTC)
_LABEL_FIELDS = ("farm_id", "rack_id", "module_id", *CROP_KEY_COLUMNS)
_MEASURE_FIELDS = (
    "air_temp_internal",
    "air_humidity",
    "water_ph",
    "nutrient_n_total",
    "drift_intensity",
)
MESSAGE_SCHEMA = build_string_schema(
    "timestamp", "drift_type", *_LABEL_FIELDS, *_MEASURE_FIELDS
)


def edge_reports(messages: DataFrame) -> DataFrame:
    """Parse labels and measures from edge messages, dropping payloads that are not JSON objects."""
    parsed_df = documents(messages, "payload", MESSAGE_SCHEMA)
    return with_columns_once(
        parsed_df,
        **{name: parse_json_number(f"doc.{name}") for name in _MEASURE_FIELDS},
    ).select(
        "message_id",
        "received_at",
        *(f"doc.{name}" for name in _LABEL_FIELDS),
        *_MEASURE_FIELDS,
        *alias_columns(
            lineage_id="md5(concat_ws('/', topic, message_id))",
            event_ts=coalesce(parse_iso_timestamp("doc.timestamp"), "received_at"),
            drift_type="upper(doc.drift_type)",
        ),
    )


def enrich_with_latest_recipe(messages: DataFrame, recipes: DataFrame) -> DataFrame:
    """Join each edge message to the latest recipe for its variety and stage, then apply :func:`add_health_metrics`.

    Messages without a matching recipe are dropped.
    """
    targets = newest_recipe_per_crop(recipes).select(
        *CROP_KEY_COLUMNS, "recipe_id", "target_temp_day", "target_ph"
    )
    return add_health_metrics(
        lookup_join(edge_reports(messages), targets, CROP_KEY_COLUMNS, how="inner")
    )


def enrich_with_recipe_at_arrival(reports: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each report to the recipe in effect for its variety and stage as of ``received_at``.

    If several recipes apply, the lowest ID is used. Unmatched reports are dropped. The effective recipe is resolved
    once per change to a crop's recipes rather than once per report.
    """
    crop_key = struct(*CROP_KEY_COLUMNS).alias("crop")
    recipe = expr(
        "struct(recipe_id, updated_at AS recipe_updated_at, target_temp_day, target_ph) AS recipe"
    )
    valid_from = coalesce("updated_at", lit(_MIN_TIMESTAMP)).alias("start")
    validity_periods = periods.select(crop_key, recipe, valid_from, "replaced_at")
    effective_recipes = min_active_value_history(
        validity_periods, "crop", "start", "replaced_at", "recipe"
    )
    joined_df = as_of_join(
        reports.select("*", crop_key),
        "received_at",
        effective_recipes,
        "since",
        "crop",
        "found",
    )
    return joined_df.select(*reports.columns, "found.recipe.*").filter(
        "recipe_id IS NOT NULL"
    )


def add_health_metrics(reports: DataFrame) -> DataFrame:
    """Add VPD, target deviations, a health score out of 100 and an anomaly flag to reports with recipe targets."""
    vpd = vapour_pressure_deficit(
        expr("coalesce(air_temp_internal, 25)"), expr("coalesce(air_humidity, 60)")
    )
    return (
        reports.withColumn("vpd", vpd)
        .selectExpr(
            "* EXCEPT (vpd)",
            "round(vpd, 3) AS calculated_vpd",
            "CASE WHEN vpd < 0.4 THEN 'LOW' WHEN vpd > 1.6 THEN 'HIGH' ELSE 'OPTIMAL' END AS vpd_status",
            "air_temp_internal - target_temp_day AS temp_deviation",
            "water_ph - target_ph AS ph_deviation",
        )
        .withColumn(
            "health_score",
            expr(
                "round(100 - 2 * abs(temp_deviation) - 10 * abs(ph_deviation) - 5 * abs(calculated_vpd - 1), 6)"
            ),
        )
        .withColumn(
            "has_anomaly",
            expr(
                "(health_score < 80 OR water_ph < 5.5 OR water_ph > 7 OR drift_type IS NOT NULL) IS TRUE"
            ),
        )
    )


def build_corrective_alerts(scored_df: DataFrame) -> DataFrame:
    """Build one alert per anomalous message, prioritising water pH corrections over VPD corrections."""
    return scored_df.filter("has_anomaly").selectExpr(
        "message_id",
        "concat(farm_id, '_', rack_id, '_', module_id) AS zone_key",
        "if(health_score < 70 OR water_ph < 5.5, 'CRITICAL', 'WARNING') AS severity",
        """CASE WHEN water_ph < 5.5 THEN 'PH_UP'
                WHEN water_ph > 7 THEN 'PH_DOWN'
                WHEN calculated_vpd < 0.4 THEN 'HUMIDIFY'
                WHEN calculated_vpd > 1.6 THEN 'VENTILATE'
                ELSE 'MONITOR'
           END AS action""",
        "10 * coalesce(drift_intensity, 1) AS corrective_power",
        "calculated_vpd AS vpd",
        "health_score",
        "event_ts",
        "lineage_id",
    )


def _enrich_with_current_recipes(
    output: Output, data_dir: str, messages: DataFrame
) -> DataFrame:
    return enrich_with_latest_recipe(
        messages,
        recipes_as_changed(output, read_table(output.spark, data_dir, "plant_recipes")),
    )


def _run_edge_stream(
    output: Output,
    data_dir: str,
    name: str,
    score_messages: Transform,
    routes: Mapping[Table, Transform],
) -> None:
    """Run the edge stream, calling ``score_messages`` per micro-batch so recipe changes apply without a restart."""

    def write_batch(messages: DataFrame, batch: MicroBatch) -> None:
        scored_df = score_messages(messages)
        append_routes(
            scored_df,
            {table: transform(scored_df) for table, transform in routes.items()},
            batch,
        )

    run_streams(
        output, Query(stream_topic(output.spark, data_dir, TOPIC), name, write_batch)
    )


def _build_history_and_feedback_routes(
    output: Output, prefix: str
) -> dict[Table, Transform]:
    history_table = output.table(f"{prefix}_history", partition_by="year_month")
    return {
        history_table: lambda df: df.withColumn("year_month", year_month("event_ts")),
        output.table(f"{prefix}_feedback", file_format="json"): lambda df: df.filter(
            "has_anomaly"
        ),
    }


@job
def recipe_rollout_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge recipe changes into the store and score each edge message against the recipe in effect on arrival.

    Each micro-batch first ingests new recipe files and picks up the optimiser's changes in the same output
    folder. A recipe change never affects the scores of messages received before it.
    """
    output = Output(spark, output_dir)

    def update_recipes_and_score(messages: DataFrame) -> DataFrame:
        recipes = read_table(spark, data_dir, "plant_recipes")
        files = read_dropped_files(spark, data_dir, "recipes")
        update_store(output, load_store(output, recipes), file_changes(files))
        periods = recipe_periods(recipes, output.table(CHANGE_LOG_TABLE).read())
        return add_health_metrics(
            enrich_with_recipe_at_arrival(edge_reports(messages), periods)
        )

    _run_edge_stream(
        output,
        data_dir,
        "recipe_rollout",
        update_recipes_and_score,
        _build_history_and_feedback_routes(output, "rollout"),
    )
    recipe_columns = ["recipe_id", "recipe_updated_at", "target_temp_day", "target_ph"]
    metric_columns = ["temp_deviation", "ph_deviation", "health_score", "has_anomaly"]
    return (
        output.table("rollout_history")
        .read()
        .select("message_id", *recipe_columns, *metric_columns)
    )


@job
def edge_context_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score edge messages against their recipe, appending all results to history and anomalies to feedback."""
    output = Output(spark, output_dir)
    score_messages = partial(_enrich_with_current_recipes, output, data_dir)
    _run_edge_stream(
        output,
        data_dir,
        "edge_context",
        score_messages,
        _build_history_and_feedback_routes(output, "edge"),
    )
    history_table = output.table("edge_history")
    return history_table.read().select(
        "message_id",
        "recipe_id",
        "calculated_vpd",
        "vpd_status",
        "temp_deviation",
        "ph_deviation",
        "health_score",
        "drift_type",
        "has_anomaly",
    )


@job
def edge_feedback_alerts_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write an incident and an actuator order for each anomalous edge message. Orders are partitioned by severity."""
    output = Output(spark, output_dir)
    incidents_table = output.table("edge_incidents")
    orders_table = output.table(
        "actuator_orders", partition_by="severity", file_format="json"
    )
    routes = {
        incidents_table: unchanged,
        orders_table: lambda df: df.drop("vpd", "health_score"),
    }
    score_messages = partial(_enrich_with_current_recipes, output, data_dir)
    _run_edge_stream(
        output,
        data_dir,
        "edge_alerts",
        lambda messages: build_corrective_alerts(score_messages(messages)),
        routes,
    )
    return incidents_table.read().drop("event_ts", "lineage_id")

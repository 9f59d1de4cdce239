"""Load full telemetry messages into the wide fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, to_date, when

from leafstack.functions.basics import alias_columns, translate, year_month
from leafstack.functions.parsing import (
    parse_iso_date,
    parse_iso_timestamp,
    cast_json_field,
)
from leafstack.jobs import job
from leafstack.plans.governance.lifecycle import (
    deduplicate_telemetry,
    partition_and_sort,
)
from leafstack.plans.reporting.history import refresh_views, science_lab
from leafstack.sinks.output import Output
from leafstack.sinks.table import MicroBatch, Table
from leafstack.sources.json_text import build_string_schema, with_document
from leafstack.sources.schemas import get_column_types
from leafstack.sources.tables import stream_topic
from leafstack.streaming.runner import build_fan_out_query, run_streams
from leafstack.vocabulary import DATA_SOURCES, GROWTH_STAGES, REPORTED_GRADES

# Fact table columns supplied by the producer; the rest are assigned at ingestion.
REPORT_COLUMNS = {
    name: sql_type
    for name, sql_type in get_column_types("telemetry").items()
    if name not in ("record_id", "event_ts", "ingested_at")
}
MESSAGE_SCHEMA = build_string_schema("timestamp", *REPORT_COLUMNS)

# Enum code column -> (source field, values in code order, default code for any other value).
_CODES = {
    "stage_code": ("growth_stage", GROWTH_STAGES, 2),
    "grade_code": ("quality_grade_prediction", REPORTED_GRADES, 2),
    "source_code": ("data_source_type", DATA_SOURCES, 1),
}
_FACTORY_CALIBRATION_DATE = date(2026, 1, 1)

_HEADLINE_COLUMNS = (
    "message_id",
    "event_ts",
    "farm_id",
    "parcel_id",
    "rack_id",
    "sensor_hardware_id",
    "level_index",
    "co2_level_ambient",
    "data_integrity_flag",
    *_CODES,
    "air_temp_internal",
    "air_humidity",
    "water_ph",
    "health_score",
    "last_calibration_date",
)


def golden_records(parsed: DataFrame) -> DataFrame:
    """Build one fact row, with no nulls, for each message whose ``doc`` matches ``MESSAGE_SCHEMA``.

    Null strings default to empty and null numbers to 0 (1 for ``level_index``). An unparseable timestamp or
    calibration date falls back to ``received_at``.
    """
    calibration_date = when(
        isnull("doc.last_calibration_date"), _FACTORY_CALIBRATION_DATE
    ).otherwise(
        coalesce(parse_iso_date("doc.last_calibration_date"), to_date("received_at"))
    )
    columns = {
        "record_id": col("message_id"),
        "ingested_at": col("received_at"),
        "event_ts": coalesce(parse_iso_timestamp("doc.timestamp"), "received_at"),
        **{
            name: cast_json_field(f"doc.{name}", sql_type)
            for name, sql_type in REPORT_COLUMNS.items()
            if sql_type != "date"
        },
        **{
            name: translate(
                f"doc.{field}",
                {value: code for code, value in enumerate(values, 1)},
                default_code,
            )
            for name, (field, values, default_code) in _CODES.items()
        },
        "last_calibration_date": calibration_date,
    }
    return (
        parsed.filter("doc IS NOT NULL")
        .select("message_id", "received_at", "doc")
        .withColumns(columns)
        .drop("doc")
        .fillna({"level_index": 1})
        .fillna(0)
        .fillna("")
        .withColumn("year_month", year_month("event_ts"))
    )


def load_facts(
    spark: SparkSession, data_dir: str, output: Output, finite: bool = False
) -> Table:
    """Append pending messages to ``golden_records`` and record loaded/skipped counts in ``golden_record_loads``."""
    fact_table = output.table("golden_records", partition_by="year_month")
    parsed = with_document(
        stream_topic(spark, data_dir, "telemetry.full"), "payload", MESSAGE_SCHEMA
    )
    routes = {
        fact_table: golden_records,
        output.table("golden_record_loads"): _compute_load_counts,
    }
    query = build_fan_out_query(
        parsed.select("message_id", "received_at", "doc"), fact_table.name, routes
    )
    run_streams(output, query, finite=finite)
    return fact_table


def _compute_load_counts(parsed: DataFrame) -> DataFrame:
    return parsed.selectExpr(
        "count(doc) AS loaded",
        "count_if(doc IS NULL) AS skipped",
        "max(received_at) AS up_to",
    )


@job
def golden_record_load_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream full telemetry messages into the month-partitioned fact table, filling defaults and encoding enums.

    Malformed messages are skipped and counted. Returns the fact table's main columns once all pending
    messages are written.
    """
    return (
        load_facts(spark, data_dir, Output(spark, output_dir))
        .read()
        .select(*_HEADLINE_COLUMNS)
    )


@job
def messages_to_reporting_run(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load pending telemetry messages, compact the fact table and refresh the reporting views from it.

    Only month partitions written since the last compaction are recompacted. Returns the hourly science view,
    with counts of the deduplicated ``reports`` and source ``messages`` in each row.
    """
    output = Output(spark, output_dir)
    fact_table = load_facts(spark, data_dir, output, finite=True)
    compacted_table = output.table(
        "golden_records_compacted", partition_by="year_month"
    )
    batch = MicroBatch(fact_table.name, fact_table.version())
    months = fact_table.partitions_written_after(
        compacted_table.last_batch(fact_table.name)
    )
    compacted_table.replace_partitions(
        partition_and_sort(deduplicate_telemetry(fact_table.read(months))), batch=batch
    )
    reports = compacted_table.read()
    refresh_views(reports, output)
    return science_lab(
        reports, *alias_columns(reports="count(*)", messages="sum(versions)")
    )

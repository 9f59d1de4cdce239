"""Maintain tables with one current row per key, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from leafstack.functions.basics import first_match, alias_columns
from leafstack.jobs import job
from leafstack.operators.evaluation import cached
from leafstack.operators.picking import resolve_as_of, get_last_per_key
from leafstack.sinks.output import Output
from leafstack.sinks.table import MicroBatch
from leafstack.sources.json_text import documents
from leafstack.sources.tables import stream_table, stream_topic
from leafstack.streaming.runner import Query, run_streams, unchanged

_MODULE_KEYS = ("farm_id", "rack_id", "module_id")
_STATE_COLUMNS = (
    "batch_id",
    "air_temp_internal",
    "air_humidity",
    "water_ph",
    "nutrient_n_total",
    "health_score",
)
_REQUIRED_STATE_COLUMNS = (
    "rack_id",
    "module_id",
    "air_temp_internal",
    "nutrient_n_total",
)

VALIDATION_RESULT_SCHEMA = "module_id string, is_valid variant, violations array<struct<parameter string, type string>>"
# Correction factor applied to a parameter for each violation type, in order of precedence.
CORRECTION_FACTORS = {
    "MIN_PHASE_VIOLATION": 1.05,
    "MAX_PHASE_VIOLATION": 0.95,
    "STAT_OUTLIER": 0.98,
}


def filter_state_candidates(telemetry: DataFrame) -> DataFrame:
    """Drop reports with nulls in required columns and select the module state columns."""
    valid_reports = telemetry.dropna(subset=list(_REQUIRED_STATE_COLUMNS))
    return valid_reports.selectExpr(
        *_MODULE_KEYS, "record_id", "event_ts AS last_update", *_STATE_COLUMNS
    )


@job
def live_state_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    expiry_days: int = 7,
) -> DataFrame:
    """Upsert the latest usable report for each module and expire inactive modules.

    Inactivity is measured against the maximum event time seen so far, which is persisted across restarts.
    """
    output = Output(spark, output_dir)
    state_table = output.table("module_live_state")

    def upsert(reports: DataFrame, batch: MicroBatch) -> None:
        max_event_ts = output.advance_clock(
            state_table.name, resolve_as_of(reports, "event_ts")
        )
        candidates = filter_state_candidates(reports)
        if state_table.exists():
            candidates = candidates.unionByName(state_table.read())
        unexpired = candidates.filter(
            col("last_update") >= max_event_ts - timedelta(days=expiry_days)
        )
        state_table.replace(
            get_last_per_key(unexpired, _MODULE_KEYS, ["last_update", "record_id"]),
            batch,
        )

    stream = stream_table(spark, data_dir, "telemetry").select(
        *_MODULE_KEYS, "record_id", "event_ts", *_STATE_COLUMNS
    )
    run_streams(output, Query(stream, state_table.name, upsert))
    return state_table.read()


def first_deliveries(readings: DataFrame) -> DataFrame:
    """Deduplicate by sensor and event time, keeping the lowest ``reading_id`` row and summing ``deliveries``."""
    keys = ("event_hour", "sensor_id", "event_ts")
    value_columns = ", ".join(readings.drop(*keys, "deliveries").columns)
    aggs = alias_columns(
        first=f"min_by(struct({value_columns}), reading_id)",
        deliveries="sum(deliveries)",
    )
    return readings.groupBy(*keys).agg(*aggs).select(*keys, "first.*", "deliveries")


@job
def reading_dedup_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate sensor readings and count redeliveries, no matter how late they arrive.

    Only new readings are appended to ``unique_readings``. Duplicates of stored ones go to ``reading_redeliveries``.
    Both tables are partitioned by hour, so a micro-batch is only joined with the keys in the partitions it touches.
    """
    output = Output(spark, output_dir)
    unique_table, redelivery_table = (
        output.table(name, "event_hour")
        for name in ("unique_readings", "reading_redeliveries")
    )
    join_keys = ["sensor_id", "event_ts"]

    def deduplicate_batch(readings: DataFrame, batch: MicroBatch) -> None:
        with cached(first_deliveries(readings)) as incoming:
            hours = [
                row.event_hour
                for row in incoming.select("event_hour").distinct().collect()
            ]
            existing_keys = (
                unique_table.read(hours) if unique_table.exists() else incoming.limit(0)
            ).select(join_keys)
            # Write redeliveries first so a replayed micro-batch cannot count its own new readings as duplicates.
            redelivery_table.add_parts(
                incoming.join(existing_keys, join_keys, "semi"), first_deliveries, batch
            )
            unique_table.add_parts(
                incoming.join(existing_keys, join_keys, "anti"), unchanged, batch
            )

    deliveries = stream_table(spark, data_dir, "sensor_readings").selectExpr(
        "*",
        "bigint(date_format(event_ts, 'yyyyMMddHH')) AS event_hour",
        "1L AS deliveries",
    )
    run_streams(output, Query(deliveries, unique_table.name, deduplicate_batch))
    deduplicated = first_deliveries(
        unique_table.read().unionByName(redelivery_table.read())
    ).withColumn("duplicates", col("deliveries") - 1)
    return deduplicated.select(
        "sensor_id", "event_ts", "reading_id", "reading_value", "duplicates"
    )


def count_validation_results(messages: DataFrame) -> DataFrame:
    """Count violations per module and parameter. Each module's message counts go in a row with a null parameter."""
    results = (
        documents(messages, "payload", VALIDATION_RESULT_SCHEMA)
        .filter("doc.module_id != ''")
        .selectExpr(
            "doc.module_id",
            "to_json(doc.is_valid) <=> 'true' AS valid",
            "doc.violations",
        )
    )
    violations_sql = "coalesce(filter(violations, found -> NOT valid AND found.parameter IS NOT NULL), array())"
    exploded = results.selectExpr(
        "module_id",
        "valid",
        f"explode(array_append({violations_sql}, NULL)) AS violation",
    )
    aggs = alias_columns(
        valid_count="count_if(violation IS NULL AND valid)",
        invalid_count="count_if(violation IS NULL AND NOT valid)",
        violations="count(violation)",
        **{
            kind.lower(): f"count_if(violation.type = '{kind}')"
            for kind in CORRECTION_FACTORS
        },
    )
    return exploded.groupBy("module_id", "violation.parameter").agg(*aggs)


def compute_module_reliability(counts: DataFrame) -> DataFrame:
    """Compute each module's valid-message ratio, plus corrections for repeated violations in unreliable modules."""
    module_window = Window.partitionBy("module_id")
    correction = first_match(
        (col(kind.lower()) > 0, factor) for kind, factor in CORRECTION_FACTORS.items()
    )
    totals = {
        "valid_count": F.sum("valid_count").over(module_window),
        "invalid_count": F.sum("invalid_count").over(module_window),
        "parameters": count("parameter").over(module_window),
    }
    return (
        counts.withColumns(totals)
        .filter("parameter IS NOT NULL OR parameters = 0")
        .withColumn("reliability", expr("valid_count / (valid_count + invalid_count)"))
        .withColumn(
            "adjustment",
            when(expr("reliability < 0.7 AND violations >= 3"), correction),
        )
        .select(
            "module_id",
            "parameter",
            "valid_count",
            "invalid_count",
            "reliability",
            "violations",
            "adjustment",
        )
    )


@job
def module_reliability_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Track module reliability from validation results and derive correction factors.

    State size grows with the number of modules rather than over time, so the counts are kept in Spark's state store
    without a watermark. Each micro-batch writes only the counts it updated.
    """
    output = Output(spark, output_dir)
    table = output.table("module_verdict_counts")
    counts = count_validation_results(
        stream_topic(spark, data_dir, "module.corrections")
    )
    run_streams(
        output,
        Query(
            counts,
            table.name,
            lambda df, _: table.add_parts(df, _get_latest_counts),
            "update",
        ),
    )
    return compute_module_reliability(_get_latest_counts(table.read()))


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest counts per key. Counts never decrease, so the max is the latest and replays are idempotent."""
    keys = ["module_id", "parameter"]
    return counts.groupBy(keys).agg(
        *(F.max(name).alias(name) for name in counts.drop(*keys).columns)
    )

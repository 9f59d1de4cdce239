"""Sessionization of alert bursts and probe outages. Late data can extend, split or merge these intervals."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit

from leafstack.functions.basics import alias_columns, seconds_between, year_month
from leafstack.jobs import job
from leafstack.operators.evaluation import cached
from leafstack.operators.picking import resolve_as_of
from leafstack.operators.spells import merge_sessions, build_partial_sessions
from leafstack.sinks.output import Output
from leafstack.sinks.table import MicroBatch
from leafstack.sources.tables import stream_table
from leafstack.streaming.runner import Query, build_merge_on_read_query, run_streams

BURST_GAP = timedelta(minutes=5)
MAX_READING_GAP = timedelta(minutes=5)
ALARM_HOLD = timedelta(minutes=5)

_OUTAGE_GAP = MAX_READING_GAP + timedelta(microseconds=1)


@job
def alert_burst_collapse_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Collapse alerts with the same sensor and type that are less than five minutes apart into one notification.

    Each micro-batch appends its own bursts. Bursts within the session gap are merged during compaction or on read.
    """
    output = Output(spark, output_dir)
    bursts_table = output.table("alert_bursts", partition_by="end_month")
    keys = ["sensor_id", "alert_type"]
    merge_bursts = partial(
        _merge_sessions_with_end_month, keys=keys, breaking_gap=BURST_GAP
    )

    def sessionize_alerts(alerts: DataFrame) -> DataFrame:
        return merge_bursts(
            build_partial_sessions(alerts, keys, "raised_at", BURST_GAP)
        )

    stream = stream_table(spark, data_dir, "alerts").select(
        "sensor_id", "metadata.alert_type", "raised_at"
    )
    run_streams(
        output,
        build_merge_on_read_query(
            stream, bursts_table, sessionize_alerts, merge_bursts
        ),
    )
    return merge_bursts(bursts_table.read()).selectExpr(
        *keys,
        "first_at AS first_occurrence",
        "last_at AS last_occurrence",
        "events AS alert_count",
    )


def _merge_sessions_with_end_month(
    pieces: DataFrame, keys: Sequence[str], breaking_gap: timedelta
) -> DataFrame:
    return merge_sessions(pieces, keys, breaking_gap).withColumn(
        "end_month", year_month("last_at")
    )


def _merge_active_sessions(pieces: DataFrame) -> DataFrame:
    return _merge_sessions_with_end_month(pieces, ["sensor_id"], _OUTAGE_GAP)


def _find_session_gaps(pieces: DataFrame, delta: int) -> DataFrame:
    """Return the gap after each activity session. ``resumed_at`` is null after a probe's latest session."""
    resumed_at = lead("first_at").over(
        Window.partitionBy("sensor_id").orderBy("first_at")
    )
    columns = alias_columns(
        last_seen="last_at", resumed_at=resumed_at, change=f"{delta}L"
    )
    return _merge_active_sessions(pieces).select("sensor_id", *columns)


def _sum_net_changes(changes: DataFrame) -> DataFrame:
    changes_by_gap = changes.groupBy("sensor_id", "last_seen", "resumed_at")
    return changes_by_gap.agg(F.sum("change").alias("change")).filter("change != 0")


def compute_outages(changes: DataFrame) -> DataFrame:
    """Compute outages from the change log. Ongoing outages are measured up to the latest reading."""
    as_of = lit(resolve_as_of(changes, "last_seen"))
    return (
        _sum_net_changes(changes)
        .drop("change")
        .withColumn(
            "silent_seconds",
            seconds_between("last_seen", coalesce("resumed_at", as_of)),
        )
        .filter(col("silent_seconds") > MAX_READING_GAP.total_seconds())
        .withColumn(
            "alarm",
            col("silent_seconds") > (MAX_READING_GAP + ALARM_HOLD).total_seconds(),
        )
    )


@job
def sensor_silence_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of probe outages longer than five minutes. Late readings can shorten or remove an outage.

    ``probe_outages`` is a change log. Each micro-batch recomputes activity sessions only for the probes it contains,
    appending new gaps with ``change`` 1 and retracting closed or modified gaps with -1.
    """
    output = Output(spark, output_dir)
    activity_table = output.table("probe_activity", partition_by="end_month")
    outages_table = output.table("probe_outages")

    def write_batch(readings: DataFrame, batch: MicroBatch) -> None:
        with cached(
            _merge_active_sessions(
                build_partial_sessions(readings, ["sensor_id"], "event_ts", _OUTAGE_GAP)
            )
        ) as new_sessions:
            existing_sessions = (
                activity_table.read().join(new_sessions, "sensor_id", "semi")
                if activity_table.exists()
                else new_sessions.limit(0)
            )
            # Write outages first, so a replayed micro-batch with uncommitted changes still reads the pre-batch sessions.
            outages_table.add_parts(
                _sum_net_changes(
                    _find_session_gaps(
                        existing_sessions.unionByName(new_sessions), 1
                    ).union(_find_session_gaps(existing_sessions, -1))
                ),
                _sum_net_changes,
                batch,
            )
            activity_table.add_parts(new_sessions, _merge_active_sessions, batch)

    stream = stream_table(spark, data_dir, "sensor_readings").select(
        "sensor_id", "event_ts"
    )
    run_streams(output, Query(stream, outages_table.name, write_batch))
    return compute_outages(outages_table.read())

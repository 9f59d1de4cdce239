"""Retention for model logs: predictions, classifications and recipe optimisations."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, make_ym_interval, when

from leafstack.functions.basics import alias_columns, year_month
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise
from leafstack.operators.picking import resolve_as_of
from leafstack.sinks.output import Output
from leafstack.sinks.table import Table
from leafstack.sources.tables import read_table, stream_table
from leafstack.streaming.runner import Query, run_streams


class LogSpec(NamedTuple):
    """A log table's timestamp column and the SQL expression for its entry type."""

    time: str
    kind: str


PREDICTION_LOG = "prediction_log"
LOG_SPECS = {
    PREDICTION_LOG: LogSpec("predicted_at", "prediction_type"),
    "yield_predictions": LogSpec("predicted_at", "'yield_g'"),
    "harvest_predictions": LogSpec("predicted_at", "'days_to_harvest'"),
    "quality_classifications": LogSpec("event_ts", "'quality_grade'"),
    "batch_classifications": LogSpec("classified_at", "'quality_grade'"),
    "recipe_optimizations": LogSpec("optimized_at", "'optimization'"),
}


def is_expired(log: LogSpec, run_at: datetime) -> Column:
    """Return whether an entry is past its retention period. Entries exactly at the cutoff are retained.

    The period is 90 days for yield predictions, two years for optimisations and one year for everything else.
    """
    entry_type, now = expr(log.kind), lit(run_at)
    retention_years = when(entry_type == "optimization", 2).otherwise(1)
    cutoff = when(entry_type == "yield_g", now - timedelta(days=90)).otherwise(
        now - make_ym_interval(retention_years)
    )
    return col(log.time) < cutoff


def purge_expired_entries(table: Table, log: LogSpec, run_at: datetime) -> DataFrame:
    """Delete a log's expired entries and return deleted and retained counts per entry type and month."""
    expired = is_expired(log, run_at)
    aggregations = alias_columns(
        deleted=count_if(expired),
        kept=count_if(~expired),
        oldest_kept=F.min(when(~expired, col(log.time))),
    )
    group_keys = alias_columns(
        prediction_type=log.kind, year_month=year_month(log.time)
    )
    summary = materialise(table.read().groupBy(*group_keys).agg(*aggregations))
    table.drop_rows(expired)
    table.erase_own_superseded()
    return summary


@job
def prediction_log_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    log: str = PREDICTION_LOG,
    as_of: datetime | None = None,
    days_ahead: Sequence[int] | None = None,
) -> DataFrame:
    """Purge model log entries: yield predictions after 90 days, optimisations after two years, the rest after one.

    ``log`` names a table in ``output_dir``. ``prediction_log`` is a copy of ``ml_predictions``, partitioned by
    month, to which each run first appends new input files. The policy is applied at each ``days_ahead`` offset
    from the as-of time. The default is 0 only; a dry run also uses 60 and 330 to preview upcoming expiries.

    Files written by this run that contained expired rows are deleted. The ``<log>_retention`` report lists
    folders from earlier runs that still contain expired rows.
    """
    if log not in LOG_SPECS:
        raise ValueError(f"Unknown log {log}; choose from {list(LOG_SPECS)}.")
    output = Output(spark, output_dir)
    table = output.table(log, partition_by="year_month")
    if log == PREDICTION_LOG:
        input_stream = stream_table(spark, data_dir, "ml_predictions").withColumn(
            "year_month", year_month("predicted_at")
        )
        run_streams(output, Query(input_stream, log, table.append), finite=True)
    entries = (
        read_table(spark, data_dir, "ml_predictions")
        if log == PREDICTION_LOG
        else table.read()
    )
    now = resolve_as_of(entries, LOG_SPECS[log].time, as_of)
    run_times = [
        now + timedelta(days=days)
        for days in sorted(set(days_ahead or ([0] if output_dir else [0, 60, 330])))
    ]
    summaries = [
        purge_expired_entries(table, LOG_SPECS[log], run_at) for run_at in run_times
    ]
    output.report(
        f"{log}_retention",
        {"run_at": run_times[-1], "to_erase": table.superseded_folders()},
    )

    join_keys = ["prediction_type", "year_month"]
    run_results = (
        summaries[0]
        .select(join_keys)
        .join(summary, join_keys, "left")
        .select(lit(run_at).alias("run_at"), "*")
        for run_at, summary in zip(run_times, summaries, strict=True)
    )
    return reduce(DataFrame.union, run_results).fillna(0, ["deleted", "kept"])

"""Fact table maintenance: deduplication, compaction and retention."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from leafstack.functions.basics import first_match, alias_columns, year_month
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise
from leafstack.operators.joins import null_safe_lookup_join
from leafstack.operators.picking import resolve_as_of
from leafstack.sinks.output import Output
from leafstack.sinks.table import Table
from leafstack.sources.tables import read_table, stream_table
from leafstack.streaming.runner import Query, run_streams

SORT_KEY = ("farm_id", "parcel_id", "rack_id", "level_index", "event_ts")


class RetentionPolicy(NamedTuple):
    """Retention periods in calendar months: in the live table, and in total including the archive."""

    live_months: int = 12
    total_months: int = 60


def deduplicate_telemetry(telemetry: DataFrame) -> DataFrame:
    """Keep the last ingested record per sort key, with a ``versions`` count. Fill missing parcel IDs from the rack.

    Duplicates are rare. They are found from the key columns alone, so the wide rows are filtered, not aggregated.
    """
    aggregations = alias_columns(
        versions="count(*)", winner="max(struct(ingested_at, record_id)).record_id"
    )
    duplicate_keys = materialise(
        telemetry.groupBy(*SORT_KEY).agg(*aggregations).filter("versions > 1")
    )
    return (
        null_safe_lookup_join(telemetry, duplicate_keys, SORT_KEY)
        .filter("winner IS NULL OR winner = record_id")
        .selectExpr(*telemetry.columns, "coalesce(versions, 1) AS versions")
        .withColumn(
            "parcel_id",
            expr("if(parcel_id != '', parcel_id, concat('RACK-', rack_id))"),
        )
    )


def partition_and_sort(telemetry: DataFrame) -> DataFrame:
    """Add ``year_month`` and range-partition so that each month's files hold disjoint, sorted sort key ranges."""
    sort_columns = ["year_month", *SORT_KEY]
    with_month = telemetry.withColumn("year_month", year_month("event_ts"))
    return with_month.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )


@job
def fact_table_compaction(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated fact table, partitioned by month and ordered by the sort key."""
    compacted = partition_and_sort(
        deduplicate_telemetry(read_table(spark, data_dir, "telemetry"))
    )
    stored = Output(spark, output_dir).store(
        "telemetry_compacted", compacted, partition_by="year_month"
    )
    return stored.select("record_id", *SORT_KEY, "air_temp_internal", "versions")


def get_retention_action(now: datetime, policy: RetentionPolicy) -> Column:
    """Return each record's retention action as of ``now``: KEEP, ARCHIVE or DELETE."""

    def is_older_than(months: int) -> Column:
        return col("event_ts") < lit(now) - expr(f"INTERVAL {months} MONTHS")

    expiry_rules = [
        (is_older_than(policy.total_months), "DELETE"),
        (is_older_than(policy.live_months), "ARCHIVE"),
    ]
    return first_match(expiry_rules, "KEEP")


def apply_retention(
    live: Table, archive: Table, now: datetime, policy: RetentionPolicy
) -> None:
    """Archive expired records from ``live``, and delete those past the total retention period from both tables.

    The archive is written first and skips records it already holds, so a run that fails between the two writes
    is safe to retry. Partitions without expired records are not rewritten in either table.
    """
    action = get_retention_action(now, policy)
    expiring_months = {
        row.year_month
        for row in live.read()
        .filter(action != "KEEP")
        .select("year_month")
        .distinct()
        .collect()
    }
    affected_rows = live.read(expiring_months)

    year, month_index = divmod(now.year * 12 + now.month - 1 - policy.total_months, 12)
    last_month_to_purge = year * 100 + month_index + 1
    months_to_rewrite = expiring_months | {
        int(month)
        for month in archive.partitions()
        if int(month) <= last_month_to_purge
    }
    if months_to_rewrite:
        archive_rows = affected_rows.filter(action == "ARCHIVE")
        if archive.exists():
            existing_rows = archive.read(months_to_rewrite).filter(action != "DELETE")
            archive_rows = existing_rows.unionByName(
                archive_rows.join(existing_rows, "record_id", "left_anti")
            )
        archive.replace_partitions(archive_rows, also=months_to_rewrite)
    if expiring_months:
        live.replace_partitions(
            affected_rows.filter(action == "KEEP"), also=expiring_months
        )


@job
def retention_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    live_months: int = RetentionPolicy().live_months,
    total_months: int = RetentionPolicy().total_months,
    as_of: datetime | None = None,
) -> DataFrame:
    """Apply telemetry retention: by default, archive records after one year and delete them after five.

    The input is never modified. Each run first appends unprocessed input files to ``telemetry_live``, partitioned
    by month, and applies the policy there. Records already due for deletion are counted but never copied. The
    ``telemetry_retention`` report lists folders from earlier runs that still contain deleted rows.
    """
    if not 0 < live_months <= total_months:
        raise ValueError("live_months must be at least 1 and at most total_months.")
    output = Output(spark, output_dir)
    policy = RetentionPolicy(live_months, total_months)
    telemetry = read_table(spark, data_dir, "telemetry")
    now = resolve_as_of(telemetry, "event_ts", as_of)
    action = get_retention_action(now, policy)
    month = year_month("event_ts")
    live, archive = (
        output.table(f"telemetry_{name}", partition_by="year_month")
        for name in ("live", "archive")
    )

    input_stream = (
        stream_table(spark, data_dir, "telemetry")
        .filter(action != "DELETE")
        .withColumn("year_month", month)
    )
    run_streams(output, Query(input_stream, live.name, live.append), finite=True)
    apply_retention(live, archive, now, policy)
    live.erase_own_superseded()
    output.report(
        "telemetry_retention",
        {"to_erase": live.superseded_folders() + archive.superseded_folders()},
    )
    aggregations = alias_columns(
        records="count(*)", oldest="min(event_ts)", newest="max(event_ts)"
    )
    return telemetry.groupBy(*alias_columns(year_month=month, action=action)).agg(
        *aggregations
    )

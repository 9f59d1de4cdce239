"""Alert counts, time series and worklists. An alert with a null ``resolved`` is neither active nor resolved."""

from datetime import datetime, timedelta
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_trunc, desc, expr

from leafstack.functions.basics import alias_columns
from leafstack.jobs import job
from leafstack.operators.picking import resolve_as_of, rank_top_n, filter_lookback
from leafstack.sources.tables import read_table, create_literal_df

SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")

_WORKLIST_COLUMNS = ["alert_id", "raised_at", "module_id", "severity"]
_DAY_SECONDS = 24 * 3600


class Worklist(NamedTuple):
    """Filter condition and pagination settings for a list of alerts, ordered newest first."""

    condition: str
    limit: int
    skip: int = 0


DEFAULT_WORKLISTS = {
    "critical": Worklist("severity = 'CRITICAL' AND NOT resolved", 50),
    "high": Worklist("severity = 'HIGH' AND NOT resolved", 20),
    "active": Worklist("NOT resolved", 100),
    "parameters": Worklist("metadata.alert_type = 'PARAMETER_ISSUE'", 50),
    "recent": Worklist("true", 100),
}


def summarize_alerts(alerts: DataFrame, top_modules: int = 10) -> DataFrame:
    """Compute alert counts and resolution rates overall, by severity, by type and for the top modules by count."""
    facets_sql = "stack(3, 'total', 'all', 'severity', severity, 'type', metadata.alert_type) AS (facet, label)"
    required_groups = [
        ("total", "all"),
        *(("severity", severity) for severity in SEVERITIES),
    ]
    placeholders_df = create_literal_df(
        alerts.sparkSession, required_groups, "facet string, label string"
    )

    def count_by_facet(df: DataFrame) -> DataFrame:
        aggs = alias_columns(
            alert_count="count(alert_id)",
            active_count="count_if(NOT resolved)",
            resolved_count="count_if(resolved)",
            resolution_rate_pct="coalesce(try_divide(100 * count_if(resolved), count(alert_id)), 0)",
        )
        return df.filter("label != ''").groupBy("facet", "label").agg(*aggs)

    summary_df = count_by_facet(
        alerts.selectExpr(facets_sql, "alert_id", "resolved").unionByName(
            placeholders_df, True
        )
    )
    module_counts_df = count_by_facet(
        alerts.selectExpr(
            "'module' AS facet", "module_id AS label", "alert_id", "resolved"
        )
    )
    return summary_df.union(
        module_counts_df.orderBy(desc("alert_count"), "label").limit(top_modules)
    )


def aggregate_alerts_by_hour(
    alerts: DataFrame, hours: int, as_of: datetime | None = None
) -> DataFrame:
    """Compute hourly alert counts and mean criticality over the last ``hours``, omitting hours with no alerts."""
    now = resolve_as_of(alerts, "raised_at", as_of)
    aggs = alias_columns(
        alert_count="count(*)",
        critical_count="count_if(severity = 'CRITICAL')",
        high_count="count_if(severity = 'HIGH')",
        avg_criticality="avg(metadata.criticality_score)",
    )
    recent_df = filter_lookback(
        alerts, "raised_at", timedelta(hours=hours), now, closed=True
    )
    return recent_df.groupBy(date_trunc("hour", "raised_at").alias("hour_start")).agg(
        *aggs
    )


def build_worklists(alerts: DataFrame, worklists: dict[str, Worklist]) -> DataFrame:
    """Return the requested page of each worklist, with each alert's position and the list's total count.

    A single pass computes daily counts for all worklists. Each worklist then reads only the days that overlap
    its page, regardless of the offset.
    """
    count_aggs = alias_columns(
        **{name: f"count_if({page.condition})" for name, page in worklists.items()}
    )
    day_start = expr("unix_seconds(date_trunc('day', raised_at)) AS _day")
    daily_counts = sorted(
        alerts.groupBy(day_start).agg(*count_aggs).collect(), reverse=True
    )

    def build_page(name: str, page: Worklist) -> DataFrame:
        *day_offsets, total = accumulate((row[name] for row in daily_counts), initial=0)
        page_day_offsets = {
            row["_day"]: offset
            for row, offset in zip(daily_counts, day_offsets, strict=True)
            if page.skip < offset + row[name] and offset < page.skip + page.limit
        }
        start = min(page_day_offsets, default=0)
        end = max(page_day_offsets, default=0) + _DAY_SECONDS
        base_offset = min(page_day_offsets.values(), default=page.skip)
        time_range_sql = f"raised_at >= timestamp_seconds({start}) AND raised_at < timestamp_seconds({end})"
        candidates_df = (
            alerts.filter(page.condition)
            .filter(time_range_sql if page_day_offsets else "false")
            .select(_WORKLIST_COLUMNS)
        )
        ranked_df = rank_top_n(
            candidates_df,
            [desc("raised_at"), desc("alert_id")],
            page.skip - base_offset + page.limit,
        )
        position_sql = f"list_position + {base_offset} AS list_position"
        worklist_df = ranked_df.selectExpr(
            f"'{name}' AS list_name",
            position_sql,
            *_WORKLIST_COLUMNS,
            f"{total}L AS list_total",
        )
        return worklist_df.filter(f"list_position > {page.skip}")

    return reduce(
        DataFrame.union, (build_page(name, page) for name, page in worklists.items())
    )


@job
def alert_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize alert counts and resolution rates overall, by severity, by type and for the top ten modules."""
    return summarize_alerts(read_table(spark, data_dir, "alerts"))


@job
def alert_hourly_series(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 168,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute hourly alert counts and mean criticality, over the last week by default."""
    return aggregate_alerts_by_hour(read_table(spark, data_dir, "alerts"), hours, as_of)


@job
def alert_worklists(
    spark: SparkSession, data_dir: str, *, skip: int = 100, limit: int = 100
) -> DataFrame:
    """Return the default operator worklists, plus one page of all alerts selected by ``skip`` and ``limit``."""
    if skip < 0 or limit < 1:
        raise ValueError("skip must not be negative and limit must be at least 1.")
    page = {f"page_{skip // limit + 1}": Worklist("true", limit, skip)}
    return build_worklists(
        read_table(spark, data_dir, "alerts"), DEFAULT_WORKLISTS | page
    )

"""Row selection: deduplication by key, top-N ranking and time range filters."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number

from leafstack.functions.basics import year_month

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row for each key according to ``order_by``, plus the aggregates in ``extra_aggs``.

    This uses an aggregation rather than a window, so rows are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    last_row = expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS _winner"
    )
    return (
        df.groupBy(*keys)
        .agg(last_row, *extra_aggs)
        .select("*", "_winner.*")
        .drop("_winner")
    )


def rank_top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows according to ``order_by``, numbered from 1 in ``list_position``.

    Each task keeps only its local top rows, so the ranking window never sees more than ``n`` rows.
    """
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("list_position", row_number().over(Window.orderBy(*order_by)))
    )


def _to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def filter_since(df: DataFrame, time_col: str, since: datetime | None) -> DataFrame:
    """Return the rows at or after ``since`` (UTC if naive), or all rows if it is None."""
    return df if since is None else df.filter(col(time_col) >= _to_utc(since))


def resolve_as_of(
    df: DataFrame, time_col: str, as_of: datetime | None = None
) -> datetime:
    """Return a job's reference time: ``as_of`` (UTC if naive), defaulting to the latest timestamp in the data.

    The result is pushed down to the file scan as a literal, so time filters skip whole row groups. If the table
    is partitioned by the ``year_month`` of ``time_col``, only the latest month with matching rows is read.
    """
    if as_of is not None:
        return _to_utc(as_of)
    max_micros = (
        month_df.selectExpr(f"unix_micros(max({time_col}))").first()[0]
        for month_df in split_by_month_desc(df)
    )
    return _EPOCH + timedelta(
        microseconds=next((micros for micros in max_micros if micros is not None), 0)
    )


def split_by_month_desc(df: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per ``year_month`` partition in the file paths, newest first, or ``[df]`` if there are none."""
    files = df.inputFiles() if "year_month" in df.columns else []
    months = {
        int(match[1])
        for path in files
        if (match := re.search(r"/year_month=(\d+)/", path))
    }
    return [
        df.filter(col("year_month") == month) for month in sorted(months, reverse=True)
    ] or [df]


def filter_lookback(
    df: DataFrame,
    time_col: str,
    lookback: timedelta,
    as_of: datetime,
    *,
    closed: bool = False,
) -> DataFrame:
    """Return the rows in ``(as_of - lookback, as_of]``; ``closed`` makes the lower bound inclusive.

    If the table is partitioned by the ``year_month`` of ``time_col``, partitions outside the range are pruned.
    """
    timestamp = col(time_col)
    start = as_of - lookback
    if "year_month" in df.columns:
        df = df.filter(
            col("year_month").between(year_month(lit(start)), year_month(lit(as_of)))
        )
    return df.filter(
        (timestamp >= start if closed else timestamp > start) & (timestamp <= as_of)
    )

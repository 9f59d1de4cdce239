"""Joins from a large, possibly skewed table to a smaller one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct

from leafstack.operators.evaluation import (
    estimate_size_bytes,
    materialise,
    with_columns_once,
)
from leafstack.operators.scans import RunningAggregates, total
from leafstack.operators.series import Series

_PAGE_BITS = 6


def _fits_broadcast(df: DataFrame) -> bool:
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], *, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using the join keys in ``on``. Null keys never match.

    ``lookup_df`` is broadcast when its size is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise, AQE splits
    skewed partitions and replicates only the matching part of ``lookup_df``. This requires both sides to be shuffled
    for the join itself, which wrapping the key in a struct ensures even when ``lookup_df`` is grouped by that key.
    """
    if _fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    join_key = struct(*on)
    keyed_lookup_df = (
        lookup_df.dropna(subset=list(on)).withColumn("_key", join_key).drop(*on)
    )
    joined_df = df.withColumn("_key", join_key).join(keyed_lookup_df, "_key", how)
    return joined_df.select(*on, *joined_df.drop("_key", *on).columns)


def null_safe_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join like :func:`lookup_join`, but treat null keys as equal. Intended for per-group aggregates."""
    key = struct(*on)
    return lookup_join(
        df.withColumn("_group", key),
        lookup_df.withColumn("_group", key).drop(*on),
        ["_group"],
    ).drop("_group")


def as_of_join(
    df: DataFrame,
    time_col: str,
    history: DataFrame,
    history_time_col: str,
    key: str,
    name: str,
) -> DataFrame:
    """Add the key's latest ``history`` row at or before each row's time as the struct ``name``, with no lookback limit.

    Each key's history is split into fixed-size pages, whose start times are indexed recursively up to one root page,
    as in a B-tree. A row traverses the index with one equi-join per level, so it never holds more than one page,
    regardless of the history's length or density. ``df`` is read once, and never sorted or grouped by key.
    """
    entry = struct(
        history_time_col,
        *(
            column
            for column in history.columns
            if column not in (key, history_time_col)
        ),
    )
    entries = history.dropna(subset=[key, history_time_col]).select(
        key, entry.alias("_entry")
    )
    numbered_entries = Series([key], ["_entry"], entries).scan(
        entries, RunningAggregates(_count=total("1"))
    )
    leaf_pages = materialise(
        _build_pages(numbered_entries, key, "_count - 1", "_entry")
    )
    max_page = leaf_pages.agg(F.max("_page")).first()[0] or 0
    levels = [leaf_pages]
    for _ in range(0, max_page.bit_length(), _PAGE_BITS):
        index = _build_pages(
            levels[-1],
            key,
            "_page",
            f"struct(_entries[0].{history_time_col} AS {history_time_col}, _page)",
        )
        # Until an index is materialised, Spark estimates it to be about as large as the level below it.
        levels.append(index if _fits_broadcast(index) else materialise(index))

    result_df = df.withColumn("_entry", expr("struct(0L AS _page)"))
    for level in reversed(levels):
        probe_df = result_df.withColumn("_page", col("_entry._page")).drop("_entry")
        result_df = _find_latest_in_page(
            lookup_join(probe_df, level, [key, "_page"]), time_col, history_time_col
        )
    return result_df.withColumn(name, col("_entry")).drop("_entry")


def _build_pages(
    df: DataFrame, key: str, position_expr: str, entry_expr: str
) -> DataFrame:
    """Collect sorted ``_entries`` per key and ``_page``. ``position_expr`` is the zero-based position within a key."""
    pages = df.groupBy(key, expr(f"shiftright({position_expr}, {_PAGE_BITS}) AS _page"))
    return pages.agg(expr(f"sort_array(collect_list({entry_expr})) AS _entries"))


def _find_latest_in_page(
    df: DataFrame, time_col: str, entry_time_col: str
) -> DataFrame:
    """Replace each row's page with its latest ``_entry`` as of ``time_col``, by a binary search unrolled for codegen."""

    def is_at_or_before(index: str) -> str:
        return f"get(_entries, {index}).{entry_time_col} <= {time_col}"

    search_df = df.withColumn("_place", lit(0))
    for next_index in (f"_place + {2**power}" for power in reversed(range(_PAGE_BITS))):
        search_df = search_df.withColumn(
            "_place", expr(f"if({is_at_or_before(next_index)}, {next_index}, _place)")
        )
    latest_entry = expr(f"if({is_at_or_before('_place')}, get(_entries, _place), NULL)")
    return with_columns_once(search_df, _entry=latest_entry).drop(
        "_page", "_entries", "_place"
    )

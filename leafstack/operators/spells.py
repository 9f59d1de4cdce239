"""Sessionisation: group events into sessions separated by inactivity gaps.

A session is a row of keys, ``first_at``, ``last_at`` and ``events``. Sessions from separate micro-batches can be
merged afterwards, giving the same result as processing all events in one batch.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_micros, when

from leafstack.functions.basics import alias_columns

_MICROSECOND = timedelta(microseconds=1)


def build_partial_sessions(
    events: DataFrame, keys: Sequence[str], time_col: str, breaking_gap: timedelta
) -> DataFrame:
    """Aggregate events into one partial session per key and time bucket; gaps in a bucket are below ``breaking_gap``."""
    bucket_micros = breaking_gap // _MICROSECOND
    bucket = expr(
        f"unix_micros({time_col}) - pmod(unix_micros({time_col}), {bucket_micros}) AS _slot"
    )
    session_aggs = alias_columns(
        first_at=f"min({time_col})", last_at=f"max({time_col})", events="count(*)"
    )
    return events.groupBy(*keys, bucket).agg(*session_aggs).drop("_slot")


def merge_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], breaking_gap: timedelta
) -> DataFrame:
    """Merge partial sessions that overlap or are less than ``breaking_gap`` apart.

    The window runs over partial sessions, so its size is bounded by the time range regardless of a key's event volume.
    """
    window = Window.partitionBy(*keys).orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        unix_micros("first_at") - unix_micros(previous_end)
        < breaking_gap // _MICROSECOND
    )
    return (
        partial_sessions.withColumn(
            "_opens", when(is_same_session, None).otherwise(col("first_at"))
        )
        .withColumn("_start", F.max("_opens").over(window))
        .groupBy(*keys, col("_start").alias("first_at"))
        .agg(*alias_columns(last_at="max(last_at)", events="sum(events)"))
    )

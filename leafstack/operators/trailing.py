"""Exact moving averages over time windows, computed in linear time.

A sliding window frame re-aggregates all of its rows for every row, which is too slow for a sensor that sends
thousands of readings an hour. Instead, each window sum is the difference of two cumulative sums. Extreme outliers
are accumulated separately so that they do not degrade the floating-point precision of subsequent means.

When a key is split into blocks, a reading still contributes to later blocks. It is only needed individually in the
blocks where it expires from a window. Intermediate blocks receive a pre-aggregated total of the readings that stay
in the window for the entire block.
"""

import itertools
from collections.abc import Mapping

from pyspark.sql import DataFrame

from leafstack.functions.aggregates import sum_aggs
from leafstack.functions.basics import alias_columns
from leafstack.operators.scans import CUMULATIVE_FRAME
from leafstack.operators.series import WindowOrdering, Series


class TrailingMeans:
    """Scan that computes trailing means of ``value``, up to and including the current row.

    ``spans`` maps each output column to its window length in seconds. The window start is inclusive if ``closed``.
    Nulls are ignored. The series' first order column must be a timestamp.
    """

    def __init__(self, value: str, spans: Mapping[str, int], *, closed: bool = True):
        self._spans, self._closed = spans, closed
        self._exits = {
            f"_exit_{seconds}": seconds for seconds in sorted(spans.values())
        }
        self._parts = {
            "_usual": f"if(abs({value}) < 1e6, {value}, 0)",
            "_absurd": f"if(abs({value}) >= 1e6, {value}, 0)",
            "_counted": f"bigint({value} IS NOT NULL)",
        }

    def _expiry(self, seconds: int) -> str:
        """Return the age at which a reading expires from the window, as a SQL interval."""
        return f"INTERVAL '{seconds}.{int(self._closed):06d}' SECOND"

    def inputs(self) -> dict[str, str]:
        """Return SQL expressions for each row's contribution to the sums and the count."""
        return self._parts

    def outputs(self, window: WindowOrdering) -> dict[str, str]:
        """Return the SQL expression for each trailing mean: the window sum divided by its count."""
        time_window = WindowOrdering(window.partition, window.order[:1])

        def build_sum_sql(part: str, seconds: int) -> str:
            expired_window = f"{time_window} RANGE BETWEEN UNBOUNDED PRECEDING AND {self._expiry(seconds)} PRECEDING"
            return f"(sum({part}) OVER ({window} {CUMULATIVE_FRAME}) - coalesce(sum({part}) OVER ({expired_window}), 0))"

        def build_mean_sql(seconds: int) -> str:
            inlier_sum, outlier_sum, count = (
                build_sum_sql(part, seconds) for part in self._parts
            )
            return f"try_divide({inlier_sum} + {outlier_sum}, {count})"

        return {name: build_mean_sql(seconds) for name, seconds in self._spans.items()}

    def seeds(self, series: Series, blocks_df: DataFrame) -> DataFrame:
        """Build seed rows: per-timestamp sums for blocks where readings expire, and totals for intermediate blocks."""
        time_col, *tiebreakers = series.order
        # Typed nulls sort before every row with the same timestamp.
        null_tiebreakers = [f"if(false, {column}, NULL)" for column in tiebreakers]
        for name, seconds in self._exits.items():
            blocks_df = series.locate(
                blocks_df,
                name,
                [f"{time_col} + {self._expiry(seconds)}", *null_tiebreakers],
            )

        group_cols = [*series.keys, "_block", *self._exits]
        aggs = sum_aggs(**{part: part for part in self._parts})
        carryover_df = blocks_df.filter(
            " OR ".join(f"{name} > _block" for name in self._exits)
        )
        timestamp_totals_df = carryover_df.groupBy(*group_cols, time_col).agg(*aggs)
        expiry_blocks_sql = (
            f"array_except(array({', '.join(self._exits)}), array(_block))"
        )
        expiring_df = timestamp_totals_df.selectExpr(
            *series.keys,
            f"explode({expiry_blocks_sql}) AS _block",
            time_col,
            *self._parts,
        )
        range_totals_df = timestamp_totals_df.groupBy(*group_cols).agg(
            *alias_columns(**{time_col: f"min({time_col})"}), *aggs
        )
        return expiring_df.unionByName(self._passing(series, range_totals_df))

    def _passing(self, series: Series, range_totals_df: DataFrame) -> DataFrame:
        """Compute the carryover totals for each intermediate block, per segment.

        A segment (``_leg``) covers the blocks between a reading's own block or previous expiry and its next expiry.
        Its total is the cumulative sum, in block order, of readings that entered it minus those that left it.
        Each total takes the timestamp of one of its readings.
        """
        time_col = series.order[0]
        segment_bounds = itertools.pairwise(["_block", *self._exits])
        stack_args = ", ".join(
            f"{segment}, {start} + 1, {end}"
            for segment, (start, end) in enumerate(segment_bounds)
        )
        segment_window = WindowOrdering(
            [*series.keys, "_leg"], ["_at", time_col, "_enters"]
        )
        over_clause = f"OVER ({segment_window} {CUMULATIVE_FRAME})"
        segment_exprs = {
            time_col: f"max(if(_enters, {time_col}, NULL)) {over_clause}",
            **{
                p: f"sum(if(_enters, {p}, 0)) {over_clause} - sum(if(_enters, 0, {p})) {over_clause}"
                for p in self._parts
            },
        }
        return (
            range_totals_df.selectExpr(
                "*", f"stack({len(self._exits)}, {stack_args}) AS (_leg, _first, _end)"
            )
            .filter("_first < _end")
            .selectExpr("*", "stack(2, _first, true, _end, false) AS (_at, _enters)")
            .select(
                *series.keys,
                "_at",
                *alias_columns(
                    _next=f"lead(_at) OVER ({segment_window})", **segment_exprs
                ),
            )
            .filter("_counted > 0 AND _next > _at")
            .selectExpr(
                *series.keys,
                "explode(sequence(_at, _next - 1)) AS _block",
                *segment_exprs,
            )
        )

"""Additive sums and counts, so that several rollups can share one finer-grained aggregation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column

from leafstack.functions.basics import alias_columns


class Totals(NamedTuple):
    """The columns to be ``summed`` or ``averaged``.

    A totals row holds each column's sum under its original name, the non-null count of each averaged column, and
    the number of input rows in ``reports``.
    """

    summed: Sequence[str]
    averaged: Sequence[str]

    def of_group(self) -> list[Column]:
        """Return the aggregates that reduce a group of reports to one totals row."""
        sums = {name: f"sum({name})" for name in (*self.summed, *self.averaged)}
        counts = {f"n_{name}": f"count({name})" for name in self.averaged}
        return alias_columns(reports="count(*)", **sums, **counts)

    def of_report(self) -> list[Column]:
        """Return the columns that project each report to its own totals row, without a shuffle."""
        sums = {name: name for name in (*self.summed, *self.averaged)}
        counts = {f"n_{name}": f"int({name} IS NOT NULL)" for name in self.averaged}
        return alias_columns(reports="1", **sums, **counts)


def mean_of(name: str) -> str:
    """Return SQL for the mean of an averaged column over totals rows, which is null if there are no values."""
    return f"try_divide(sum({name}), sum(n_{name}))"

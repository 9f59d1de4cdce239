"""Running aggregates and lags over a :class:`~leafstack.operators.series.Series`. Values are SQL expressions."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from leafstack.functions.basics import alias_columns
from leafstack.operators.series import WindowOrdering, Series

PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class Accumulator(NamedTuple):
    """An expression with SQL templates for aggregating it over an ordered window and over a block's unordered rows."""

    value: str
    ordered: str
    unordered: str
    whole_key: bool = False


def total(expr: str) -> Accumulator:
    """Return an accumulator for the running sum."""
    return Accumulator(expr, "sum({0})", "sum({0})")


def grand_total(expr: str) -> Accumulator:
    """Return an accumulator for the sum over all rows of the key, including following rows."""
    return total(expr)._replace(whole_key=True)


def running_max(expr: str) -> Accumulator:
    """Return an accumulator for the running maximum."""
    return Accumulator(expr, "max({0})", "max({0})")


def running_min(expr: str) -> Accumulator:
    """Return an accumulator for the running minimum."""
    return Accumulator(expr, "min({0})", "min({0})")


def last_non_null(expr: str) -> Accumulator:
    """Return an accumulator that forward-fills the most recent non-null value."""
    return Accumulator(
        expr,
        "last({0}, true)",
        "max_by({0}, {position}) FILTER (WHERE {0} IS NOT NULL)",
    )


class RunningAggregates:
    """Running aggregates named by their keyword arguments; ``before`` excludes the current row from the frame."""

    def __init__(self, *, before: bool = False, **values: Accumulator):
        self._frame = PRECEDING_FRAME if before else CUMULATIVE_FRAME
        self._values = values

    def inputs(self) -> dict[str, str]:
        """Return one temporary input column per aggregate."""
        return {f"_of_{name}": acc.value for name, acc in self._values.items()}

    def seeds(self, series: Series, blocks: DataFrame) -> DataFrame:
        """Return one seed row per block, aggregating the preceding blocks (all other blocks for ``whole_key``)."""
        position = (
            series.order[0]
            if len(series.order) == 1
            else f"struct({', '.join(series.order)})"
        )
        block_aggs, seeds = {}, {}
        for name, acc in zip(self.inputs(), self._values.values(), strict=True):
            block_aggs[name] = acc.unordered.format(name, position=position)
            over = f"{acc.ordered.format(name)} OVER ({series.across_blocks()}"
            seeds[name] = (
                f"{over} {UNBOUNDED_FRAME}) - coalesce({name}, 0)"
                if acc.whole_key
                else f"{over} {PRECEDING_FRAME})"
            )
        block_keys = [*series.keys, "_block"]
        return (
            blocks.groupBy(*block_keys)
            .agg(*alias_columns(**block_aggs))
            .select(*block_keys, *alias_columns(**seeds))
        )

    def outputs(self, window: WindowOrdering) -> dict[str, str]:
        """Return the SQL window expression for each aggregate."""
        return {
            name: acc.ordered.format(f"_of_{name}")
            + f" OVER ({window} {UNBOUNDED_FRAME if acc.whole_key else self._frame})"
            for name, acc in self._values.items()
        }


@dataclass(frozen=True)
class PrecedingValues:
    """Collects the previous ``count`` non-null values into the array ``name``, oldest first, left-padded with nulls."""

    name: str
    value: str
    count: int

    def inputs(self) -> dict[str, str]:
        """Return the value expression as a temporary input column."""
        return {f"_of_{self.name}": self.value}

    def seeds(self, series: Series, blocks: DataFrame) -> DataFrame:
        """Return the last ``count`` values before each block, which may span several short blocks."""
        block_keys = [*series.keys, "_block"]
        is_null = f"_of_{self.name} IS NULL"
        newest_first = WindowOrdering(
            block_keys, [is_null, *(f"{column} DESC" for column in series.order)]
        )
        entry = (
            f"if({is_null}, NULL, struct({', '.join(series.order)}, _of_{self.name}))"
        )
        preceding_entries = self._lags(
            "if(size(_last) > 0, _last, NULL)", series.across_blocks()
        )
        return (
            blocks.selectExpr("*", f"row_number() OVER ({newest_first}) AS _age")
            .filter(f"_age <= {self.count}")
            .groupBy(*block_keys)
            .agg(*alias_columns(_last=f"collect_list({entry})"))
            .selectExpr(
                *block_keys,
                f"sort_array(flatten(array_compact({preceding_entries})), false) AS _earlier",
            )
            .selectExpr(*block_keys, f"inline(slice(_earlier, 1, {self.count}))")
        )

    def outputs(self, window: WindowOrdering) -> dict[str, str]:
        """Return the array expression, with one ``lag`` per element."""
        return {self.name: self._lags(f"_of_{self.name}", window)}

    def _lags(self, expr: str, window: WindowOrdering) -> str:
        lags = (
            f"lag({expr}, {offset}) IGNORE NULLS OVER ({window})"
            for offset in range(self.count, 0, -1)
        )
        return f"array({', '.join(lags)})"

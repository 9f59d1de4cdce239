"""Exact order statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leafstack.functions.basics import alias_columns
from leafstack.operators.evaluation import materialise
from leafstack.operators.scans import RunningAggregates, grand_total, total
from leafstack.operators.series import Series


def values_at_positions(
    df: DataFrame, keys: Sequence[str], value: str, **positions: str
) -> DataFrame:
    """Return each group's count ``n``, ``mean`` and values at zero-based ascending ``positions`` (SQL over ``n``).

    Null values are ignored. Equal values are counted before the shuffle and the counts are accumulated over
    a :class:`Series`, so unlike ``percentile`` no task holds a whole group.
    """
    counts = materialise(
        df.groupBy(*keys, value)
        .agg(*alias_columns(copies=f"count({value})"))
        .filter("copies > 0")
    )
    return counted_values_at_positions(counts, keys, value, **positions)


def counted_values_at_positions(
    counts: DataFrame, keys: Sequence[str], value: str, **positions: str
) -> DataFrame:
    """Compute :func:`values_at_positions` from materialised non-null values with their frequencies in ``copies``."""
    count_aggs = RunningAggregates(through=total("copies"), n=grand_total("copies"))
    quantile_exprs = {
        name: f"min({value}) FILTER (WHERE through > {position})"
        for name, position in positions.items()
    }
    return (
        Series(keys, [value], like=counts)
        .scan(counts, count_aggs)
        .groupBy(*keys, "n")
        .agg(*alias_columns(mean=f"sum({value} * copies) / n", **quantile_exprs))
    )

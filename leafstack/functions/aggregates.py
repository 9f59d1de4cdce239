"""Aggregate expressions. All support map-side partial aggregation, so skewed keys add no extra cost."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def mean_aggs(**sources: str) -> list[Column]:
    """Return the mean of each SQL expression, aliased to its keyword name."""
    return [expr(f"avg({source}) AS {name}") for name, source in sources.items()]


def sum_aggs(**sources: str) -> list[Column]:
    """Return the sum of each SQL expression, aliased to its keyword name."""
    return [expr(f"sum({source}) AS {name}") for name, source in sources.items()]


def last_non_null_aggs(order_by: str, **sources: str) -> list[Column]:
    """Return the last non-null value of each source, ordered by the comma-separated columns in ``order_by``."""
    return [
        expr(
            f"max_by({source}, struct({order_by})) FILTER (WHERE {source} IS NOT NULL) AS {name}"
        )
        for name, source in sources.items()
    ]


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation over rows where both values are non-null, or null if either is constant.

    The built-in ``corr`` raises on zero variance under ANSI mode, and merged partial variances of a constant
    are not always exactly zero, so constant inputs are detected by comparing min and max.
    """
    non_null_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    return expr(f"""
        CASE WHEN min({x}) {non_null_filter} < max({x}) {non_null_filter} AND min({y}) {non_null_filter} < max({y}) {non_null_filter}
            THEN try_divide(covar_pop({x}, {y}), stddev_pop({x}) {non_null_filter} * stddev_pop({y}) {non_null_filter})
        END
    """)

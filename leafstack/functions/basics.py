"""Small general-purpose column expressions."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    month,
    rint,
    timestamp_micros,
    to_date,
    try_add,
    unix_micros,
    when,
    year,
)

ColumnOrName = Column | str

# Differences below this are floating-point noise, not a property of the data.
TOLERANCE = 1e-9


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. Columns are returned unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for ``select``, ``groupBy`` and ``agg``. Strings are parsed as SQL."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in columns.items()
    ]


def time_id_sort_key(timestamp_col: str, id_col: str) -> Column:
    """Build a numeric key that sorts by timestamp, then by 64-bit id. Unlike a struct, it supports hash aggregation."""
    return expr(
        f"CAST(unix_micros({timestamp_col}) AS decimal(18)) * {2**64}BD + {id_col}"
    )


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the result of the first true condition."""
    (condition, result), *remaining_cases = cases
    case_expr = when(condition, result)
    for condition, result in remaining_cases:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def translate(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a value in a small static mapping. Null and unmapped values return ``default``."""
    column = to_column(value)
    return first_match(
        ((column == key, result) for key, result in mapping.items()), default
    )


def all_matches(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Return an array of the results whose conditions are true, in input order."""
    return array_compact(
        array(*(when(condition, result) for condition, result in cases))
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def clamp_min(value: Column, low: float) -> Column:
    """Clamp a value to a lower bound, preserving nulls."""
    return when(value < low, low).otherwise(value)


def clamp_max(value: Column, high: float) -> Column:
    """Clamp a value to an upper bound, preserving nulls."""
    return when(value > high, high).otherwise(value)


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round to nine decimal places so that summation order cannot affect a comparison."""
    return F.round(value, 9)


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``TOLERANCE`` of zero with 0.0 to remove floating-point cancellation error."""
    return when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)


def fill_null_or_zero(value: ColumnOrName, default: float) -> Column:
    """Replace null or 0 with ``default``, for sources that encode missing values as 0."""
    column = to_column(value)
    return when(column != 0, column).otherwise(default)


def year_month(timestamp: ColumnOrName) -> Column:
    """Return the year and month of a timestamp as the integer YYYYMM."""
    return year(timestamp) * 100 + month(timestamp)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional days."""
    return (unix_micros(end) - unix_micros(start)) / 86_400e6


def date_after_days(start: ColumnOrName, days: ColumnOrName) -> Column:
    """Add fractional days to a timestamp and return the date, or null if it falls after the year 9999."""
    micros = try_add(
        unix_micros(start), rint(to_column(days) * 86_400e6).try_cast("bigint")
    )
    return when(micros < 253_402_300_800_000_000, to_date(timestamp_micros(micros)))

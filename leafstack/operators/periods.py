"""Compute the minimum value across overlapping periods without a range join.

As in an interval tree, the time axis is bisected recursively and periods are grouped by the first split point they
span. A group's periods all start before that point and end at or after it, so its minimum is a running minimum from
either side towards the split. Groups at the same *scale* (bisection level) never overlap. Timestamps have 64 bits, so
there are at most 64 scales to compare at any time, plus one for open-ended periods.
"""

from pyspark.sql import DataFrame

from leafstack.functions.basics import alias_columns
from leafstack.operators.evaluation import materialise
from leafstack.operators.scans import RunningAggregates, last_non_null, running_min
from leafstack.operators.series import Series

_OPEN_ENDED_SCALE = 0


def min_active_value_history(
    periods: DataFrame, key: str, start_col: str, end_col: str, value_col: str
) -> DataFrame:
    """Return each key's minimum active value over time, or null where no period is active.

    Each row is valid from ``since`` until the key's next row. ``start_col`` is inclusive; ``end_col`` is exclusive,
    and null for open-ended periods.
    """
    changes = materialise(
        _min_changes_by_scale(periods, key, start_col, end_col, value_col)
    )
    scales = sorted(
        {
            _OPEN_ENDED_SCALE,
            *(row[0] for row in changes.select("_scale").distinct().collect()),
        }
    )
    # Wrap the value in a struct so that the null after a group's last period is forward-filled like any other value.
    scale_mins = {
        f"_scale_{scale}": last_non_null(
            f"if(_scale = {scale}, struct({value_col}), NULL)"
        )
        for scale in scales
    }
    overall_min = (
        f"array_min(array({', '.join(f'{name}.{value_col}' for name in scale_mins)}))"
    )
    filled_df = Series([key], ["since", "_scale"], changes).scan(
        changes, RunningAggregates(**scale_mins)
    )
    return filled_df.groupBy(key, "since").agg(
        *alias_columns(**{value_col: f"max_by({overall_min}, _scale)"})
    )


def _min_changes_by_scale(
    periods: DataFrame, key: str, start_col: str, end_col: str, value_col: str
) -> DataFrame:
    """Return one row for each change in the minimum active value per key and ``_scale``."""
    scale = f"coalesce(length(bin(unix_micros({start_col}) ^ unix_micros({end_col}))), {_OPEN_ENDED_SCALE})"
    position_cols = alias_columns(
        _side=f"if(_scale = {_OPEN_ENDED_SCALE}, 0, shiftright(unix_micros(since), _scale - 1))",
        _inward="if(_opens, 1, -1) * unix_micros(since)",
    )
    endpoints = materialise(
        periods.dropna(subset=[start_col, value_col])
        .filter(f"({start_col} < {end_col}) IS NOT FALSE")
        .selectExpr(
            key,
            value_col,
            f"{scale} AS _scale",
            f"stack(2, {start_col}, true, {end_col}, false) AS (since, _opens)",
        )
        .filter("since IS NOT NULL")
        .select("*", *position_cols)
    )
    return (
        Series([key, "_scale", "_side"], ["_inward", value_col], endpoints)
        .scan(endpoints, RunningAggregates(before=True, _outer=running_min(value_col)))
        .filter(f"({value_col} < _outer) IS NOT FALSE")
        .selectExpr(
            key, "_scale", "since", f"if(_opens, {value_col}, _outer) AS {value_col}"
        )
    )

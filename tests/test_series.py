"""Tests for scans over keys split into blocks, checked against plain Python reference results."""

import random
from statistics import fmean

import pytest
from pyspark.sql.functions import count, spark_partition_id

from leafstack.operators.quantiles import values_at_positions
from leafstack.operators.scans import (
    PrecedingValues,
    RunningAggregates,
    grand_total,
    running_max,
    last_non_null,
    total,
)
from leafstack.operators.series import MIN_BLOCK_ROWS_SETTING, Series
from leafstack.operators.trailing import TrailingMeans
from leafstack.sources.tables import create_literal_df
from tests.building import at

SCHEMA = "key string, time timestamp, value double"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows with a hot key, a hot null key, infrequent keys and a long run of null values."""
    rng = random.Random(1)
    keys = ["hot"] * 5 + [None] * 3 + ["cold"]
    records = []
    for second in sorted(rng.sample(range(3000), 600)):
        key = rng.choice(keys)
        is_missing = rng.random() < 0.2 or 1000 < second < 1600
        row_key = f"cold{second % 7}" if key == "cold" else key
        records.append(
            (row_key, at(seconds=second), None if is_missing else rng.random())
        )
    return records


def get_non_null_values(rows, key, time_filter):
    return [
        value
        for row_key, ts, value in rows
        if row_key == key and value is not None and time_filter(ts)
    ]


def run_scans(spark, rows, *scans, like=None):
    df = create_literal_df(spark, rows, SCHEMA)
    series = Series(
        ["key"], ["time"], like=create_literal_df(spark, like or rows, SCHEMA)
    )
    result = series.scan(df, *scans).collect()
    assert len(result) == len(rows)
    return result


def test_combined_scans_match_python_reference(as_if_large, rows):
    window_seconds = {"short": 30, "long": 900, "middling": 200}
    scans = (
        RunningAggregates(so_far=total("value"), overall=grand_total("value")),
        RunningAggregates(
            before=True, peak=running_max("value"), previous=last_non_null("value")
        ),
        PrecedingValues("recent", "value", 12),
        TrailingMeans("value", window_seconds),
    )
    for row in run_scans(as_if_large, rows, *scans):
        preceding_values = get_non_null_values(rows, row.key, lambda ts: ts < row.time)
        inclusive_values = get_non_null_values(rows, row.key, lambda ts: ts <= row.time)
        assert row.so_far == (
            pytest.approx(sum(inclusive_values)) if inclusive_values else None
        )
        assert row.overall == pytest.approx(
            sum(get_non_null_values(rows, row.key, lambda ts: True))
        )
        assert row.peak == max(preceding_values, default=None)
        assert row.previous == (preceding_values[-1] if preceding_values else None)
        assert row.recent == ([None] * 12 + preceding_values)[-12:]
        for name, seconds in window_seconds.items():
            window_values = get_non_null_values(
                rows,
                row.key,
                lambda ts: 0 <= (row.time - ts).total_seconds() <= seconds,
            )
            assert row[name] == (
                pytest.approx(fmean(window_values)) if window_values else None
            )


def test_empty_blocks_from_reference_boundaries_do_not_affect_results(
    as_if_large, rows
):
    subset = rows[::40]
    for row in run_scans(
        as_if_large,
        subset,
        RunningAggregates(place=total("1")),
        PrecedingValues("recent", "value", 2),
        like=rows,
    ):
        assert row.place == sum(
            key == row.key and ts <= row.time for key, ts, _ in subset
        )
        assert (
            row.recent
            == (
                [None, None]
                + get_non_null_values(subset, row.key, lambda ts: ts < row.time)
            )[-2:]
        )


def test_hot_key_is_spread_across_partitions(spark, configure):
    configure(
        {
            MIN_BLOCK_ROWS_SETTING: 3,
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id"
    )
    numbered_df = Series(["key"], ["id"], like=skewed_df).scan(
        skewed_df, RunningAggregates(place=total("1"))
    )
    partition_sizes = (
        numbered_df.groupBy(spark_partition_id()).agg(count("place")).collect()
    )
    assert max(size for _, size in partition_sizes) < 4_000


def test_rows_with_same_timestamp_can_be_split_across_blocks(as_if_large):
    seconds = [0, 5, *[10] * 150, 40, *[70] * 100, 71, 130, 131]
    records = [(i, at(seconds=second), i % 17) for i, second in enumerate(seconds)]
    df = create_literal_df(as_if_large, records, "id int, time timestamp, value double")
    for row in (
        Series([], ["time", "id"], like=df)
        .scan(df, TrailingMeans("value", {"mean": 60}))
        .collect()
    ):
        window_values = [
            value
            for i, _, value in records[: row.id + 1]
            if seconds[row.id] - seconds[i] <= 60
        ]
        assert row.mean == pytest.approx(fmean(window_values))


def test_extreme_outlier_does_not_degrade_precision_of_later_means(spark):
    readings = [
        ("a", at(seconds=0), 1e30),
        ("a", at(seconds=100), 0.1),
        ("a", at(seconds=101), 0.2),
    ]
    means = {
        row.time: row.mean
        for row in run_scans(spark, readings, TrailingMeans("value", {"mean": 60}))
    }
    assert [means[ts] for _, ts, _ in readings] == pytest.approx(
        [1e30, 0.1, 0.15], rel=1e-12
    )


def test_extreme_outliers_do_not_degrade_precision_in_later_blocks(as_if_large):
    outliers = {40: 1e30, 55: -3e7}
    readings = [
        ("a", at(seconds=second), outliers.get(second, second / 7))
        for second in range(300)
    ]
    for row in run_scans(
        as_if_large, readings, TrailingMeans("value", {"short": 20, "long": 90})
    ):
        if row.time > at(seconds=145):
            assert (row.short, row.long) == pytest.approx(
                (row.value - 10 / 7, row.value - 45 / 7), rel=1e-12
            )


def test_window_start_is_inclusive_at_microsecond_precision(spark):
    readings = [
        ("a", at(seconds=0), 10.0),
        ("a", at(seconds=60), 20.0),
        ("a", at(seconds=60.000001), 60.0),
    ]
    means = run_scans(spark, readings, TrailingMeans("value", {"mean": 60}))
    assert sorted(row.mean for row in means) == [10, 15, 40]


def test_order_statistics_are_exact(as_if_large, rows):
    rounded_rows = [(key, ts, value and round(value, 2)) for key, ts, value in rows]
    df = create_literal_df(as_if_large, rounded_rows, SCHEMA)
    stats_df = values_at_positions(df, ["key"], "value", low="0", high="95 * n DIV 100")
    assert stats_df.count() == len(
        {key for key, _, value in rounded_rows if value is not None}
    )
    for group in stats_df.collect():
        ordered = sorted(get_non_null_values(rounded_rows, group.key, lambda ts: True))
        assert (group.n, group.low, group.high) == (
            len(ordered),
            ordered[0],
            ordered[95 * len(ordered) // 100],
        )
        assert group.mean == pytest.approx(fmean(ordered))

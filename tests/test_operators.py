"""Tests for the join, sessionisation, spatial and least-squares operators."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from leafstack.operators.joins import as_of_join, null_safe_lookup_join, lookup_join
from leafstack.operators.least_squares import fit_least_squares
from leafstack.operators.spatial import EARTH_RADIUS_KM, join_within_distance
from leafstack.operators.spells import merge_sessions, build_partial_sessions
from leafstack.sources.tables import create_literal_df
from tests.building import at, values


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_lookup_join_respects_broadcast_threshold_with_identical_results(
    spark, configure, capsys, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    df = create_literal_df(
        spark, [(1, "a"), (2, "a"), (3, "b"), (4, None)], "id int, key string"
    )
    lookup_df = create_literal_df(
        spark, [("a", 10), (None, 30)], "key string, found int"
    )
    joined_df = lookup_join(df, lookup_df, ["key"])
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (threshold != "-1")
    assert values(joined_df, "id", "found") == [(1, 10), (2, 10), (3, None), (4, None)]
    assert values(null_safe_lookup_join(df, lookup_df, ["key"]), "id", "found")[-1] == (
        4,
        30,
    )


def test_as_of_join_matches_latest_entry_with_unbounded_lookback(spark):
    history = [
        ("a", at(minutes=10), 1),
        ("a", at(minutes=40), 2),
        ("a", at(days=3), 3),
        ("b", at(hours=-1), 4),
    ]
    timestamps = [
        at(minutes=9),
        at(minutes=10),
        at(minutes=39),
        at(days=2),
        at(days=3),
        at(days=900),
    ]
    rows = [(i, "a", ts) for i, ts in enumerate(timestamps)] + [
        (6, "b", at(days=9)),
        (7, None, at()),
    ]
    joined_df = as_of_join(
        create_literal_df(spark, rows, "id int, key string, time timestamp"),
        "time",
        create_literal_df(spark, history, "key string, since timestamp, state int"),
        "since",
        "key",
        "entry",
    )
    assert [state for _, state in values(joined_df, "id", "entry.state")] == [
        None,
        1,
        1,
        2,
        3,
        3,
        4,
        None,
    ]


def test_sessions_split_at_exact_gap_boundary(spark):
    seconds = [0, 299, 299, 598, 898, 1197.5]
    events_df = create_literal_df(
        spark,
        [(None, at(seconds=second)) for second in seconds],
        "key string, time timestamp",
    )
    gap = timedelta(seconds=300)
    sessions_df = merge_sessions(
        build_partial_sessions(events_df, ["key"], "time", gap), ["key"], gap
    )
    assert values(sessions_df, "first_at", "events") == [
        (at(), 4),
        (at(seconds=898), 2),
    ]


def test_distance_join_matches_across_antimeridian_and_pole(spark):
    rng = random.Random(2)
    points = [
        (rng.uniform(-2, 2), rng.choice((-1, 1)) * rng.uniform(178, 180))
        for _ in range(40)
    ]
    points += [(rng.uniform(88.5, 90), rng.uniform(-180, 180)) for _ in range(40)]

    def great_circle_km(point_a, point_b):
        (lat_a, lon_a), (lat_b, lon_b) = np.radians(point_a), np.radians(point_b)
        cos_term = math.cos(lat_a) * math.cos(lat_b) * math.cos(lon_a - lon_b)
        return EARTH_RADIUS_KM * math.acos(
            min(math.sin(lat_a) * math.sin(lat_b) + cos_term, 1)
        )

    indexed_points = [(i, *point) for i, point in enumerate(points)]
    places_df = create_literal_df(
        spark, indexed_points, "place int, latitude double, longitude double"
    )
    pairs_df = join_within_distance(
        places_df, places_df.withColumnRenamed("place", "site"), 100
    )
    expected = [
        (i, j)
        for i, a in enumerate(points)
        for j, b in enumerate(points)
        if great_circle_km(a, b) <= 100
    ]
    assert values(pairs_df, "place", "site") == expected


def test_least_squares_handles_constant_and_duplicate_terms(spark):
    df = spark.range(50).selectExpr("id / 10 AS x", "3 + 2 * x - x * x AS y")
    fit = fit_least_squares(df, ["x", "x", "x * x", "7.1"], "y")
    assert (fit.rows, fit.r2, fit.intercept) == pytest.approx((50, 1, 3))
    assert fit.coefficients == pytest.approx([1, 1, -1, 0])
    assert fit_least_squares(df, ["x"], "4.3").r2 is None
    assert fit_least_squares(df.limit(0), ["x"], "y").rows == 0


def test_lookup_join_uses_skew_join_when_lookup_is_grouped_by_join_key(
    spark, configure, capsys
):
    aqe_settings = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }
    configure(
        {f"spark.sql.adaptive.{name}": size for name, size in aqe_settings.items()}
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    skewed_df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "id", "if(id % 50 = 0, id, 1) AS key"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 20_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out

"""Tests for point-in-time lookups on long, dense or heavily overlapping histories."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from leafstack.operators.joins import as_of_join
from leafstack.operators.periods import min_active_value_history
from leafstack.sources.tables import create_literal_df
from leafstack.streaming.edge import enrich_with_recipe_at_arrival
from tests.building import at, values


@pytest.fixture(params=["spark", "as_if_large"])
def session(request):
    return request.getfixturevalue(request.param)


def collect_plan_metrics(plan) -> Counter:
    """Sum the output rows and shuffle bytes across all nodes of an executed plan."""
    metrics = plan.metrics()
    children = plan.children()
    node_metrics = {
        name: metrics.apply(name).value()
        for name in ("numOutputRows", "dataSize")
        if metrics.contains(name)
    }
    return sum(
        (collect_plan_metrics(children.apply(i)) for i in range(children.size())),
        Counter(node_metrics),
    )


def test_recipe_enrichment_scales_linearly_with_same_day_changes(
    spark, configure, monkeypatch
):
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    def measure_enrichment(row_count):
        written_dfs.clear()
        crops_df = spark.range(row_count).selectExpr(
            "id", "string(id % 2) AS species_variety", "'Semis' AS growth_stage"
        )
        recipe_exprs = [
            "format_string('R%04d', id) AS recipe_id",
            "20D AS target_temp_day",
            "6D AS target_ph",
        ]
        period_exprs = [
            "timestamp_seconds(id) AS updated_at",
            "timestamp_seconds(id + 100) AS replaced_at",
        ]
        telemetry_df = crops_df.selectExpr("*", "timestamp_seconds(id) AS received_at")
        enriched_df = enrich_with_recipe_at_arrival(
            telemetry_df, crops_df.selectExpr("*", *recipe_exprs, *period_exprs)
        )
        assert values(enriched_df, "id", "recipe_id") == [
            (n, f"R{max(n - 98, n % 2):04d}") for n in range(row_count)
        ]
        metrics = Counter()
        for df in (*written_dfs, enriched_df):
            df.collect()
            metrics += collect_plan_metrics(df._jdf.queryExecution().executedPlan())
        return metrics

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    baseline_metrics = measure_enrichment(300)
    scaled_metrics = measure_enrichment(1200)
    growth_ratios = {
        name: scaled_metrics[name] / baseline_metrics[name]
        for name in ("numOutputRows", "dataSize")
    }
    assert max(growth_ratios.values()) < 5, growth_ratios


@pytest.mark.parametrize("sizes", [[], [1, 64], [1, 65, 4096, 4097]])
def test_as_of_join_matches_entries_across_page_boundaries(session, sizes):
    # Three entries share each timestamp, so ties span page boundaries. Ties resolve to the greatest entry.
    history = [(key, at(seconds=n // 3), n) for key in sizes for n in range(key)] + [
        (None, at(), -1),
        (1, None, -1),
    ]
    cases = [
        (key, at(seconds=n / 2), min(n // 2 * 3 + 2, key - 1))
        for key in sizes
        for n in range(key)
    ]
    cases += [
        (key, time, None) for key in sizes for time in (at(microseconds=-1), None)
    ]
    cases += [(None, at(), None), (2, at(), None)]
    left_df = create_literal_df(
        session,
        [(n, *row[:2]) for n, row in enumerate(cases)],
        "id int, key int, time timestamp",
    )
    history_df = create_literal_df(
        session, history, "key int, since timestamp, state int"
    )
    joined_df = as_of_join(left_df, "time", history_df, "since", "key", "entry")
    assert values(joined_df, "id", "entry.state") == [
        (n, row[2]) for n, row in enumerate(cases)
    ]


def test_min_active_value_is_correct_at_every_period_boundary(session):
    rng = random.Random(3)
    times = [
        at(days=-30_000),
        *(at(microseconds=n) for n in range(40)),
        *(at(days=3**n) for n in range(6)),
    ]
    periods = [
        (key, rng.choice(times), rng.choice([*times, None, None]), rng.randrange(30))
        for key in range(40)
        for _ in range(2 * key)
    ]
    periods_df = create_literal_df(
        session, periods, "key int, start timestamp, until timestamp, value int"
    )
    history = values(
        min_active_value_history(periods_df, "key", "start", "until", "value"),
        "key",
        "since",
        "value",
    )
    assert len({row[:2] for row in history}) == len(history)
    for key in range(40):
        key_periods = [period[1:] for period in periods if period[0] == key]
        for time in times:
            active_values = [
                value
                for start, end, value in key_periods
                if start <= time and (end is None or time < end)
            ]
            history_values = [
                None,
                *(
                    value
                    for row_key, since, value in history
                    if row_key == key and since <= time
                ),
            ]
            assert history_values[-1] == min(active_values, default=None)
    assert (
        min_active_value_history(
            periods_df.limit(0), "key", "start", "until", "value"
        ).count()
        == 0
    )

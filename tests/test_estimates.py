"""Tests comparing approximation and optimization jobs with exact or brute-force results."""

import itertools
import math

import numpy as np
import pytest

from leafstack.plans.control import schedule
from leafstack.plans.control.set_points import (
    batch_conditions,
    recipe_surrogate_optimum,
    find_surrogate_optimum,
)
from leafstack.plans.probes.features import hourly_sensor_percentiles
from leafstack.plans.reporting.dashboards import (
    approx_distinct_inventory,
    estimate_daily_distinct_counts,
    estimate_climate_from_sample,
)
from leafstack.sources.tables import read_table, create_literal_df
from tests.building import append_input_file, at, values


def test_approx_distinct_counts_are_within_tolerance_and_ignore_order_and_duplicates(
    spark, data
):
    zones = ["", "Z", None]
    rows = [
        {"module_id": f"M{n}", "rack_id": f"R{n % 300}", "zone_id": zones[n % 3]}
        for n in range(20_000)
    ]
    append_input_file(data, "telemetry", rows)
    baseline = approx_distinct_inventory(spark, str(data)).first()
    assert (baseline.records, baseline.zones, baseline.batches) == (20_000, 2, 0)
    assert (baseline.racks, baseline.modules) == pytest.approx((300, 20_000), rel=0.03)
    for num_partitions in (1, 5):
        reordered_df = (
            read_table(spark, str(data), "telemetry")
            .repartition(num_partitions)
            .sortWithinPartitions("rack_id")
        )
        assert estimate_daily_distinct_counts(reordered_df).first() == baseline
    append_input_file(data, "telemetry", rows[::-1])
    assert approx_distinct_inventory(
        spark, str(data)
    ).first().asDict() == baseline.asDict() | {"records": 40_000}


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data):
    counts = {"busy": 30_000, "pair": 2, "single": 1, "few": 21}
    ranks = [
        (name, rank)
        for name, count in counts.items()
        for rank in np.random.default_rng(0).permutation(count) + 1
    ]
    readings = [
        {"reading_id": -n, "sensor_id": name, "reading_value": rank}
        for n, (name, rank) in enumerate(ranks)
    ]
    append_input_file(data, "sensor_readings", readings)
    append_input_file(
        data,
        "sensor_readings",
        [row for row in readings if row["reading_value"] < 9000]
        + [{"sensor_id": "mute"}],
    )
    hourly_stats = hourly_sensor_percentiles(spark, str(data)).collect()
    assert {row.sensor_id: row.readings for row in hourly_stats} == counts
    for row, (column, quantile) in itertools.product(
        hourly_stats, {"p50": 0.5, "p95": 0.95}.items()
    ):
        assert (
            row[column].is_integer()
            and abs(row[column] - quantile * row.readings) <= 0.01 * row.readings + 1
        )
        assert row.std_value == pytest.approx(math.sqrt((row.readings**2 - 1) / 12))


def test_sampling_is_unbiased_and_independent_of_partitioning(spark):
    telemetry_df = spark.range(50_000).selectExpr(
        "10 * id AS record_id", "id % 100 AS air_humidity", "NULL AS water_ph"
    )
    estimate = estimate_climate_from_sample(telemetry_df, 10).first()
    assert (
        estimate
        == estimate_climate_from_sample(telemetry_df.repartition(5), 10).first()
    )
    assert (estimate.estimated_rows, estimate.avg_humidity) == pytest.approx(
        (50_000, 49.5), rel=0.05
    )
    assert estimate_climate_from_sample(telemetry_df, 1).first().sample_rows == 50_000


def test_surrogate_optimum_matches_grid_search_on_least_squares_fit(
    spark, samples, output
):
    def build_design_matrix(points):
        products = [
            points[:, i] * points[:, j]
            for i, j in itertools.combinations_with_replacement(range(3), 2)
        ]
        return np.column_stack([np.ones(len(points)), points, *products])

    data_dir = str(samples / "sf0.01")
    batches = batch_conditions(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "harvests"),
    ).toPandas()
    design_matrix = build_design_matrix(
        batches[["temperature", "dli", "ec"]].to_numpy()
    )
    yields = batches.yield_g.to_numpy()
    weights = np.linalg.lstsq(design_matrix, yields)[0]
    axes = (
        np.linspace(low, high, 61) for low, high in ((18, 28), (10, 20), (1.2, 2.5))
    )
    grid = np.array(list(itertools.product(*axes)))

    optimum = recipe_surrogate_optimum(
        spark, data_dir, output_dir=output.folder
    ).first()
    assert optimum.r2 == pytest.approx(
        1 - np.var(design_matrix @ weights - yields) / np.var(yields), abs=1e-9
    )
    assert optimum.predicted_score == pytest.approx(
        (build_design_matrix(np.array([optimum[2:5]])) @ weights)[0]
    )
    assert optimum.predicted_score == pytest.approx(
        (build_design_matrix(grid) @ weights).max(), rel=1e-3
    )
    assert output.latest_report("recommended_set_points") == optimum.asDict()


@pytest.mark.parametrize(("batches", "yields"), [(10, "id"), (40, "41.3")])
def test_optimum_is_null_for_too_few_batches_or_constant_yield(spark, batches, yields):
    df = spark.range(batches).selectExpr(
        "id % 7 AS temperature", "id % 5 AS dli", "id AS ec", f"{yields} AS yield_g"
    )
    assert tuple(find_surrogate_optimum(df, [(0, 1)] * 3).first()) == (
        batches,
        None,
        None,
        None,
        None,
        None,
    )


def test_constrained_water_allocation_matches_brute_force_search(spark):
    schema = (
        "farm_id string, zone_id string, day int, trays int, potential_gain_g double, "
        + ", ".join(f"{resource} double" for resource in schedule.RESOURCES)
    )
    demands_df = create_literal_df(
        spark,
        [("F", "Z1", 1, 1, 100, 10, 0, 5), ("F", None, 1, 1, 30, 10, 0, 5)],
        schema,
    )
    plan = schedule.optimize_schedule(
        demands_df, {"water_liters": 6, "nutrients_ml": 0, "light_mol": 50}
    ).collect()

    def compute_total_gain(z1_liters):
        return sum(
            gain * (1 - 0.35 * (1 - liters / 10) ** 2)
            for gain, liters in ((100, z1_liters), (30, 12 - z1_liters))
        )

    assert sum(zone.water_liters for zone in plan) == pytest.approx(12)
    assert [zone.light_mol for zone in plan] == pytest.approx([5, 5])
    assert sum(zone.expected_gain_g for zone in plan) == pytest.approx(
        max(map(compute_total_gain, np.linspace(2, 10, 801))), 1e-3
    )


def test_schedule_stays_within_budgets_and_is_refreshed_daily(spark, data, output):
    tray = {
        "species_variety": "Genovese",
        "growth_stage": "Semis",
        "days_since_planting": 12,
        "zone_id": "Z1",
    }
    append_input_file(
        data,
        "plant_recipes",
        [{"target_temp_day": 23, "target_ec": 1.5, "target_dli": 16}],
    )
    append_input_file(
        data,
        "telemetry",
        [
            tray | {"module_id": "M1"},
            tray | {"module_id": "M1"},
            {"module_id": "M2"},
            {},
        ],
    )
    for hours in (0, 1, 13):
        schedule_df = schedule.weekly_control_schedule(
            spark, str(data), output_dir=output.folder, as_of=at(hours=hours)
        )
    assert values(schedule_df.where("zone_id = 'Z1'"), "plan_date") == [
        at(days=day).date() for day in range(2, 9)
    ]
    for name, resource in schedule.RESOURCES.items():
        assert 0 < sum(values(schedule_df, name)) <= 2 * 7 * resource.allowance + 1e-9
    assert output.table("control_schedules").read().count() == 2 * 2 * 7

"""Physical plan checks for performance problems that would not show up on small test tables."""

import re

import pytest

from leafstack.functions.basics import year_month
from leafstack.operators.picking import resolve_as_of, split_by_month_desc
from leafstack.sources.tables import read_table
from leafstack.streaming.rollups import hourly_rollup_stream
from leafstack.views import get_read_only_jobs
from tests.building import at, make_dataframe

JOBS = get_read_only_jobs()


@pytest.fixture
def plan_of(spark, samples, capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(name):
        JOBS[name](spark, str(samples / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cartesian_products_nested_loop_joins_or_python_udfs(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan_of(name))


def test_time_filter_is_pushed_down_and_columns_are_pruned(plan_of):
    plan = plan_of("operational_cockpit")
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(event_ts", plan)
    assert "water_ph" in plan and "water_temp" not in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("zscore_flagging", 0),
        ("energy_mix_shares", 0),
        ("science_lab_hourly", 1),
        ("rolling_sensor_features", 2),
    ],
)
def test_number_of_shuffles(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange") == shuffles


@pytest.mark.parametrize("name", ["crop_cycle_analysis", "rack_grid_health"])
def test_full_history_is_aggregated_before_sorting(plan_of, name):
    first_stage = plan_of(name).rpartition("Exchange")[2]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage


def test_payload_is_parsed_once(plan_of):
    assert plan_of("alias_field_mapping").count("parseJson") == 1


def test_month_partitioned_fact_table_supports_pruning_and_streaming(
    spark, data, capsys
):
    reports_df = make_dataframe(
        spark,
        "telemetry",
        [{"event_ts": at(days=-days_ago)} for days_ago in (0, 6, 90)],
    )
    monthly_df = reports_df.withColumn("year_month", year_month("event_ts"))
    monthly_df.write.partitionBy("year_month").parquet(str(data / "telemetry.parquet"))
    trend_df = JOBS["hourly_grade_trend"](spark, str(data))
    trend_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*>= 202602.*<= 202603", capsys.readouterr().out
    )
    assert trend_df.count() == 2
    assert hourly_rollup_stream(spark, str(data)).count() == 3


def test_resolve_as_of_scans_latest_month_partition_first(spark, data, capsys):
    reports_df = make_dataframe(
        spark,
        "telemetry",
        [
            {"event_ts": at(days=-days_ago), "water_ph": days_ago}
            for days_ago in (0, 6, 90)
        ],
    )
    monthly_df = reports_df.withColumn("year_month", year_month("event_ts"))
    monthly_df.write.partitionBy("year_month").parquet(str(data / "telemetry.parquet"))
    telemetry_df = read_table(spark, str(data), "telemetry")
    split_by_month_desc(telemetry_df)[0].explain("formatted")
    assert re.search(r"PartitionFilters: .*= 202603", capsys.readouterr().out)
    assert resolve_as_of(telemetry_df.where("water_ph > 0"), "event_ts").replace(
        tzinfo=None
    ) == at(days=-6)

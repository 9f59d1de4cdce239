"""Test every job that has reference SQL against the result of running that SQL on DuckDB."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from leafstack.jobs import get_all_jobs, load_expected_sql
from leafstack.operators.picking import resolve_as_of
from leafstack.plans.control.set_points import batch_conditions
from leafstack.plans.learning.maturity import condition_examples
from leafstack.plans.learning.quality import graded_reports
from leafstack.plans.learning.yields import batch_days, zone_days
from leafstack.sources.schemas import SCHEMAS
from leafstack.sources.tables import read_table
from tests.building import append_input_file, inject_nulls_and_duplicates
from tests.comparing import assert_same_rows, run_sql

JOBS = {name: job for name, job in get_all_jobs().items() if load_expected_sql(job)}
SIZE_SENSITIVE_JOBS = (
    "business_alert_episodes",
    "command_effectiveness",
    "context_enrichment",
    "crop_catalog_flatten",
    "daily_growth_metrics",
    "distribution_drift_test",
    "edge_context_stream",
    "fact_table_compaction",
    "farm_weather_blend",
    "growth_consistency_checks",
    "growth_sequence_dataset",
    "iqr_outliers",
    "missing_value_imputation",
    "rack_ab_testing",
    "reading_validation",
    "recipe_rollout_stream",
    "rolling_sensor_features",
    "sustained_breach_alerts",
    "vital_sign_commands",
    "yield_bias_calibration",
    "yield_energy_pareto",
)


@pytest.fixture(scope="module")
def rough(samples, tmp_path_factory):
    folder = tmp_path_factory.mktemp("rough")
    for name in SCHEMAS:
        append_input_file(
            folder,
            name,
            inject_nulls_and_duplicates(
                name, pq.read_table(samples / "sf0.01" / f"{name}.parquet")
            ),
        )
    return folder


def check(spark, folder, name):
    expected = run_sql(load_expected_sql(JOBS[name]), folder)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, str(folder)).toArrow(), expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql_with_nulls_and_duplicates(
    spark, rough, side_by_side, name
):
    side_by_side(partial(check, spark, rough))


@pytest.mark.parametrize("name", SIZE_SENSITIVE_JOBS)
def test_job_matches_reference_sql_with_key_splitting_and_shuffle_joins(
    as_if_large, samples, side_by_side, name
):
    side_by_side(partial(check, as_if_large, samples / "sf0.01"))


@pytest.mark.parametrize(
    "examples", [batch_days, graded_reports, condition_examples, batch_conditions]
)
def test_training_examples_match_reference_sql(as_if_large, rough, examples):
    input_dfs = (
        read_table(as_if_large, str(rough), name) for name in ("telemetry", "harvests")
    )
    assert_same_rows(
        examples(*input_dfs).toArrow(), run_sql(load_expected_sql(examples), rough)
    )


def test_scoring_features_match_reference_sql(spark, rough):
    telemetry_df = read_table(spark, str(rough), "telemetry")
    features_df = zone_days(telemetry_df, resolve_as_of(telemetry_df, "event_ts"))
    assert_same_rows(
        features_df.toArrow(), run_sql(load_expected_sql(zone_days), rough)
    )

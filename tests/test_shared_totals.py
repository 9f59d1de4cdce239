"""Tests for views built from shared aggregates and the sort key those aggregates use to order reports."""

from datetime import datetime

import pandas as pd
import pytest

from leafstack.functions.basics import time_id_sort_key
from leafstack.jobs import get_all_jobs
from leafstack.plans.reporting import history
from leafstack.plans.reporting.nightly import daily_growth_metrics
from tests.building import at, make_dataframe


@pytest.fixture(scope="module")
def refreshed(spark, samples, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("layer"))
    history.reporting_layer_refresh(
        spark, str(samples / "sf0.001"), output_dir=output_dir
    )
    return output_dir


@pytest.mark.parametrize("name", history.VIEWS)
def test_refreshed_view_matches_standalone_job(spark, samples, refreshed, name):
    job_df = get_all_jobs()[name](spark, str(samples / "sf0.001"))
    view_df = history.read_view(spark, refreshed, name)
    assert view_df.dtypes == job_df.dtypes
    sort_cols = [column for column, dtype in job_df.dtypes if dtype != "double"]
    pd.testing.assert_frame_equal(
        view_df.orderBy(sort_cols).toPandas(),
        job_df.orderBy(sort_cols).toPandas(),
        rtol=1e-9,
    )


def test_growth_metrics_do_not_rescan_fact_table_after_aggregation(spark, samples):
    summary_df = daily_growth_metrics(spark, str(samples / "sf0.001"), dry_run=True)
    assert summary_df.inputFiles() and not any(
        "telemetry.parquet" in path for path in summary_df.inputFiles()
    )


def test_sort_key_orders_by_microsecond_timestamp_then_id(spark):
    timestamps = datetime(1900, 1, 1), at(), at(microseconds=1), datetime(9999, 12, 30)
    ordered = [
        (ts, record_id)
        for ts in timestamps
        for record_id in (-(2**63), -1, 0, 2**63 - 1)
    ]
    reports_df = make_dataframe(
        spark,
        "telemetry",
        [{"event_ts": ts, "record_id": record_id} for ts, record_id in ordered],
    )
    sort_keys = [
        row[0]
        for row in reports_df.select(
            time_id_sort_key("event_ts", "record_id")
        ).collect()
    ]
    assert sort_keys == sorted(set(sort_keys))

"""Tests for streaming jobs: late data, restarts, crashes and side outputs."""

import json
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leafstack.jobs import get_all_jobs
from leafstack.plans.control.set_points import recipe_optimization_cycle
from leafstack.plans.reporting.history import read_view
from leafstack.sinks.table import Table
from leafstack.sources.tables import BATCH_BYTES_SETTING, stream_table
from leafstack.streaming import edge, episodes, fact_load, rollups, rules, state
from leafstack.streaming.runner import INTERVAL_SETTING, Query, run_streams
from tests.building import append_input_file, at, messages, values


@pytest.fixture(scope="module")
def crashing():
    """Yield a mutable set of output directories where writes fail just after the micro-batch is committed."""
    failing_dirs, original_write = set(), Table._write

    def write_then_crash(table, *args):
        original_write(table, *args)
        if Path(table.path).parent in failing_dirs:
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_then_crash)
        yield failing_dirs


@pytest.fixture(scope="module")
def file_by_file(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, 1)
    return session


def test_stream_can_start_before_input_exists(spark, data, output):
    assert (
        rollups.hourly_rollup_stream(spark, str(data), output_dir=output.folder).count()
        == 0
    )
    append_input_file(
        data, "telemetry", [{"air_temp_internal": 20}, {"air_temp_internal": 23}]
    )
    assert values(
        rollups.hourly_rollup_stream(spark, str(data), output_dir=output.folder),
        "avg_temp",
    ) == [21.5]


def test_continuous_queries_process_new_files_and_all_stop_when_one_fails(
    spark, data, output, configure
):
    def append_input_or_fail(df, batch):
        if batch.number == 2:
            raise OSError("power cut")
        append_input_file(data, "alerts", [{}])

    configure({INTERVAL_SETTING: "100 milliseconds"})
    append_input_file(data, "alerts", [{}])
    alerts_df = stream_table(spark, str(data), "alerts")
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_streams(
            output,
            Query(alerts_df, "idle", lambda df, batch: None),
            Query(alerts_df, "failing", append_input_or_fail),
        )
    assert spark.streams.active == []


def make_reading(timestamp="2026-03-05T10:00:00Z", **metrics):
    return {
        "sensor_id": "SN-1",
        "timestamp": timestamp,
        "metrics": {"temperature_value": 20, "humidity_pct": 60} | metrics,
    }


def test_golden_records_have_no_nulls_and_malformed_messages_are_counted(
    spark, data, output
):
    append_input_file(
        data,
        "raw_messages",
        messages("telemetry.full", {"ref_k_target": "210.5"}, "[]", None),
    )
    fact_load.golden_record_load_stream(spark, str(data), output_dir=output.folder)
    record = output.table("golden_records").read().first().asDict()
    assert set(fact_load.REPORT_COLUMNS) < set(record) and None not in record.values()
    assert (record["ref_k_target"], record["level_index"], record["year_month"]) == (
        210.5,
        1,
        202603,
    )
    assert values(output.table("golden_record_loads").read(), "loaded", "skipped") == [
        (1, 2)
    ]


def test_anomalous_edge_messages_produce_feedback_and_actuator_orders_by_severity(
    spark, data, output
):
    crop = {
        "species_variety": "Genovese",
        "growth_stage": "Semis",
        "air_temp_internal": 24,
        "air_humidity": 65,
    }
    append_input_file(data, "plant_recipes", [{"target_temp_day": 24, "target_ph": 6}])
    append_input_file(
        data,
        "raw_messages",
        messages("edge.raw", *(crop | {"water_ph": ph} for ph in (6, 5.4, 7.1))),
    )
    edge.edge_context_stream(spark, str(data), output_dir=output.folder)
    edge.edge_feedback_alerts_stream(spark, str(data), output_dir=output.folder)
    assert len(set(values(output.table("edge_history").read(), "lineage_id"))) == 3
    assert values(output.table("edge_feedback").read(), "message_id") == [2, 3]
    assert values(output.table("actuator_orders").read(["CRITICAL"]), "action") == [
        "PH_UP"
    ]
    assert values(output.table("actuator_orders").read(["WARNING"]), "action") == [
        "PH_DOWN"
    ]


def test_threshold_stream_accepts_custom_detector(spark, data, output):
    def detect_low_ph(reports_df):
        return reports_df.filter("water_ph < 5").select("record_id")

    append_input_file(
        data,
        "telemetry",
        [{"record_id": 1, "air_temp_internal": 35}, {"record_id": 2, "water_ph": 4}],
    )
    rules.threshold_urgency_stream(
        spark, str(data), output_dir=output.folder, detector=detect_low_ph
    )
    assert values(output.table("detector_alerts").read(), "record_id") == [2]


def test_report_violating_two_safety_rules_produces_two_actions_and_one_incident(
    spark, data, output
):
    append_input_file(
        data,
        "telemetry",
        [{"leak_detection_status": 1, "irrigation_line_pressure": 5.1}, {}],
    )
    actions_df = rules.safety_rule_actions_stream(
        spark, str(data), output_dir=output.folder
    )
    assert values(actions_df, "control_topic") == [
        "control/UNKNOWN/pump_main",
        "control/UNKNOWN/valve_relief",
    ]
    incidents_df = output.table("safety_incidents").read()
    assert values(incidents_df, "severity", "triggers") == [
        ("CRITICAL", ["FLOOD_DETECTED", "OVER_PRESSURE"])
    ]


def test_late_report_does_not_restore_expired_module_state(spark, data, output):
    valid_report = {"rack_id": "R1", "air_temp_internal": 20, "nutrient_n_total": 150}
    steps = [
        (
            [
                valid_report | {"module_id": "old"},
                valid_report | {"module_id": "new", "event_ts": at(days=1)},
            ],
            ["new", "old"],
        ),
        ([{"event_ts": at(days=8)}], ["new"]),
        ([valid_report | {"module_id": "old", "event_ts": at(hours=23)}], ["new"]),
    ]
    for reports, expected_ids in steps:
        append_input_file(data, "telemetry", reports)
        assert (
            values(
                state.live_state_upsert_stream(
                    spark, str(data), output_dir=output.folder
                ),
                "module_id",
            )
            == expected_ids
        )


def test_late_alert_merges_bursts_across_month_boundary(spark, data, output):
    append_input_file(
        data,
        "alerts",
        [{"raised_at": at(days=26.5, minutes=minutes)} for minutes in (-3, 5)],
    )
    assert (
        episodes.alert_burst_collapse_stream(
            spark, str(data), output_dir=output.folder
        ).count()
        == 2
    )
    append_input_file(data, "alerts", [{"raised_at": at(days=26.5, minutes=1)}])
    bursts_df = episodes.alert_burst_collapse_stream(
        spark, str(data), output_dir=output.folder
    )
    assert values(bursts_df, "alert_count") == [3]


def test_message_resent_in_later_run_replaces_fact_row_in_views(spark, data, output):
    for message_id, (ts, health_score) in enumerate(
        [("2026-02-01", 0.5), ("2026-03-01", 0.2), ("2026-03-01", 0.8)]
    ):
        [message] = messages(
            "telemetry.full", {"timestamp": ts, "health_score": health_score}
        )
        append_input_file(data, "raw_messages", [message | {"message_id": message_id}])
        if message_id:
            hourly_df = fact_load.messages_to_reporting_run(
                spark, str(data), output_dir=output.folder
            )
    assert values(hourly_df, "health_score_avg", "reports", "messages") == [
        (0.5, 1, 1),
        (0.8, 1, 2),
    ]
    assert values(
        read_view(spark, output.folder, "disease_early_warning"), "health_status"
    ) == ["CRITICAL", "HEALTHY"]
    assert output.table("golden_records_compacted").partitions_written_after(1) == [
        "202603"
    ]


def test_message_is_evaluated_against_recipes_as_of_arrival_time(spark, data):
    changes = {
        1: {"recipe_id": "A", "target_ph": 6.5},
        2: {"recipe_id": "A", "growth_stage": "Bouton"},
    }
    changes[3] = {"recipe_id": "B", "species_variety": "Thai"}
    files = [
        {"landed_at": at(hours=hours), "file_text": json.dumps(change)}
        for hours, change in changes.items()
    ]
    append_input_file(
        data, "landing_files", [file | {"folder": "recipes"} for file in files]
    )
    append_input_file(
        data,
        "plant_recipes",
        [{"recipe_id": "A", "target_ph": 6}, {"recipe_id": "B", "is_active": 0}],
    )
    raw_messages = messages(
        "edge.raw",
        *[{"species_variety": "Genovese", "growth_stage": "Semis", "water_ph": 7}] * 4
    )
    append_input_file(
        data,
        "raw_messages",
        [
            row | {"received_at": at(hours=hours)}
            for hours, row in enumerate(raw_messages)
        ],
    )
    actual = values(
        edge.recipe_rollout_stream(spark, str(data)),
        "recipe_id",
        "recipe_updated_at",
        "ph_deviation",
    )
    assert actual == [("A", None, 1), ("A", at(hours=1), 0.5), ("B", None, None)]


def test_optimised_recipe_applies_to_next_edge_message(spark, data, output):
    crop = {
        "species_variety": "Genovese",
        "growth_stage": "Semis",
        "air_temp_internal": 25,
    }
    first_message, second_message = messages("edge.raw", crop, crop)
    streams = [edge.edge_context_stream, edge.recipe_rollout_stream]
    for table, rows in {
        "plant_recipes": [{"target_temp_day": 20}],
        "telemetry": [{}],
        "landing_files": [],
    }.items():
        append_input_file(data, table, rows)
    append_input_file(
        data, "raw_messages", [first_message | {"received_at": at(hours=-1)}]
    )
    edge.edge_context_stream(spark, str(data), output_dir=output.folder)

    recipe_optimization_cycle(
        spark, str(data), output_dir=output.folder, recipe_id="REC-1"
    )
    append_input_file(data, "raw_messages", [second_message])
    for stream in streams:
        result_df = stream(spark, str(data), output_dir=output.folder)
        assert values(result_df, "message_id", "temp_deviation") == [(1, 5), (2, 1)]

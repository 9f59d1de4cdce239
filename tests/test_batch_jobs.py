"""Tests for batch job outputs, including idempotent reruns, failure recovery and configuration."""

import csv
import json
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from leafstack.plans.agronomy.growth import harvest_forecast_by_zone
from leafstack.plans.agronomy.recipe_store import recipe_file_upsert
from leafstack.plans.control.commands import vital_sign_commands
from leafstack.plans.control.set_points import recipe_optimization_cycle
from leafstack.plans.external.forecasts import weather_daily_load
from leafstack.plans.external.landing import external_landing_summary, land_answers
from leafstack.plans.governance import audit, lifecycle, masking, model_logs
from leafstack.plans.governance.validation import (
    schema_violation_report,
    with_schema_violations,
)
from leafstack.plans.imports.devices import (
    alias_field_mapping,
    device_payload_normalise,
)
from leafstack.plans.imports.telemetry_files import iot_file_import
from leafstack.plans.reporting import history
from leafstack.plans.reporting.alerts import alert_worklists
from leafstack.plans.reporting.nightly import daily_environment_summary
from leafstack.sinks.table import Table
from tests.building import NOON, append_input_file, at, make_dataframe, messages, values


def read_stored_bytes(output):
    return b"".join(
        path.read_bytes() for path in Path(output.folder).rglob("*") if path.is_file()
    )


def read_stored_ids(output, column):
    files = Path(output.folder).rglob("*.parquet")
    return {
        value
        for file in files
        for value in pq.ParquetFile(file).read()[column].to_pylist()
    }


def test_nightly_rerun_overwrites_only_reprocessed_days(spark, data, output):
    climate = [
        {"event_ts": at(days=day), "air_temp_internal": 20, "air_humidity": 60}
        for day in (-2, -1, 0)
    ]
    append_input_file(data, "telemetry", climate)
    assert (
        daily_environment_summary(
            spark, str(data), output_dir=output.folder, dry_run=True
        ).count()
        == 2
    )
    assert not Path(output.folder).exists()

    daily_environment_summary(spark, str(data), output_dir=output.folder)
    append_input_file(data, "telemetry", climate)
    daily_environment_summary(spark, str(data), output_dir=output.folder, days_back=1)
    stored = values(output.table("daily_climate").read(), "metric_date", "sample_count")
    assert stored == [(at(days=-2).date(), 1), (at(days=-1).date(), 2)]


def test_failed_refresh_preserves_previous_views(spark, data, output, monkeypatch):
    def count_hourly_rows():
        return history.read_view(spark, output.folder, "science_lab_hourly").count()

    def build_failing_view(telemetry_df, *agg_exprs):
        return telemetry_df.groupBy(
            expr("string(raise_error('broken view')) AS failure")
        ).agg(*agg_exprs)

    append_input_file(data, "telemetry", [{}])
    history.reporting_layer_refresh(spark, str(data), output_dir=output.folder)
    append_input_file(data, "telemetry", [{"event_ts": at(hours=1)}])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="broken view"):
        patch.setitem(history.VIEWS, "compliance_audit_monthly", build_failing_view)
        history.reporting_layer_refresh(spark, str(data), output_dir=output.folder)
    assert count_hourly_rows() == 1
    history.reporting_layer_refresh(spark, str(data), output_dir=output.folder)
    assert count_hourly_rows() == 2


def test_compaction_writes_latest_rows_in_key_order_and_is_idempotent(
    spark, data, output
):
    latest_row = {"rack_id": "R2", "ingested_at": at(hours=1), "water_ph": None}
    append_input_file(
        data,
        "telemetry",
        [
            latest_row,
            {"rack_id": "R2", "water_ph": 9},
            {"rack_id": "R1", "water_ph": 6},
        ],
    )
    for _ in range(2):
        lifecycle.fact_table_compaction(spark, str(data), output_dir=output.folder)
        compacted_df = (
            output.table("telemetry_compacted")
            .read([202603])
            .select("parcel_id", "water_ph", "versions")
        )
        assert list(map(tuple, compacted_df.collect())) == [
            ("RACK-R1", 6, 1),
            ("RACK-R2", None, 2),
        ]


def test_retention_interrupted_after_archiving_recovers_without_loss_or_duplicates(
    spark, data, output, monkeypatch
):
    ages = {1: 0, 2: 364, 3: 366, 4: 2000}
    append_input_file(
        data,
        "telemetry",
        [
            {"record_id": record_id, "event_ts": at(days=-age)}
            for record_id, age in ages.items()
        ],
    )
    live = output.table("telemetry_live")
    archive = output.table("telemetry_archive")
    original_replace = Table.replace_partitions

    def fail_on_live_table(table, *args, **kwargs):
        if table.name == live.name:
            raise OSError("power cut")
        original_replace(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "replace_partitions", fail_on_live_table)
        lifecycle.retention_archive(spark, str(data), output_dir=output.folder)
    assert values(archive.read(), "record_id") == [3]
    current_month_dir = live.folders()[-1]

    lifecycle.retention_archive(spark, str(data), output_dir=output.folder)
    assert (values(live.read(), "record_id"), values(archive.read(), "record_id")) == (
        [1, 2],
        [3],
    )
    assert current_month_dir in live.folders()
    lifecycle.retention_archive(
        spark, str(data), output_dir=output.folder, as_of=at(days=1600)
    )
    assert (values(live.read(), "record_id"), values(archive.read(), "record_id")) == (
        [],
        [1],
    )


def test_compacted_files_have_disjoint_key_ranges(spark, data, output, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    append_input_file(
        data, "telemetry", [{"farm_id": f"F{i % 40:02}"} for i in range(80)]
    )
    lifecycle.fact_table_compaction(spark, str(data), output_dir=output.folder)
    ids_per_file = [
        pq.ParquetFile(file).read()["farm_id"].to_pylist()
        for file in Path(output.folder).rglob("*.parquet")
    ]
    assert len(ids_per_file) == 4 and [
        farm_id for ids in sorted(ids_per_file) for farm_id in ids
    ] == [f"F{n:02}" for n in range(40)]


def test_retention_ingests_late_file_with_lower_ids_and_never_writes_expired_rows(
    spark, data, output
):
    for ids in ([1, 2, 5, 6], [3, 4]):
        append_input_file(
            data,
            "telemetry",
            [{"record_id": n, "event_ts": at(days=-2000 * (n in (2, 4)))} for n in ids],
        )
        summary_df = lifecycle.retention_archive(
            spark, str(data), output_dir=output.folder
        )
    assert values(summary_df, "action", "records") == [("DELETE", 2), ("KEEP", 4)]
    assert values(output.table("telemetry_live").read(), "record_id") == [1, 3, 5, 6]
    assert read_stored_ids(output, "record_id") == {1, 3, 5, 6}


def test_retention_purges_expired_predictions_and_keeps_rows_at_cutoff(
    spark, data, output
):
    predictions = [
        ("yield_g", 0),
        ("yield_g", 90),
        ("yield_g", 90.001),
        ("quality_grade", 365),
        ("quality_grade", 365.001),
    ]
    rows = [
        {"prediction_type": prediction_type, "predicted_at": at(days=-age)}
        for prediction_type, age in predictions
    ]
    append_input_file(
        data,
        "ml_predictions",
        [row | {"prediction_id": i} for i, row in enumerate(rows)],
    )
    for deleted_count in (1, 0):
        summary_df = model_logs.prediction_log_retention(
            spark, str(data), output_dir=output.folder
        )
        expected = [
            (202503, deleted_count, 1),
            (202512, deleted_count, 1),
            (202603, 0, 1),
        ]
        assert values(summary_df, "year_month", "deleted", "kept") == expected
        assert read_stored_ids(output, "prediction_id") == {0, 1, 3}
    assert output.table("prediction_log").partitions_written_after(1) == [
        "202503",
        "202512",
    ]


def test_optimization_log_is_retained_for_two_years(spark, data, output):
    log_table = output.table("recipe_optimizations")
    log_table.append(
        spark.createDataFrame(
            [(at(days=-age),) for age in (730, 731)], "optimized_at timestamp"
        )
    )
    model_logs.prediction_log_retention(
        spark, str(data), output_dir=output.folder, log=log_table.name, as_of=NOON
    )
    assert values(log_table.read(), "optimized_at") == [at(days=-730)]
    assert len(output.latest_report("recipe_optimizations_retention")["to_erase"]) == 1


def test_export_is_readable_as_plain_parquet_after_rerun(spark, output):
    for row_count in (5, 3):
        output.export("numbers", spark.range(row_count))
    assert spark.read.parquet(output.latest_report("numbers")["folder"]).count() == 3


def test_recipe_upsert_is_idempotent_and_preserves_optimizer_updates(
    spark, data, output
):
    changes = [
        {"recipe_id": "A", "target_ec": 1.1, "target_ph": "n/a"},
        {"recipe_id": "NEW", "target_ph": 6.5},
    ]
    append_input_file(
        data,
        "plant_recipes",
        [
            {"recipe_id": recipe_id, "target_ec": 2, "target_ph": 6}
            for recipe_id in "AB"
        ],
    )
    append_input_file(
        data, "landing_files", [{"folder": "recipes", "file_text": json.dumps(changes)}]
    )
    append_input_file(data, "telemetry", [{}])

    def run_upsert():
        recipes_df = recipe_file_upsert(spark, str(data), output_dir=output.folder)
        return values(recipes_df, "recipe_id", "target_ec", "target_ph")

    assert run_upsert() == run_upsert() == [("A", 1.1, 6), ("B", 2, 6), ("NEW", 0, 6.5)]
    recipe_optimization_cycle(
        spark, str(data), output_dir=output.folder, recipe_id="A", ec_bounds=(1.2, 1.5)
    )
    assert run_upsert() == [("A", 1.5, 6), ("B", 2, 6), ("NEW", 0, 6.5)]
    assert values(output.table("recipe_store").read(), "optimized_at") == [
        None,
        None,
        NOON,
    ]
    assert values(
        output.table("recipe_optimizations").read(),
        "temp_opt",
        "ec_target",
        "dli_target",
    ) == [(24, 1.5, 10)]
    with pytest.raises(ValueError, match="no recipe"):
        recipe_optimization_cycle(
            spark, str(data), output_dir=output.folder, recipe_id="Z"
        )


def test_stale_weather_response_does_not_overwrite_newer_data(spark, tmp_path, output):
    responses = [
        (at(), ["2026-03-05"], [21]),
        (at(hours=-1), ["2026-03-04", "2026-03-05"], [10, 11]),
    ]
    for i, (fetched_at, days, max_temps) in enumerate(responses):
        data_dir = tmp_path / f"day{i}"
        data_dir.mkdir()
        body = json.dumps({"daily": {"time": days, "temperature_2m_max": max_temps}})
        append_input_file(
            data_dir,
            "external_fetches",
            [{"subject_id": "F", "fetched_at": fetched_at, "body": body}],
        )
        weather_df = weather_daily_load(spark, str(data_dir), output_dir=output.folder)
    assert values(weather_df, "temp_max", "et0_mm") == [(10, None), (21, None)]


def test_incremental_weather_load_skips_earlier_responses(spark, data):
    bodies = {
        hours: json.dumps({"daily": {"time": [f"2026-03-0{hours + 1}"]}})
        for hours in range(3)
    }
    responses = [
        {"subject_id": "F", "fetched_at": at(hours=hours), "body": body}
        for hours, body in bodies.items()
    ]
    append_input_file(data, "external_fetches", responses)
    weather_df = weather_daily_load(spark, str(data), since=at(hours=1))
    assert [day.day for day in values(weather_df, "weather_date")] == [2, 3]


def test_signed_exports_pass_verification_unless_tampered_with(
    spark, data, output, configure
):
    csv_text = (
        'timestamp,farm_id,remark,pH,Lot n°\n2026-03-05,F," réglé, ""ok"" ",6.1\n'
    )
    append_input_file(
        data,
        "landing_files",
        [
            {"folder": "audit_export", "file_text": text}
            for text in (csv_text, csv_text, "a\n1")
        ],
    )
    with pytest.raises(ValueError, match=audit.SIGNING_KEY_SETTING):
        audit.audit_seal_export(spark, str(data), output_dir=output.folder)

    key = "made-up-key"  # Dummy value for testing.
    configure({audit.SIGNING_KEY_SETTING: key})
    audit.audit_seal_export(spark, str(data), output_dir=output.folder)
    assert key.encode() not in read_stored_bytes(output)

    part_files = Path(output.latest_report("sealed_records")["folder"]).glob("*/part-*")
    records = [
        row
        for file in part_files
        for row in csv.DictReader(file.read_text(encoding="utf-8").splitlines())
    ]
    other_record, record, duplicate = sorted(records, key=len)
    assert list(other_record) == ["a", *audit.SIGNATURE_FIELDS] and (
        record["pH"],
        record["Lot n°"],
        record,
    ) == ("6.1", "", duplicate)
    raw_messages = messages(
        "audit.sealed",
        record,
        record | {"remark": "fine"},
        record | {"farm_id": "G"},
        {},
    )
    checks = values(
        audit.verify_signatures(
            make_dataframe(spark, "raw_messages", raw_messages), key
        ),
        "message_id",
        "hash_ok",
        "signature_ok",
    )
    assert checks == [
        (1, True, True),
        (2, False, True),
        (3, False, False),
        (4, False, False),
    ]


def test_signature_verification_handles_duplicate_json_keys(spark):
    # Synthetic forged record for testing.
    messages_df = make_dataframe(
        spark,
        "raw_messages",
        messages("audit.sealed", '{"lot": "1", "lot": "2", "blockchain_hash": "0"}'),
    )
    assert values(
        audit.verify_signatures(messages_df, audit.TEST_SIGNING_KEY), "tampered"
    ) == [True]


def test_masked_export_does_not_leak_identifiers_or_salt(
    spark, data, output, configure
):
    salt = "made-up-salt"  # Dummy value for testing.
    configure(
        {masking.SALT_SETTING: salt, "spark.sql.parquet.compression.codec": "none"}
    )
    measurements = [(2.3, 2.5), (2.39, -2.5), (-0.79, 0.49)]
    append_input_file(
        data,
        "telemetry",
        [
            {"fresh_biomass_est": biomass, "air_temp_internal": air_temp}
            for biomass, air_temp in measurements
        ],
    )
    masked_df = masking.masked_telemetry_export(
        spark, str(data), output_dir=output.folder
    )
    assert values(masked_df, "biomass_g", "air_temp") == [
        (-0.7, 0),
        (2.3, -3),
        (2.3, 3),
    ]
    assert salt.encode() not in read_stored_bytes(
        output
    ) and b"FARM-A-1" not in read_stored_bytes(output)


def test_failing_source_does_not_block_other_sources_from_landing(spark, output):
    fetches_df = spark.range(3).selectExpr(
        "id AS fetch_id",
        "'F' AS subject_id",
        "now() AS fetched_at",
        "true AS success",
        "'s' || id AS source_name",
    )
    failing_df = fetches_df.withColumn(
        "body", expr("if(fetch_id = 1, raise_error('unreadable'), '{}')")
    )
    table = output.table("answers", partition_by="source_name")
    assert land_answers(failing_df, table) == ["s1"]
    assert table.partitions() == ["s0", "s2"]


def test_landing_can_be_filtered_by_source(spark, data, output):
    fetches = [
        {"source_name": "a"},
        {"source_name": "a", "success": False},
        {"source_name": "b"},
    ]
    append_input_file(data, "external_fetches", fetches)
    summary_df = external_landing_summary(
        spark, str(data), output_dir=output.folder, sources=["a"]
    )
    assert values(summary_df, "fetches", "failed_sources") == [(2, ["a"])]
    assert values(output.table("external_answers").read(), "source_name") == ["a"]
    assert values(output.table("external_answers_audit").read(), "success") == [
        False,
        True,
    ]


def test_validation_rules_and_aliases_are_configurable(spark, data, output):
    telemetry_messages = messages("telemetry.full", {"door": True}, {"door": "yes"}, {})
    append_input_file(
        data,
        "raw_messages",
        telemetry_messages
        + messages("device.aliased", {"tank": {"degrees": "18.5"}, "wt": None}),
    )
    rules = {"required": ["door"], "properties": {"door": {"type": "boolean"}}}
    violations_df = schema_violation_report(
        spark, str(data), output_dir=output.folder, rules=rules
    )
    assert values(violations_df, "message_id", "rule_name") == [
        (2, "TYPE"),
        (3, "REQUIRED"),
    ]
    assert values(output.table("checked_messages").read(["valid"]), "message_id") == [1]
    mapped_df = alias_field_mapping(
        spark, str(data), aliases={"water_temp": ["wt", "tank.degrees"]}
    )
    assert values(mapped_df, "water_temp") == [18.5]


def test_all_columns_mapping_prefers_camel_case_over_short_aliases(spark, data):
    append_input_file(
        data,
        "raw_messages",
        messages(
            "device.aliased", {"co2": 1, "co2LevelAmbient": "812.9", "rack": "R7"}
        ),
    )
    mapped_df = alias_field_mapping(spark, str(data), all_columns=True)
    assert values(
        mapped_df, "co2_level_ambient", "rack_id", "anomaly_confidence_score"
    ) == [(812, "R7", 0)]


def test_validation_rules_support_nullable_types_formats_and_patterns(spark):
    properties = {
        "leak": {"type": ["integer", "null"], "enum": [0, 1, None]},
        "day": {"type": ["string", "null"], "format": "date"},
        "trace": {"format": "uuid"},
        "rack": {"pattern": "^R[0-9]{2}$"},
    }
    valid = {
        "leak": 1.0,
        "day": "2026-02-28",
        "trace": str(uuid.uuid4()),
        "rack": "R01",
    }
    invalid = {"leak": 2, "day": "2026-02-29", "trace": "1-2-3-4-5", "rack": "R01\n"}
    messages_df = make_dataframe(
        spark,
        "raw_messages",
        messages("telemetry.full", valid, dict.fromkeys(valid), invalid),
    )
    violations_df = with_schema_violations(
        messages_df, {"properties": properties}
    ).selectExpr("message_id", "inline(violations)")
    assert values(violations_df, "message_id", "field_name") == [
        (3, name) for name in sorted(invalid)
    ]


def test_malformed_messages_and_files_are_reported(spark, data, output):
    # Synthetic truncated payloads for testing.
    append_input_file(
        data,
        "raw_messages",
        messages("device.compact", "21.5;sn-1;2026-03-05", "21.5;sn", '{"a;b;c'),
    )
    texts = ("[{}, 3, {}]", "[{", None)
    append_input_file(
        data,
        "landing_files",
        [{"folder": "led_spectrum", "file_text": text} for text in texts],
    )
    normalised_df = device_payload_normalise(spark, str(data), output_dir=output.folder)
    assert values(normalised_df, "sensor_hardware_id") == ["SN-1"]
    assert values(
        output.table("compact_device_messages").read(["failed"]), "payload"
    ) == ["21.5;sn", '{"a;b;c']
    assert values(
        iot_file_import(spark, str(data), output_dir=output.folder), "record_no"
    ) == [1, 3]
    assert output.latest_report("led_spectrum_import") == {
        "rows_written": 2,
        "unreadable_files": 2,
    }


def test_alert_pagination_preserves_list_positions(spark, data):
    append_input_file(
        data, "alerts", [{"alert_id": alert_id} for alert_id in range(1, 8)]
    )
    page_df = alert_worklists(spark, str(data), skip=4, limit=2).filter(
        "list_name = 'page_3'"
    )
    assert values(page_df, "list_position", "alert_id", "list_total") == [
        (5, 3, 7),
        (6, 2, 7),
    ]


def test_commands_are_stored_as_envelopes_and_forecasts_are_logged(spark, data, output):
    reading = {
        "module_id": "M",
        "zone_id": "Z3",
        "nutrient_n_total": 0,
        "ref_n_target": 1,
        "vapor_pressure_deficit": 2,
    }
    append_input_file(
        data, "telemetry", [reading | {"record_id": 5, "air_temp_internal": 9}]
    )
    vital_sign_commands(spark, str(data), output_dir=output.folder)
    envelopes = values(
        output.table("actuator_commands").read(),
        "queue_position",
        "command_id",
        "values.measured",
    )
    assert envelopes == [(1, "CMD-5-N_DEFICIENCY", 0), (2, "CMD-5-HIGH_VPD_STRESS", 2)]

    for hours in (0, 1):
        harvest_forecast_by_zone(
            spark, str(data), output_dir=output.folder, as_of=at(hours=hours)
        )
    predictions = values(
        output.table("harvest_predictions").read(), "predicted_at", "days_to_harvest"
    )
    assert predictions == [(at(), 999), (at(hours=1), 999)]

"""Tests for the command-line interface."""

import re
from datetime import date

import pytest

from leafstack.cli import build_parser, main
from leafstack.jobs import get_all_jobs
from tests.building import append_input_file, at, values


def test_every_job_is_listed_with_a_description(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(get_all_jobs())


@pytest.mark.parametrize(
    ("words", "setting", "value"),
    [
        ("recipe_optimization_cycle --ec-bounds 1 2.5", "ec_bounds", [1, 2.5]),
        (
            "yield_model_training --start-date 2026-01-31",
            "start_date",
            date(2026, 1, 31),
        ),
        ("quality_model_training --no-class-weights", "class_weights", False),
        ("external_landing_summary --sources a b", "sources", ["a", "b"]),
        (
            'alias_field_mapping --aliases {"water_ph":["acid"]}',
            "aliases",
            {"water_ph": ["acid"]},
        ),
    ],
)
def test_job_parameters_are_parsed_as_typed_options(words, setting, value):
    assert (
        getattr(
            build_parser().parse_args(["run", *words.split(), "--data-dir", "in"]),
            setting,
        )
        == value
    )


def test_table_command_exports_output_of_run_command(spark, data, output, tmp_path):
    append_input_file(
        data,
        "harvests",
        [
            {"sale_date": at(days=-days_ago).date(), "revenue_usd": days_ago}
            for days_ago in range(4)
        ],
    )
    main(
        [
            "run",
            "daily_financial_kpis",
            "--data-dir",
            str(data),
            "--output-dir",
            output.folder,
            "--days-back",
            "2",
        ]
    )
    main(
        ["table", output.folder, "daily_finances", "--save-to", str(tmp_path / "copy")]
    )
    assert values(spark.read.parquet(str(tmp_path / "copy")), "revenue_usd") == [1, 2]


def test_sql_command_can_query_jobs_and_input_tables(spark, data, capsys):
    append_input_file(
        data, "telemetry", [{"co2_level_ambient": 700}, {"co2_level_ambient": 900}]
    )
    main(
        [
            "sql",
            "--data-dir",
            str(data),
            "SELECT avg_co2 + (SELECT count(*) FROM telemetry) FROM science_lab_hourly",
        ]
    )
    assert "802.0" in capsys.readouterr().out

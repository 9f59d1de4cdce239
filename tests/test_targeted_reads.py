"""Tests that jobs which narrow their reads up front still return complete results."""

import json
import re

import pytest

from leafstack.plans.agronomy.advice import recipe_recommendations
from leafstack.plans.agronomy.recipe_store import recipe_file_upsert
from leafstack.plans.external.stations import farm_weather_blend
from leafstack.plans.reporting.alerts import Worklist, build_worklists
from leafstack.sources.tables import read_table
from tests.building import append_input_file, at, values


def test_weather_blend_uses_nearest_grid_point_with_data_for_each_hour(spark, data):
    append_input_file(
        data,
        "sensors",
        [{"sensor_id": "S", "farm_id": "F", "latitude": 0, "longitude": 0}],
    )
    observations = [
        {
            "location_id": f"G{lon}",
            "api_source": "GRID",
            "longitude": lon,
            "observed_at": at(hours=h),
            "temp_c": rank,
        }
        for rank, lon in enumerate((1, 10, 40, 180), 1)
        for h in range(rank)
    ]
    append_input_file(data, "weather_history", observations)
    actual = values(
        farm_weather_blend(spark, str(data)), "observed_at", "method", "temp_c"
    )
    assert actual == [(at(hours=hour), "GRID", hour + 1) for hour in range(4)]
    with pytest.raises(ValueError, match="positive"):
        farm_weather_blend(spark, str(data), grid_search_km=0)


def test_pagination_handles_any_offset_and_scans_only_required_days(
    spark, data, capsys, configure
):
    append_input_file(
        data,
        "alerts",
        [{"alert_id": 12 - i, "raised_at": at(days=-(i // 3))} for i in range(12)],
    )
    pages = {
        f"from_{offset}": Worklist("true", 4, offset)
        for offset in (0, 2, 3, 10, 12, 500)
    }
    alerts_df = read_table(spark, str(data), "alerts")
    expected = [
        (name, n + 1, 12 - n, 12)
        for name, page in pages.items()
        for n in range(12)[page.skip :][:4]
    ]
    assert values(
        build_worklists(alerts_df, pages),
        "list_name",
        "list_position",
        "alert_id",
        "list_total",
    ) == sorted(expected)

    configure({"spark.sql.maxMetadataStringLength": 10_000})
    build_worklists(alerts_df, {"deep": Worklist("true", 2, 6)}).explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"GreaterThanOrEqual\(raised_at,2026-03-03.*LessThan\(raised_at,2026-03-04",
        plan,
    )
    assert build_worklists(alerts_df.filter("false"), pages).count() == 0


def test_recommendations_reflect_upserted_recipe(spark, data, output):
    append_input_file(
        data, "plant_recipes", [{"target_temp_night": 18, "target_temp_day": 26}]
    )
    append_input_file(
        data,
        "telemetry",
        [
            {
                "species_variety": "Genovese",
                "growth_stage": "Semis",
                "air_temp_internal": 25,
            }
        ],
    )
    change = json.dumps({"recipe_id": "REC-1", "target_temp_day": 24})
    append_input_file(
        data,
        "landing_files",
        [{"folder": "recipes", "file_name": "cooler.json", "file_text": change}],
    )
    assert (
        recipe_recommendations(spark, str(data), store_dir=output.folder).count() == 0
    )

    recipe_file_upsert(spark, str(data), output_dir=output.folder)
    recommendations_df = recipe_recommendations(
        spark, str(data), store_dir=output.folder
    )
    assert values(recommendations_df, "action", "target_value") == [("decrease", 24)]
    assert recipe_recommendations(spark, str(data)).count() == 0

"""Test join, comparison and aggregation jobs against hand-calculated results for small inputs."""

import pytest

from tests.building import at
from tests.examples import Example, make_api_input, make_sensor_input, reports, rows

YESTERDAY = at(days=-1)
GROWING_CONDITIONS = dict.fromkeys(
    (
        "nutrient_solution_ec",
        "vapor_pressure_deficit",
        "light_intensity_ppfd",
        "air_temp_internal",
    ),
    1,
)


def make_production_series(production_type, *megawatts):
    return {
        "production_type": production_type,
        "values": [{"value": value} for value in megawatts],
    }


EXAMPLES = {
    "rack_ab_testing": Example(
        reports(
            "rack_id fresh_biomass_est event_ts",
            *[("A", grams, at()) for grams in (8, 8, 12, 12, None)],
            *[("B", 11.96, at()), ("C", 20, at()), ("C", 0, at(days=-30))],
        ),
        "rack_id sample_size ci_lower ci_upper racks_beaten beaten_by",
        [
            ("A", 4, 8.04, 11.96, 0, 1),
            ("B", 1, 11.96, 11.96, 0, 1),
            ("C", 1, 20, 20, 2, 0),
        ],
    ),
    "crop_catalog_flatten": Example(
        {
            "external_fetches": rows(
                "fetch_id subject_id body",
                (
                    1,
                    "basil",
                    '{"suitability": "high", "data": {"attributes": {"name": "Old"}}}',
                ),
                (
                    2,
                    "basil",
                    '{"data": {"attributes": {"name": "Basil", "tags_array": ["herb"]}}}',
                ),
                (3, "basil", '{"data": '),
                (
                    4,
                    "mint",
                    '{"data": {"relationships": {"companions": {"data": [{"id": "a"}, {"id": ""}, {}]}}}}',
                ),
                (5, None, "{}"),
                source_name="crop_catalog",
            )
        },
        "crop_id crop_name tags companions suitability crops_alike",
        [
            ("basil", "Basil", ["herb"], [], None, 2),
            ("mint", "Unknown", [], ["a"], None, 2),
        ],
    ),
    "energy_mix_shares": Example(
        make_api_input(
            "grid_mix",
            {
                "actual_generations_per_production_type": [
                    make_production_series("WIND", 999, 30),
                    make_production_series("WIND", 20),
                    make_production_series("NUCLEAR", 120),
                    make_production_series("GAS", -10),
                    make_production_series("COAL"),
                    make_production_series("OIL", 7, None),
                    make_production_series("wind", 40),
                ]
            },
        ),
        "total_mw renewable_pct nuclear_pct fossil_pct",
        [(200, 25, 60, -5)],
    ),
    "context_enrichment": Example(
        reports(
            "record_id sensor_hardware_id event_ts",
            *[
                (1, "SN-1", at()),
                (2, "SN-1", at(minutes=90)),
                (3, "SN-1", at(seconds=-1)),
                (4, "SN-9", at()),
            ],
            air_temp_internal=22,
        )
        | {
            "sensors": rows("sensor_id farm_id location_id", ("SN-1", "F", "WS-1")),
            "weather_history": rows(
                "observation_id observed_at temp_c",
                (1, at(), 5),
                (2, at(), 7),
                (3, at(hours=1), -999),
            ),
        },
        "record_id farm_id hour_temp_c asof_observed_at temp_delta_isolation",
        [
            (1, "F", 7, at(), 15),
            (2, "F", None, at(), 15),
            (3, "F", None, None, None),
            (4, "UNKNOWN", None, None, None),
        ],
    ),
    # The weather locations are on the equator, 11, 33, 44 and 10,000 km from the farm.
    "farm_weather_blend": Example(
        {
            "sensors": rows(
                "sensor_id farm_id latitude longitude",
                ("A", "F", None, 9),
                ("B", "F", 0, 0),
            ),
            "weather_history": rows(
                "location_id api_source longitude observed_at temp_c",
                ("near", "STATION", 0.1, at(), 60),
                ("near", "STATION", 0.1, at(hours=1), 60.5),
                ("middle", "STATION", 0.3, at(hours=1), 7),
                ("outer", "STATION", 0.4, at(hours=1), 14),
                ("far", "GRID", 90, at(hours=1), 0),
                ("far", "GRID", 90, at(hours=2), 3),
                ("farther", "GRID", 90, at(hours=2), 4),
            ),
        },
        "observed_at method sources temp_c",
        [
            (at(), "NEAREST", 1, 60),
            (at(hours=1), "BLEND", 2, 10),
            (at(hours=2), "GRID", 1, 3),
        ],
    ),
    "growth_sequence_dataset": Example(
        reports(
            "record_id fresh_biomass_est",
            *[(n, n) for n in range(1, 16)],
            (16, None),
            batch_id="B",
            **GROWING_CONDITIONS,
        )
        | {
            "harvests": rows(
                "harvested_at", (at(hours=36),), (at(days=9),), batch_id="B"
            )
        },
        "record_id feature_steps days_to_harvest",
        [(15, [[n, 1, 1, 1, 1] for n in range(1, 15)], 1.5)],
    ),
    "yield_feedback_drift": Example(
        {
            "ml_predictions": rows(
                "prediction_id batch_id prediction_value confidence",
                *[
                    (1, "B", 46, 0.75),
                    (1, "B", 46, 0.75),
                    (2, "B", 36, 0.8),
                    (3, "B", None, 1),
                    (4, "open", 9, 1),
                ],
            ),
            "harvests": rows("actual_yield_g", (30,), (50,), (None,), batch_id="B"),
        },
        "pairs confident_pairs mae bias r2 mape_pct within_15_pct drifted review",
        [(2, 1, 5, 1, 0, 12.5, 100, False, False)],
    ),
    "sustained_breach_alerts": Example(
        make_sensor_input(
            "event_ts reading_value",
            *[
                (at(minutes=-1), 2000),
                (at(), 2001),
                (at(minutes=2), None),
                (at(minutes=5), 2500),
            ],
            *[(at(minutes=6), 2100), (at(minutes=11, seconds=1), 2100)],
            sensor_type="co2",
        )
        | {"sensors": [{"sensor_id": "other"}]},
        "started_at fired_at ended_at severity readings peak_value",
        [(at(), at(minutes=5), at(minutes=6), "critical", 3, 2500)],
    ),
    "reading_validation": Example(
        make_sensor_input(
            "reading_id reading_value sensor_id farm_id received_at",
            (1, 50, "PR-1", "F", at()),
            (2, 50.1, "PR-1", "F", at()),
            (2, 50.1, "PR-1", "F", at()),
            (3, None, "pr-1", "G", at(seconds=-1)),
        )
        | {"sensors": [{"sensor_id": "PR-1", "farm_id": "F"}]},
        "reading_id violations",
        [
            (2, ["OUT_OF_RANGE"]),
            (3, ["MISSING_VALUE", "FUTURE_TIME", "UNKNOWN_SENSOR", "UNKNOWN_FARM"]),
        ],
    ),
    "hourly_grade_trend": Example(
        reports(
            "event_ts quality_grade_prediction anomaly_confidence_score",
            *[(at(), "Premium", 0.25), (at(), "premium", None)],
            *[(at(days=-7), "Rejet", None), (at(days=-7, seconds=-1), "Standard", 1)],
        ),
        "hour_start premium standard rejet anomaly_pct",
        [(at(days=-7), 0, 0, 1, None), (at(), 1, 0, 0, 25)],
    ),
    # 24 °C and 70% humidity are optimal, so the scores depend only on CO2: 1, 1, 0.8, 0.2 and 0.2.
    "daily_growth_metrics": Example(
        reports(
            "event_ts species_variety co2_level_ambient light_intensity_ppfd",
            *[
                (YESTERDAY, "Thai", 900, 100),
                (YESTERDAY, "Lemon", 1000, 300),
                (YESTERDAY, "Thai", 700, None),
            ],
            *[
                (YESTERDAY, "Lemon", None, None),
                (YESTERDAY, None, 400, None),
                (at(), "Thai", 900, 0),
            ],
            air_temp_internal=24,
            air_humidity=70,
        ),
        "metric_date avg_growth_score avg_light_ppfd p95_growth_score p05_growth_score dominant_cultivar observations",
        [(YESTERDAY.date(), 0.64, 200, 1, 0.2, "Lemon", 5)],
    ),
    "daily_financial_kpis": Example(
        {
            "harvests": rows(
                "sale_date revenue_usd cost_per_kg_usd",
                *[
                    (at().date(), 10, 2),
                    (at().date(), 10, 2),
                    (at().date(), None, 5),
                    (None, 99, 99),
                ],
            )
        },
        "sale_date revenue_usd cogs_usd cost_per_kg_usd",
        [(at().date(), 20, None, 3)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected(spark, tmp_path, side_by_side, name):
    actual, expected = side_by_side(
        lambda name: EXAMPLES[name].run(spark, name, tmp_path / name)
    )
    assert actual == expected

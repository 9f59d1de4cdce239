"""Test dashboard jobs against hand-calculated results for small inputs."""

import pytest

from tests.building import at
from tests.examples import Example, make_sensor_input, reports, rows

ALERTS = {
    "alerts": rows(
        "raised_at severity resolved module_id metadata",
        (at(), "HIGH", True, "M", {"alert_type": "LEAK", "criticality_score": 4}),
        (at(), "HIGH", False, "M", None),
        (at(hours=-168), "high", None, "", None),
        (at(hours=-168, seconds=-1), "", False, None, None),
    )
}
PREDICTIONS = {
    "ml_predictions": rows(
        "prediction_id predicted_at predicted_grade confidence features_json",
        (1, at(), "PREMIUM", 0.5, '{"temperature": 20}'),
        (1, at(), "PREMIUM", 0.5, '{"temperature": 20}'),
        (2, at(), None, None, '{"temperature": 99'),
        (3, at(hours=-24), "REJECT", 1, '{"temperature": "30", "humidity": "damp"}'),
        prediction_type="quality_grade",
    )
}
WEATHER = reports(
    "event_ts air_temp_internal ext_temp_nasa",
    *[(at(), 20, 5), (at(), 30, 0), (at(hours=-3), None, -2), (at(days=-7), 10, 10)],
)

EXAMPLES = {
    "alert_breakdown": Example(
        ALERTS,
        "facet label alert_count active_count resolved_count resolution_rate_pct",
        [
            ("module", "M", 2, 1, 1, 50),
            ("severity", "CRITICAL", 0, 0, 0, 0),
            ("severity", "HIGH", 2, 1, 1, 50),
            ("severity", "LOW", 0, 0, 0, 0),
            ("severity", "MEDIUM", 0, 0, 0, 0),
            ("severity", "high", 1, 0, 0, 0),
            ("total", "all", 4, 2, 1, 25),
            ("type", "LEAK", 1, 0, 1, 100),
        ],
    ),
    "alert_hourly_series": Example(
        ALERTS,
        "hour_start alert_count high_count avg_criticality",
        [(at(hours=-168), 1, 0, None), (at(), 2, 2, 4)],
    ),
    "quality_stats_hourly": Example(
        PREDICTIONS,
        "hour_start premium_count reject_count total_classifications premium_rate_pct avg_confidence",
        [(at(), 1, 0, 2, 50, 0.5)],
    ),
    "prediction_activity": Example(
        PREDICTIONS, "predictions avg_temperature avg_humidity", [(3, 25, None)]
    ),
    "fleet_overview_kpis": Example(
        WEATHER,
        "records first_record zones avg_temp avg_ph weather_records weather_coverage_pct",
        [(4, at(days=-7), 0, 20, None, 2, 50)],
    ),
    "minute_climate_series": Example(
        WEATHER,
        "minute_start records air_temp in_out_delta",
        [(at(days=-7), 1, 10, 0), (at(hours=-3), 1, None, None), (at(), 2, 25, 22.5)],
    ),
    "indoor_outdoor_hourly": Example(
        WEATHER,
        "hour_start day_period indoor_temp outdoor_temp temp_delta",
        [(at(hours=-3), "MORNING", None, None, None), (at(), "MIDDAY", 25, 5, 15)],
    ),
    "farm_weather_tiles": Example(
        WEATHER, "last_update indoor_temp outdoor_temp temp_delta", [(at(), 25, 5, 15)]
    ),
    "busiest_rack_table": Example(
        reports(
            "rack_id water_ph",
            ("Z", 6),
            ("Z", None),
            (None, 1),
            *((f"R{n:02}", 7) for n in range(49)),
        ),
        "list_position rack_id records avg_ph",
        [(1, "Z", 2, 6), *((n + 2, f"R{n:02}", 1, 7) for n in range(49))],
    ),
    "forecast_dashboard_kpis": Example(
        reports(
            "event_ts predicted_yield_kg_m2 quality_grade_prediction predicted_energy_need_24h",
            (at(), 3, "Premium", 10),
            (at(hours=-1), 0, "premium", 20),
            (at(hours=-2), None, None, 99),
            (at(hours=-24), 9, "Rejet", 99),
            (at(hours=-25), 99, "Rejet", 99),
        ),
        "yield_predictions predictions_today avg_yield yield_precision premium_pct reject_pct energy_need_kwh",
        [(2, 1, 4, 50, 25, 25, 15)],
    ),
    "latest_batches": Example(
        reports(
            "batch_id event_ts quality_grade_prediction",
            *[
                ("Z", at(), "Premium"),
                ("Z", at(), "Rejet"),
                ("Z", at(), None),
                (None, at(), None),
            ],
            *((f"B{n}", at(hours=-24), None) for n in range(10)),
        ),
        "list_position batch_id quality",
        [(1, "Z", "Rejet"), *((n + 2, f"B{n}", None) for n in range(9))],
    ),
    "sensor_inventory": Example(
        {
            "sensors": rows(
                "sensor_id sensor_status zone_id health_score",
                *[
                    ("A", "online", "Z1", 80),
                    ("B", "online", None, None),
                    ("C", "offline", "Z1", 10),
                ],
            )
        },
        "facet label sensor_count zones avg_health",
        [
            ("status", "offline", 1, 1, None),
            ("status", "online", 2, 1, 80),
            ("total", "all", 3, 1, 80),
            ("type", "module", 3, 1, 80),
        ],
    ),
    "column_completeness": Example(
        reports(
            "water_ph data_integrity_flag source_reliability_score",
            (0, 0, 1),
            (6, 0, 0),
            (6, 1, None),
            (None, 2, None),
        ),
        "records null_count zero_count complete_pct valid_pct avg_reliability",
        [(4, 1, 1, 75, 50, 0.5)],
        where="column_name = 'water_ph'",
    ),
    "zone_feature_windows": Example(
        make_sensor_input(
            "reading_id event_ts sensor_type reading_value",
            (1, at(), "temperature", 20),
            (1, at(), "temperature", 20),
            (2, at(minutes=30), "temperature", 24),
            (3, at(minutes=45), "light", 500),
            (4, at(minutes=90), "light", None),
        ),
        "window_start temp_mean temp_std temp_trend light_integral day_of_week",
        [(at(), 22, 2, 8, None, 4), (at(minutes=45), None, None, None, 0.015, 4)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected(spark, tmp_path, side_by_side, name):
    actual, expected = side_by_side(
        lambda name: EXAMPLES[name].run(spark, name, tmp_path / name)
    )
    assert actual == expected

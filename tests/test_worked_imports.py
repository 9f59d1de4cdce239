"""Test jobs against hand-calculated results for synthetic files, HTML pages and API responses."""

import hashlib
import hmac
import json
from datetime import date

import pytest

from tests.building import at, messages
from tests.examples import Example, make_api_input, make_file_inputs, reports, rows


def make_html_table(css_class, *table_rows):
    rendered_rows = ("".join(f"<td>{cell}</td>" for cell in row) for row in table_rows)
    return f'<table class="{css_class}">{"".join(f"<tr>{row}</tr>" for row in rendered_rows)}</table>'


def make_page_input(source, *tables):
    return {"external_fetches": [{"source_name": source, "body": "".join(tables)}]}


def make_forecast_input(*bodies):
    return {
        "external_fetches": rows(
            "fetch_id body",
            *enumerate(map(json.dumps, bodies), 1),
            subject_id="FARM-A-1",
        )
    }


def hourly(hours, **series):
    return {"hourly": {"time": [f"2026-03-05T{hour}:00" for hour in hours], **series}}


# A record signed with the publicly known test key.
DIGEST = hashlib.sha256(rb'{"lot":"r\u00e9colte/1","timestamp":"T"}').hexdigest()
SIGNATURE = hmac.new(
    b"test-key", f"v1.0:{DIGEST}:T:UNKNOWN".encode(), "sha256"
).hexdigest()
UNSIGNED_RECORD = {"timestamp": "T", "lot": "récolte/1", "blockchain_hash": DIGEST}
SIGNED_RECORD = UNSIGNED_RECORD | {"audit_trail_signature": SIGNATURE}

TRAINING_RUNS = make_file_inputs(
    model_metrics=[
        {
            "model_name": "A",
            "model_version": "1",
            "accuracy": 0.8,
            "f1": 0,
            "r2": 0.5,
            "training_samples": 10,
        },
        {
            "model_name": "A",
            "accuracy": 0.75,
            "f1": 0.5,
            "r2": "junk",
            "training_samples": "5",
        },
        {"model_name": "B", "rmse": 2},
        {"model_name": "B", "rmse": 2.1},
        '{"model_name": "C"',
    ]
)

EXAMPLES = {
    "carbon_intensity_summary": Example(
        make_api_input(
            "grid_carbon",
            {
                "zones": {
                    z: {"carbonIntensity": v}
                    for z, v in dict(B=100, A="100", C=500, D=700, E=0, F="?").items()
                }
            },
        ),
        "grid_zone band consider_storage average_intensity lowest_zone highest_zone",
        [
            ("A", "MODERATE", False, 350, "A", "D"),
            ("B", "MODERATE", False, 350, "A", "D"),
            ("C", "HIGH", False, 350, "A", "D"),
            ("D", "HIGH", True, 350, "A", "D"),
        ],
    ),
    "weather_hourly_load": Example(
        make_forecast_input(
            hourly([12, 13], temperature_2m=[1, 2]),
            hourly(
                [13, 99, 14, 14],
                temperature_2m=[None, 9, 3, 4, 5],
                relative_humidity_2m=[50],
            ),
        ),
        "observed_at fetch_id temp_c humidity_pct",
        [(at(), 1, 1, None), (at(hours=1), 2, None, 50), (at(hours=2), 2, 4, None)],
    ),
    "crop_water_need": Example(
        make_forecast_input(
            {
                "daily": {
                    "time": ["2026-03-05"] * 3,
                    "et0_fao_evapotranspiration": [1, 2, None],
                }
            }
        )
        | reports(
            "batch_id days_since_planting event_ts",
            *[
                ("A", 5, at()),
                ("B", 5, at()),
                ("B", 6, at()),
                ("C", 27, at()),
                ("D", 28, at(days=1)),
            ],
            ("E", None, at()),
        ),
        "batch_id kc water_need_mm",
        [("A", 0.35, 0.7), ("B", 0.7, 1.4), ("C", 1.05, 2.1), ("D", 0.9, None)],
    ),
    "price_smoothing_outliers": Example(
        {
            "market_prices": rows(
                "price_date price_avg_eur_kg",
                *(
                    (date(2026, 3, day), price)
                    for day, price in [(1, 99), (1, 10), (2, None), (3, 0), (4, 60)]
                ),
                price_min_eur_kg=10,
                price_max_eur_kg=30,
            )
        },
        "price smoothed_price is_outlier sources gate_alert",
        [(10, 10, False, 1, True), (20, 15, False, 1, True), (60, 40, False, 1, True)],
    ),
    "price_page_extract": Example(
        make_page_input(
            "price_page",
            make_html_table("menu", ["min"], [1, 2, 3]),
            make_html_table(
                "cotation",
                ["Variete", "Prix MIN", "Prix max", "Moyenne"],
                ["<b>Thym</b> &amp; sauge", "1,50 €", "2,50"],
                ["Aneth", "-", "-"],
                ["Menthe", 3, 5, "-"],
            ),
        ),
        "entry_no variety price_min price_max price_avg",
        [(1, "Thym & sauge", 1.5, 2.5, 2), (2, "Menthe", 3, 5, None)],
    ),
    "tariff_page_extract": Example(
        make_page_input(
            "tariff_page",
            make_html_table(
                "",
                ["Tarif"],
                ["Agricole", "DOMESTIQUE ou industriel", "0,00", "1,50 DH", "2.5"],
            ),
            make_html_table("", ["Résidentiel", "12", "2.0"]),
        ),
        "row_no category price_dh_kwh price_eur_kwh",
        [(2, "Industriel", 1.5, 0.138), (3, "Non specifie", 2, 0.184)],
    ),
    "weather_source_quality": Example(
        {
            "weather_history": rows(
                "location_id observed_at ingested_at temp_c",
                ("A", at(), at(), 99),
                ("A", at(), at(), 10),
                ("A", at(hours=1), at(hours=2), 60),
                ("A", at(hours=3), at(hours=5), None),
                ("B", at(), at(), 20),
            )
        },
        "location_id completeness validity consistency timeliness gaps quality_score band",
        [
            ("A", 0.75, 2 / 3, 1, 2 / 3, 1, 19 / 24, "ACCEPTABLE"),
            ("B", 0.25, 1, 1, 1, 0, 0.775, "ACCEPTABLE"),
        ],
    ),
    "audit_verify_records": Example(
        {
            "raw_messages": messages(
                "audit.sealed",
                SIGNED_RECORD,
                SIGNED_RECORD | {"lot": "2"},
                UNSIGNED_RECORD,
                "{",
                None,
            )
        },
        "message_id hash_ok signature_ok tampered",
        [(1, True, True, False), (2, False, True, True), (3, True, False, True)],
    ),
    "crop_threshold_seed": Example(
        make_file_inputs(
            crop_config=[
                {"crop": "basil", "optimal_ranges": {"old": {"min": 1, "max": 2}}},
                {
                    "crop": "basil",
                    "optimal_ranges": {
                        "heat": {"min": 10, "max": "20"},
                        "open": {"min": 1},
                    },
                    "nutrition": {"young": {"n": 100, "k": "?", "ec_target": 2}},
                },
            ]
        ),
        "kind stage parameter target_ppm optimal_min optimal_max warning_min critical_max",
        [
            ("NUTRIENT", "young", "N", 100, 80, 120, None, None),
            ("RANGE", "all", "heat", None, 10, 20, 9, 24),
        ],
    ),
    "sensory_panel_import": Example(
        make_file_inputs(
            sensory=[
                "Sample_Name,Leaf_Thickness,Mint_Aroma,Clove_Aroma,Anise_Aroma,Lemon_Aroma\r\n"
                '"A, fresh",50,20,x,20,50\r\n\r\nB,,,,,'
            ]
        ),
        "line_no sample_name aroma_compounds_ratio essential_oil_yield health_score flavor_profile",
        [
            (1, "A, fresh", 0.3, 0.4, 0.5, "Lemon, Mint, Anise"),
            (2, "B", None, None, None, "Mint, Clove, Anise"),
        ],
    ),
    "lab_measurement_import": Example(
        make_file_inputs(
            leaf_traits=["sample,amass,rmass,area,leafn,leafc\nS,0.5,x,25,,10"],
            gas_dark=["sample,gsw,E_apparent\nS,0,"],
            gas_light=["sample,gsw,E_apparent,ETR\nS,,2,7"],
        ),
        "file_id measure measure_value",
        [
            (1, "chlorophyll_index_spad", 12),
            (1, "fresh_biomass_est", 500),
            (1, "leaf_area_index_lai", 2.5),
            (2, "stomatal_conductance", 0),
            (3, "net_photosynthesis", 7),
            (3, "transpiration", 2),
        ],
    ),
    "trial_summary_seed": Example(
        make_file_inputs(
            trial_plants=[
                "container,crop,date,plant,harvest_fresh_mass_g,harvest_dry_mass_g\n"
                "C,basil,2026-03-02,1,10,x\nC,basil,2026-02-30,1,20,\n,basil,,,,3"
            ],
            trial_meta=[
                "container,bay,res_design\nC,7,\nC,8,deep",
                "container,bay,res_design\nC,9,flat",
            ],
        ),
        "container crop_cycle_days plant_count fresh_weight_g dry_weight_g experiment_date bay res_design",
        [
            (None, 0, 0, None, 3, None, None, None),
            ("C", 2, 1, 15, None, date(2026, 3, 2), "7", None),
        ],
    ),
    "telemetry_csv_import": Example(
        make_file_inputs(
            telemetry_csv=[
                '2026-03-05T13:00:00.9+01:00," A,B ",nan,1.5,x,Z1,R1,2.9\n\nyesterday'
            ]
        ),
        "line_no event_ts farm_id greenhouse_id latitude longitude level_index ext_temp_nasa",
        [
            (1, at(), "A,B", "UNKNOWN", 1.5, 0, 2, 0),
            (2, None, "UNKNOWN", "UNKNOWN", 0, 0, 0, 0),
        ],
    ),
    "climate_archive_prepare": Example(
        make_file_inputs(
            climate_archive=[
                "date,time,container,bay,placement,rep,crop,temp_c,relative_humidity_%,dewpoint\n"
                "20260305,13:00:00,C,107,mid,1,sweet BASIL,20,100,9\n20260230,13:00:00,C,,Top,1,,50,60,9"
            ]
        ),
        "line_no event_ts rack_id module_id species_variety level_index air_temp_internal vapor_pressure_deficit",
        [
            (1, at(hours=1), "R07", "BAY-107-MID", "Sweet basil", 2, 20, 0),
            (2, at(), None, None, None, 1, None, None),
        ],
    ),
    "model_performance_summary": Example(
        TRAINING_RUNS,
        "model_name current_version current_accuracy current_r2 current_rmse total_samples_trained",
        [("A", "1", 0.75, 0.5, None, 15), ("B", None, None, None, 2.1, 0)],
    ),
    "model_metric_drift": Example(
        TRAINING_RUNS,
        "model_name metric drift drifted accuracy_dropped retrain",
        [
            ("A", "accuracy", 0.0625, True, False, True),
            ("A", "f1", None, False, False, True),
            ("B", "rmse", 0.05, False, False, False),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected(spark, tmp_path, side_by_side, name):
    actual, expected = side_by_side(
        lambda name: EXAMPLES[name].run(spark, name, tmp_path / name)
    )
    assert actual == expected

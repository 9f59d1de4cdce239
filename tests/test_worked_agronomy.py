"""Test growth, recipe and resource jobs against hand-calculated results for small inputs."""

from datetime import date
from math import exp, log

import pytest

from tests.building import at
from tests.examples import Example, reports, rows

EXAMPLES = {
    "growth_rates": Example(
        reports(
            "event_ts fresh_biomass_est leaf_area_index_lai",
            (at(days=-2), 10, 1),
            (at(), 50, 1),
            (at(), 20, 2),
            (at(hours=-1), 99, 1),
            (at(days=1), 20, 0),
            (at(days=2), 40, None),
            (at(days=3), 0, 1),
            batch_id="B",
        ),
        "report_date biomass_g gain_g rgr nar",
        [
            (date(2026, 3, 3), 10, None, None, None),
            (date(2026, 3, 5), 20, 10, log(2) / 2, 2.5),
            (date(2026, 3, 6), 20, 0, 0, 0),
            (date(2026, 3, 7), 40, 20, log(2), None),
        ],
    ),
    "stage_plan_deviation": Example(
        reports(
            "days_since_planting air_temp_internal nutrient_solution_ec",
            *[
                (3, 25, 0.5),
                (0, 26, None),
                (4, 23, 1),
                (30, None, 0),
                (31, 20, 1),
                (None, 20, 1),
            ],
            batch_id="B",
        ),
        "plan_stage records temp_deviation ec_deviation",
        [
            ("EMERGENCE", 1, 0, 0.2),
            ("GERMINATION", 2, 1.5, 0.5),
            ("HARVEST_HOLD", 1, None, 0),
            ("UNPLANNED", 2, None, None),
        ],
    ),
    "canopy_and_root_indicators": Example(
        {"plant_recipes": [{"target_ec": 1}]}
        | reports(
            "growth_stage days_since_planting fresh_biomass_est vapor_pressure_deficit nutrient_solution_ec water_ph",
            ("Semis", 14, 10, 1, 2, 6.5),
            (None, 15, 100, None, 2, None),
            ("Bouton", 15, 100, 5, 1.8, 4),
            species_variety="Genovese",
            water_temp=25,
            water_recycled_rate=50,
        ),
        "leaf_area_index root_shoot_ratio oil_g microbes_per_ml",
        [
            (2.6, 0.6, 0.1635, 1_500_000),
            (3.8, None, None, None),
            (4.2, 0.42, 2.25, 750_000),
        ],
    ),
    "plant_physiology_indicators": Example(
        reports(
            "air_temp_internal air_humidity light_intensity_ppfd co2_level_ambient growth_stage ref_n_target",
            (25, 100, 4000, 400, "Semis", 100),
            (0, 0, 0, 200, None, 0),
            fresh_biomass_est=10,
            nutrient_n_total=300,
        ),
        "vpd_kpa photosynthesis transpiration conductance dry_biomass_g chlorophyll",
        [(0, 8000, 0, 0.27, 1, 36), (0.6108, 0, 0, None, 1.5, 35)],
    ),
    "risk_and_cost_indicators": Example(
        reports(
            "air_humidity light_intensity_ppfd ref_ca_target leaf_area_index_lai health_score energy_price_kwh "
            "days_since_planting air_temp_internal",
            (80, 600, 100, 2, 0.5, 0.5, 0, 20),
            (81, 601, 0, 0, 1, None, 30, 10),
            nutrient_ca_calcium=50,
            energy_footprint_hourly=1,
            water_recycled_rate=50,
            fresh_biomass_est=10,
            nutrient_solution_ec=1.8,
            ref_sum_thermal_target=500,
            thermal_sum_accumulated=400,
        ),
        "tip_burn pest_risk daily_cost yield_kg_m2 days_to_target",
        [(0.4, 0.4, None, 6 * (1 - exp(-1)), None), (0.48, 0.5, 13.151, 0, 10)],
    ),
    "current_recipe_catalog": Example(
        {
            "plant_recipes": rows(
                "recipe_id recipe_version is_active recipe_type target_temp_day optimization_score",
                ("A", 2, 1, "initial", 99, 1),
                ("A", 2, 1, "optimal", 20, 0.5),
                ("A", 1, 1, "initial", 10, 1),
                ("B", 1, 1, None, 24, None),
                ("C", 1, 1, "optimal", 30, 1),
                ("C", 2, 0, "optimal", 30, 1),
            )
        },
        "recipe_id label stage_avg_temp type_recipes type_avg_score",
        [("A", "Genovese (optimal)", 22, 1, 0.5), ("B", None, 22, 1, None)],
    ),
    "farm_recipe_efficiency": Example(
        {
            "sensors": [{"sensor_id": "SN-1", "farm_id": "F", "cultivar": "Genovese"}],
            "plant_recipes": rows(
                "recipe_row_id is_active growth_stage target_temp_day",
                *[(1, 1, "Semis", 10), (2, 0, "Semis", 20), (3, 1, "Bouton", 0)],
            ),
            **reports(
                "growth_stage air_temp_internal",
                *[
                    ("Semis", 20),
                    ("Semis", 30),
                    ("Semis", None),
                    ("Bouton", 5),
                    ("Récolte", 5),
                ],
            ),
        },
        "farm_id recipe_row_id records avg_temp efficiency",
        [("F", 2, 3, 25, 1.25), ("F", 3, 1, 5, None)],
    ),
    "zone_nutrient_light_profile": Example(
        reports(
            "zone_id nutrient_n_total nutrient_p_phosphorus nutrient_k_potassium",
            *[
                ("Z1", 10, 10, 10),
                ("Z1", 30, 5, 0),
                ("Z1", None, 1, 1),
                (None, 1, 0, None),
            ],
        ),
        "zone_id samples n_p_ratio n_k_ratio",
        [(None, 1, None, None), ("Z1", 3, 3.5, 1)],
    ),
    "variety_correlations": Example(
        reports(
            "species_variety event_ts light_dli_accumulated fresh_biomass_est",
            *[
                ("A", at(), 1, 3),
                ("A", at(), 2, 2),
                ("A", at(), 3, None),
                ("A", at(days=-30), 9, 9),
            ],
            *[
                ("B", at(), 1, 2),
                ("B", at(), 2, 1),
                ("B", at(), 3, 4),
                ("B", at(), 4, 3),
            ],
            *((None, at(), 1, mass) for mass in range(100)),
        ),
        "species_variety r_light_growth sample_size significant conclusion",
        [
            (None, None, 100, True, "NO_LINK"),
            ("A", -1, 3, False, "STRONG_LINK"),
            ("B", 0.6, 4, False, "MODERATE_LINK"),
        ],
    ),
    "climate_seasonal_decomposition": Example(
        reports(
            "event_ts air_temp_internal",
            *[
                (at(), 9),
                (at(minutes=59), 11),
                (at(hours=1), None),
                (at(hours=12), 20),
                (at(hours=24), 40),
            ],
        ),
        "observed trend seasonal residual",
        [(10, 10, 5, -5), (20, 15, 5, 0), (40, 30, 5, 5)],
    ),
    "peak_load_shaving": Example(
        reports(
            "event_ts energy_footprint_hourly",
            *[
                (at(), 5),
                (at(), 5),
                (at(hours=1), 1),
                (at(hours=2), 1),
                (at(hours=3), None),
            ],
            *[(at(hours=24), 3), (at(hours=25), 1)],
        ),
        "hour_start limit_kwh excess_kwh off_peak_saving_dh",
        [(at(), 6, 4, 1.5)],
    ),
    "zone_resource_allocation": Example(
        reports(
            "zone_id module_id event_ts",
            *[
                ("Z1", "M1", at()),
                ("Z1", "M1", at()),
                ("Z1", None, at()),
                ("Z3", "M5", at(hours=-24)),
            ],
            *(("Z2", module, at()) for module in ("M2", "M3", "M4")),
        ),
        "zone_id need planned reallocated",
        [("Z1", 1, 500, 250), ("Z2", 3, 300, 750), ("Z3", 0, 200, 0)],
        where="resource = 'water_liters'",
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected(spark, tmp_path, side_by_side, name):
    actual, expected = side_by_side(
        lambda name: EXAMPLES[name].run(spark, name, tmp_path / name)
    )
    assert actual == expected

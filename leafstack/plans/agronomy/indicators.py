"""Row-level indicators derived from telemetry reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, try_divide

from leafstack.functions import agronomy
from leafstack.functions.basics import clamp_min, alias_columns
from leafstack.jobs import job
from leafstack.operators.joins import lookup_join
from leafstack.plans.agronomy.recipes import CROP_KEY_COLUMNS, recipe_in_force
from leafstack.sources.tables import read_table

# Daily cost in euros: 24 hours of energy, non-recycled water, and supplies per gram of biomass.
_DAILY_COST_SQL = """
    24 * energy_footprint_hourly * energy_price_kwh
    + 0.002 * (1 - water_recycled_rate / 100)
    + 0.115 * fresh_biomass_est"""
# Approaches 6 kg/m^2 with age, for a healthy crop at a nutrient conductivity of 1.8 mS/cm.
_FINAL_YIELD_SQL = "6 * (1 - exp(days_since_planting / -30)) * health_score * nutrient_solution_ec / 1.8"


def physiology(telemetry_df: DataFrame) -> DataFrame:
    """Estimate plant physiology indicators from each report's conditions."""
    temperature = col("air_temp_internal")
    humidity = col("air_humidity")
    ppfd, co2, stage, vpd = map(
        col, ("light_intensity_ppfd", "co2_level_ambient", "growth_stage", "vpd_kpa")
    )
    indicator_cols = alias_columns(
        photosynthesis=agronomy.photosynthesis(ppfd, co2, temperature),
        transpiration=agronomy.transpiration(vpd, ppfd),
        conductance=agronomy.stomatal_conductance(vpd, ppfd, co2),
        dry_biomass_g=agronomy.dry_biomass(col("fresh_biomass_est"), stage),
        chlorophyll=agronomy.chlorophyll(
            col("nutrient_n_total"), col("ref_n_target"), stage
        ),
    )
    with_vpd_df = telemetry_df.withColumn(
        "vpd_kpa", agronomy.vapour_pressure_deficit(temperature, humidity)
    )
    return with_vpd_df.select("record_id", "vpd_kpa", *indicator_cols)


def risks_and_costs(telemetry_df: DataFrame) -> DataFrame:
    """Estimate crop risks, daily cost, final yield and days to the degree-day target for each report."""
    humidity = col("air_humidity")
    remaining_gdd = expr("ref_sum_thermal_target - thermal_sum_accumulated")
    indicator_cols = alias_columns(
        tip_burn=agronomy.tip_burn_risk(
            col("nutrient_ca_calcium"),
            col("ref_ca_target"),
            humidity,
            col("light_intensity_ppfd"),
        ),
        pest_risk=agronomy.pest_risk(
            humidity, col("leaf_area_index_lai"), col("health_score")
        ),
        daily_cost=_DAILY_COST_SQL,
        yield_kg_m2=_FINAL_YIELD_SQL,
        days_to_target=clamp_min(
            try_divide(remaining_gdd, agronomy.degree_days(col("air_temp_internal"))),
            0.0,
        ),
    )
    return telemetry_df.select("record_id", *indicator_cols)


def canopy_and_roots(telemetry_df: DataFrame, recipes_df: DataFrame) -> DataFrame:
    """Estimate canopy, root, essential oil and microbial indicators per report. Target EC defaults to 1.8 mS/cm."""
    biomass, stage, vpd = map(
        col, ("fresh_biomass_est", "growth_stage", "vapor_pressure_deficit")
    )
    indicator_cols = alias_columns(
        leaf_area_index=agronomy.leaf_area_index(
            biomass, col("days_since_planting"), stage
        ),
        root_shoot_ratio=agronomy.root_shoot_ratio(vpd, stage),
        oil_g=agronomy.essential_oil(
            biomass, vpd, col("nutrient_solution_ec"), expr("coalesce(target_ec, 1.8)")
        ),
        microbes_per_ml=agronomy.microbial_density(
            *map(col, ("water_temp", "water_ph", "water_recycled_rate"))
        ),
    )
    targets_df = recipe_in_force(recipes_df).select(*CROP_KEY_COLUMNS, "target_ec")
    return lookup_join(telemetry_df, targets_df, CROP_KEY_COLUMNS).select(
        "record_id", *indicator_cols
    )


@job
def canopy_and_root_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate leaf area, root-to-shoot ratio, essential oil and nutrient solution microbial density per report."""
    return canopy_and_roots(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "plant_recipes"),
    )


@job
def plant_physiology_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate photosynthesis, transpiration, stomatal conductance, dry biomass and chlorophyll per report."""
    return physiology(read_table(spark, data_dir, "telemetry"))


@job
def risk_and_cost_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tip-burn and pest risk, daily cost, final yield and days to the degree-day target per report."""
    return risks_and_costs(read_table(spark, data_dir, "telemetry"))

"""Historical reporting views over the fact table, and a job that refreshes them atomically.

Every view accepts extra aggregate columns through ``more``. The daily and monthly views take totals as input:
:func:`compute_report_totals` for a single view, or :func:`compute_daily_totals` to share one fact table scan.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trunc

from leafstack.functions.aggregates import correlation, last_non_null_aggs, mean_aggs
from leafstack.functions.basics import snap_to_zero, alias_columns, time_id_sort_key
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise
from leafstack.operators.totals import Totals, mean_of
from leafstack.session import run_concurrently
from leafstack.sinks.output import Output
from leafstack.sources.tables import read_table, create_literal_df

# Scientific views need clean measurements. Finance also includes mildly suspect reports, as they still incur costs.
VALID_FILTER = "data_integrity_flag = 0"
BILLABLE_FILTER = "data_integrity_flag IN (0, 1)"

_LAYER_NAME = "reporting_layer"

_DAY_KEYS = ("farm_id", "parcel_id", "zone_id", "rack_id", "data_integrity_flag")
_DAY_TOTALS = Totals(
    summed=(
        "energy_cost",
        "operational_cost_total",
        "labor_cost_pro_rata",
        "carbon_credit_value",
        "biomass_accumulation_daily",
        "fresh_biomass_est",
        "system_reboot_count",
    ),
    averaged=(
        "daily_rent_cost",
        "market_price_kg",
        "lease_profitability_index",
        "master_compliance_index",
        "is_compliant_lease",
        "water_recycled_rate",
        "renewable_energy_pct",
        "nutrient_n_total",
        "nutrient_p_phosphorus",
        "nutrient_k_potassium",
        "ref_n_target",
        "ref_p_target",
        "ref_k_target",
        "root_shoot_ratio",
        "water_ph",
    ),
)
_CYCLE_TOTALS = Totals(
    summed=("light_dli_accumulated", "energy_footprint_hourly"),
    averaged=("fresh_biomass_est", "health_score", "essential_oil_yield"),
)


def _truncate_to_hour() -> Column:
    return expr("date_trunc('hour', event_ts) AS hour_start")


def _day() -> Column:
    return expr("to_date(event_ts) AS report_date")


def _truncate_to_month(name: str) -> Column:
    return trunc("report_date", "month").alias(name)


def _compute_billable_energy_cost(telemetry: DataFrame) -> DataFrame:
    return telemetry.filter(BILLABLE_FILTER).withColumn(
        "energy_cost", expr("energy_footprint_hourly * energy_price_kwh")
    )


def compute_report_totals(telemetry: DataFrame) -> DataFrame:
    """Project billable reports to the columns of :func:`compute_daily_totals` without aggregating."""
    return _compute_billable_energy_cost(telemetry).select(
        _day(), *_DAY_KEYS, *_DAY_TOTALS.of_report(), "lease_index_value"
    )


def compute_daily_totals(telemetry: DataFrame) -> DataFrame:
    """Pre-aggregate billable reports by day, location and integrity flag for the daily and monthly views."""
    min_aggs = alias_columns(lease_index_value="min(lease_index_value)")
    return (
        _compute_billable_energy_cost(telemetry)
        .groupBy(_day(), *_DAY_KEYS)
        .agg(*_DAY_TOTALS.of_group(), *min_aggs)
    )


def science_lab(telemetry: DataFrame, *more: Column) -> DataFrame:
    """Aggregate light, climate, growth and the light-assimilation correlation by hour, rack and light recipe."""
    return (
        telemetry.filter(VALID_FILTER)
        .groupBy(_truncate_to_hour(), "farm_id", "rack_id", "spectral_recipe_id")
        .agg(
            *mean_aggs(
                avg_dli="light_dli_accumulated",
                avg_vpd="vapor_pressure_deficit",
                avg_co2="co2_level_ambient",
                biomass_est_g="fresh_biomass_est",
                rgr="relative_growth_rate",
                chlorophyll_index="chlorophyll_index_spad",
            ),
            *alias_columns(
                efficiency_correlation=correlation(
                    "light_intensity_ppfd", "net_assimilation_rate"
                ),
                health_score_avg="avg(health_score)",
                max_stress_risk="max(tip_burn_risk)",
            ),
            *more,
        )
        .withColumns(
            {
                name: snap_to_zero(col(name))
                for name in ("rgr", "efficiency_correlation")
            }
        )
    )


def executive_finance(totals: DataFrame, *more: Column) -> DataFrame:
    """Aggregate costs, potential revenue from daily growth, and sustainability metrics by day and parcel."""
    production_kg = "sum(biomass_accumulation_daily) / 1000"
    aggs = alias_columns(
        total_energy_cost_eur="sum(energy_cost)",
        daily_lease_cost_eur=mean_of("daily_rent_cost"),
        total_opex_eur="sum(operational_cost_total)",
        market_price_avg=mean_of("market_price_kg"),
        production_kg_daily=production_kg,
        potential_revenue_eur=f"{production_kg} * {mean_of('market_price_kg')}",
        profitability_index=mean_of("lease_profitability_index"),
        compliance_score_pct=mean_of("master_compliance_index"),
        carbon_credits_eur="sum(carbon_credit_value)",
        water_efficiency_pct=mean_of("water_recycled_rate"),
    )
    return totals.groupBy("report_date", "farm_id", "parcel_id").agg(*aggs, *more)


def crop_cycles(telemetry: DataFrame, *more: Column) -> DataFrame:
    """Summarise growth, light, energy and predicted grade per batch; ``more`` aggregates the per-grade totals.

    A string aggregation buffer forces Spark to sort its entire input. To avoid this, reports are first
    hash-aggregated by grade, and the latest grade is selected from that much smaller result.
    """
    batch_keys = ("species_variety", "spectral_recipe_id", "batch_id")
    min_max_aggs = alias_columns(
        earliest="min(event_ts)",
        latest="max(event_ts)",
        last_report=F.max(time_id_sort_key("event_ts", "record_id")),
        heaviest="max(fresh_biomass_est)",
    )
    by_grade = telemetry.filter(VALID_FILTER).groupBy(
        *batch_keys, "quality_grade_prediction"
    )
    duration = "datediff(max(latest), min(earliest))"
    aggs = alias_columns(
        cycle_start="min(earliest)",
        last_update="max(latest)",
        cycle_duration_days=duration,
        final_biomass_g="max(heaviest)",
        daily_growth_rate_g=f"try_divide({mean_of('fresh_biomass_est')}, {duration})",
        avg_health_score=mean_of("health_score"),
        total_light_integral_mol="sum(light_dli_accumulated)",
        total_energy_kwh="sum(energy_footprint_hourly)",
        energy_efficiency_g_per_kwh="try_divide(max(heaviest), sum(energy_footprint_hourly))",
        avg_oil_yield_pct=mean_of("essential_oil_yield"),
    )
    grade_aggs = last_non_null_aggs(
        "last_report", predicted_final_grade="quality_grade_prediction"
    )
    return (
        by_grade.agg(*_CYCLE_TOTALS.of_group(), *min_max_aggs)
        .groupBy(*batch_keys)
        .agg(*aggs, *grade_aggs, *more)
    )


def energy_by_level(telemetry: DataFrame, *more: Column) -> DataFrame:
    """Compare energy use with biomass by hour and rack level; upper levels run warmer and cost more to cool."""
    aggs = alias_columns(
        energy_consumed_kwh="sum(energy_footprint_hourly)",
        avg_biomass_g="avg(fresh_biomass_est)",
        avg_temp="avg(air_temp_internal)",
        hvac_effort_pct="avg(hvac_load_pct)",
        kwh_per_gram_biomass="try_divide(sum(energy_footprint_hourly), avg(fresh_biomass_est))",
    )
    return (
        telemetry.filter(VALID_FILTER)
        .groupBy(_truncate_to_hour(), "rack_id", "level_index")
        .agg(*aggs, *more)
    )


def disease_risk(telemetry: DataFrame, *more: Column) -> DataFrame:
    """Aggregate disease risk factors and classify health status by hour, rack and variety."""
    avg_health = "round(avg(health_score), 9)"
    aggs = alias_columns(
        avg_vpd="avg(vapor_pressure_deficit)",
        wetness_duration_min="avg(leaf_wetness_duration)",
        ai_health_score="avg(health_score)",
        stress_pigment_level="max(anthocyanin_index)",
        high_risk_alerts_count="count_if(risk_pest_outbreak > 0.7)",
        health_status=f"""
            CASE WHEN {avg_health} >= 0.8 THEN 'HEALTHY'
                 WHEN {avg_health} >= 0.6 THEN 'WARNING'
                 WHEN {avg_health} < 0.6 THEN 'CRITICAL'
            END""",
    )
    return (
        telemetry.filter(VALID_FILTER)
        .groupBy(_truncate_to_hour(), "rack_id", "species_variety")
        .agg(*aggs, *more)
    )


def nutrient_balance(totals: DataFrame, *more: Column) -> DataFrame:
    """Compare nitrogen, phosphorus and potassium levels with their targets by day and rack."""
    n_actual = mean_of("nutrient_n_total")
    n_target = mean_of("ref_n_target")
    aggs = alias_columns(
        n_actual_ppm=n_actual,
        n_target_ppm=n_target,
        n_deviation=snap_to_zero(expr(f"{n_actual} - {n_target}")),
        p_actual_ppm=mean_of("nutrient_p_phosphorus"),
        p_target_ppm=mean_of("ref_p_target"),
        k_actual_ppm=mean_of("nutrient_k_potassium"),
        k_target_ppm=mean_of("ref_k_target"),
        root_health_indicator=mean_of("root_shoot_ratio"),
        avg_ph=mean_of("water_ph"),
    )
    return (
        totals.filter(VALID_FILTER).groupBy("report_date", "rack_id").agg(*aggs, *more)
    )


def labor_efficiency(totals: DataFrame, *more: Column) -> DataFrame:
    """Compute labour cost per kilogram and reboot count (a proxy for interventions) by month and zone name."""
    aggs = alias_columns(
        total_labor_cost_eur="sum(labor_cost_pro_rata)",
        total_production_g="sum(fresh_biomass_est)",
        labor_cost_per_kg="try_divide(sum(labor_cost_pro_rata), sum(fresh_biomass_est) / 1000)",
        intervention_count_est="sum(system_reboot_count)",
    )
    return (
        totals.filter(VALID_FILTER)
        .groupBy(_truncate_to_month("report_month"), "zone_id")
        .agg(*aggs, *more)
    )


def compliance_audit(totals: DataFrame, *more: Column) -> DataFrame:
    """Aggregate lease and environmental compliance metrics by month and parcel."""
    aggs = alias_columns(
        lease_compliance_rate_pct=f"100 * {mean_of('is_compliant_lease')}",
        lease_index_applied="min(lease_index_value)",
        total_carbon_credits="sum(carbon_credit_value)",
        avg_water_recycling_pct=mean_of("water_recycled_rate"),
        avg_green_energy_usage=mean_of("renewable_energy_pct"),
        global_compliance_score=mean_of("master_compliance_index"),
    )
    return (
        totals.filter(VALID_FILTER)
        .groupBy(_truncate_to_month("audit_month"), "parcel_id")
        .agg(*aggs, *more)
    )


VIEWS: dict[str, Callable[..., DataFrame]] = {
    "science_lab_hourly": science_lab,
    "executive_finance_daily": executive_finance,
    "crop_cycle_analysis": crop_cycles,
    "vertical_energy_efficiency": energy_by_level,
    "disease_early_warning": disease_risk,
    "nutrient_balance_daily": nutrient_balance,
    "labor_efficiency_monthly": labor_efficiency,
    "compliance_audit_monthly": compliance_audit,
}
_VIEWS_FROM_TOTALS = (
    executive_finance,
    nutrient_balance,
    labor_efficiency,
    compliance_audit,
)


@job
def science_lab_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly light, climate and growth metrics per rack and light recipe, for agronomists."""
    return science_lab(read_table(spark, data_dir, "telemetry"))


@job
def executive_finance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily costs, potential revenue and sustainability metrics per parcel."""
    return executive_finance(
        compute_report_totals(read_table(spark, data_dir, "telemetry"))
    )


@job
def crop_cycle_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report growth, resource use and predicted grade per batch."""
    return crop_cycles(read_table(spark, data_dir, "telemetry"))


@job
def vertical_energy_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly energy use per gram of biomass for each rack level."""
    return energy_by_level(read_table(spark, data_dir, "telemetry"))


@job
def disease_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly disease risk and plant health per rack and variety."""
    return disease_risk(read_table(spark, data_dir, "telemetry"))


@job
def nutrient_balance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily actual and target nutrient levels per rack."""
    return nutrient_balance(
        compute_report_totals(read_table(spark, data_dir, "telemetry"))
    )


@job
def labor_efficiency_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly labour cost per kilogram by zone."""
    return labor_efficiency(
        compute_report_totals(read_table(spark, data_dir, "telemetry"))
    )


@job
def compliance_audit_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly lease and environmental compliance per parcel, for landlords and auditors."""
    return compliance_audit(
        compute_report_totals(read_table(spark, data_dir, "telemetry"))
    )


def _write_view(
    view: Callable[..., DataFrame], source: DataFrame, path: str
) -> tuple[int, int]:
    """Write a view and return its output row count and source report count, both observed during the write."""
    observation = Observation()
    view_df = view(source, F.sum("reports").alias("_reports"))
    observed_df = view_df.observe(
        observation,
        *alias_columns(rows="count(*)", reports="coalesce(sum(_reports), 0)"),
    )
    observed_df.drop("_reports").write.parquet(path)
    return observation.get["rows"], observation.get["reports"]


def refresh_views(telemetry: DataFrame, output: Output) -> DataFrame:
    """Write each view to its own subdirectory in a new version of ``reporting_layer``, then commit that version."""
    totals = materialise(compute_daily_totals(telemetry))
    reports = telemetry.withColumn("reports", lit(1))
    with output.table(_LAYER_NAME).replacement_folder() as version_dir:
        writes = [
            partial(
                _write_view,
                view,
                totals if view in _VIEWS_FROM_TOTALS else reports,
                f"{version_dir}/{name}",
            )
            for name, view in VIEWS.items()
        ]
        summary = [
            (name, *counts)
            for name, counts in zip(
                VIEWS, run_concurrently(output.spark, writes), strict=True
            )
        ]
    return create_literal_df(
        output.spark,
        summary,
        "view_name string, rows_written bigint, source_rows bigint",
    )


@job
def reporting_layer_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all historical views from one snapshot of the fact table and publish them atomically.

    Source files are listed once, so every view reads the same rows. On failure, the previous views remain current.
    """
    return refresh_views(
        read_table(spark, data_dir, "telemetry"), Output(spark, output_dir)
    )


def read_view(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a view from the last successful refresh of the reporting layer."""
    current_dirs = Output(spark, output_dir).table(_LAYER_NAME).folders()
    if not current_dirs:
        raise FileNotFoundError(
            f"The reporting layer in {output_dir} has never been refreshed."
        )
    return spark.read.parquet(f"{current_dirs[0]}/{name}")

"""Daily batch growth metrics, growth consistency checks and harvest forecasts."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    lag,
    least,
    lit,
    to_date,
    try_divide,
)

from leafstack.functions import agronomy
from leafstack.functions.basics import (
    clamp_min,
    date_after_days,
    days_between,
    snap_to_zero,
    first_match,
    alias_columns,
    translate,
    fill_null_or_zero,
)
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise
from leafstack.operators.picking import resolve_as_of, get_last_per_key, filter_lookback
from leafstack.operators.scans import RunningAggregates, last_non_null
from leafstack.operators.series import Series
from leafstack.sinks.output import Output
from leafstack.sources.tables import read_table
from leafstack.vocabulary import GROWTH_STAGES, LOGICAL_ZONES


class PlanStage(NamedTuple):
    """A stage of the growing plan: an inclusive range of days since planting, and its set points."""

    first_day: int
    last_day: int
    temperature: float
    conductivity: float


GROWING_PLAN = {
    "GERMINATION": PlanStage(0, 3, 24.0, 0.0),
    "EMERGENCE": PlanStage(4, 7, 23.0, 0.8),
    "VEGETATIVE_EARLY": PlanStage(8, 14, 24.0, 1.4),
    "VEGETATIVE_RAPID": PlanStage(15, 24, 25.0, 2.2),
    "PRE_HARVEST_FINISHING": PlanStage(25, 28, 22.0, 1.8),
    "HARVEST_HOLD": PlanStage(29, 30, 18.0, 0.0),
}

HEAT_MODEL_VERSION = "degree-days-1"
# Accumulated growing degree days (GDD) at which each growth stage ends.
_STAGE_END_DEGREE_DAYS = {
    "SEEDLING": 150.0,
    "VEGETATIVE": 450.0,
    "MATURE": agronomy.HARVEST_DEGREE_DAYS,
}
_DEGREE_DAY_LOOKBACK = timedelta(days=20)
_DEFAULT_DEGREE_DAYS = 280.0
_NO_HARVEST_SENTINEL_DAYS = 999.0
# Conditions averaged over the last day: name -> (telemetry column, default if the zone's mean is null or zero).
_CONDITIONS = {
    "temperature": ("air_temp_internal", 22.0),
    "humidity": ("air_humidity", 65.0),
    "ppfd": ("light_intensity_ppfd", 300.0),
}


def per_logical_zone(zones_df: DataFrame) -> DataFrame:
    """Explode each physical zone's row into one row per ``logical_zone`` mapped to it."""
    logical_zones = translate(
        "zone_id", {zone: lit(list(names)) for zone, names in LOGICAL_ZONES.items()}
    )
    return zones_df.select(
        "farm_id",
        explode(logical_zones).alias("logical_zone"),
        *zones_df.drop("farm_id", "zone_id").columns,
    )


def daily_growth(telemetry_df: DataFrame) -> DataFrame:
    """Compute each batch's end-of-day biomass, gain, relative growth rate and net assimilation rate."""
    biomass_df = telemetry_df.filter(
        "data_integrity_flag = 0 AND batch_id IS NOT NULL AND fresh_biomass_est > 0"
    ).selectExpr(
        "batch_id",
        "to_date(event_ts) AS report_date",
        "event_ts",
        "record_id",
        "fresh_biomass_est AS biomass_g",
        "leaf_area_index_lai AS leaf_area",
    )
    batch_window = Window.partitionBy("batch_id").orderBy("report_date")
    lag_cols = {
        "previous_g": lag("biomass_g").over(batch_window),
        "days": days_between(lag("event_ts").over(batch_window), "event_ts"),
    }
    return (
        get_last_per_key(
            biomass_df, ["batch_id", "report_date"], ["event_ts", "record_id"]
        )
        .withColumns(lag_cols)
        .selectExpr(
            "batch_id",
            "report_date",
            "biomass_g",
            "biomass_g - previous_g AS gain_g",
            "(ln(biomass_g) - ln(previous_g)) / days AS rgr",
            "if(leaf_area <= 0 AND days > 0, 0, try_divide(biomass_g - previous_g, leaf_area * days)) AS nar",
        )
    )


def growth_reversals(telemetry_df: DataFrame) -> DataFrame:
    """Find reports whose biomass or growth stage is below the batch's previous non-null value."""
    rule_metrics = {
        "BIOMASS_DECREASED": col("fresh_biomass_est"),
        "STAGE_BACKWARD": translate(
            "growth_stage",
            {stage: float(n) for n, stage in enumerate(GROWTH_STAGES, 1)},
        ),
    }
    reports_df = telemetry_df.filter("batch_id IS NOT NULL").select(
        "batch_id", "event_ts", "record_id", *alias_columns(**rule_metrics)
    )
    previous_value_aggs = {
        f"before_{rule}": last_non_null(
            f"if({rule} IS NULL, NULL, struct(record_id, {rule} AS value))"
        )
        for rule in rule_metrics
    }
    stack_args = ", ".join(f"'{rule}', before_{rule}, {rule}" for rule in rule_metrics)
    return (
        Series(["batch_id"], ["event_ts", "record_id"], like=telemetry_df)
        .scan(reports_df, RunningAggregates(before=True, **previous_value_aggs))
        .selectExpr(
            "record_id",
            "batch_id",
            f"stack({len(rule_metrics)}, {stack_args}) AS (rule_name, earlier, current_value)",
        )
        .filter("current_value < earlier.value")
        .selectExpr(
            "record_id",
            "rule_name",
            "batch_id",
            "earlier.record_id AS previous_record_id",
            "earlier.value AS previous_value",
            "current_value",
        )
    )


def plan_deviations(telemetry_df: DataFrame) -> DataFrame:
    """Compute the deviation of mean temperature and conductivity from their set points, per batch and plan stage."""
    age = col("days_since_planting")
    stage_cases = (
        (age.between(stage.first_day, stage.last_day), name)
        for name, stage in GROWING_PLAN.items()
    )
    target_temp = translate(
        "plan_stage", {name: stage.temperature for name, stage in GROWING_PLAN.items()}
    )
    target_ec = translate(
        "plan_stage", {name: stage.conductivity for name, stage in GROWING_PLAN.items()}
    )
    aggs = alias_columns(
        records="count(*)",
        temp_deviation=snap_to_zero(avg("air_temp_internal") - target_temp),
        ec_deviation=snap_to_zero(avg("nutrient_solution_ec") - target_ec),
    )
    return (
        telemetry_df.filter("data_integrity_flag = 0 AND batch_id IS NOT NULL")
        .withColumn("plan_stage", first_match(stage_cases, "UNPLANNED"))
        .groupBy("batch_id", "plan_stage")
        .agg(*aggs)
    )


def _aggregate_zone_conditions(telemetry_df: DataFrame, now: datetime) -> DataFrame:
    """Aggregate each zone's GDD over the last 20 days and mean conditions over the last day, in a single scan."""
    recent_df = filter_lookback(
        telemetry_df.filter(col("zone_id").isin(*LOGICAL_ZONES)),
        "event_ts",
        _DEGREE_DAY_LOOKBACK,
        now,
    )
    partial_aggs = {
        f"{name}_{agg_func}": f"{agg_func}({source_col}) FILTER (WHERE in_last_day)"
        for name, (source_col, _) in _CONDITIONS.items()
        for agg_func in ("sum", "count")
    }
    daily_df = (
        recent_df.withColumn("in_last_day", col("event_ts") > now - timedelta(days=1))
        .groupBy("farm_id", "zone_id", to_date("event_ts"))
        .agg(
            *alias_columns(
                heat=agronomy.degree_days(avg("air_temp_internal")),
                reports="count_if(in_last_day)",
                **partial_aggs,
            )
        )
    )
    condition_means = {
        name: fill_null_or_zero(
            expr(f"try_divide(sum({name}_sum), sum({name}_count))"), default
        )
        for name, (_, default) in _CONDITIONS.items()
    }
    zone_aggs = alias_columns(
        gdd_accumulated=fill_null_or_zero(F.sum("heat"), _DEFAULT_DEGREE_DAYS),
        reports="sum(reports)",
        temperatures="sum(temperature_count)",
        **condition_means,
    )
    return (
        daily_df.groupBy("farm_id", "zone_id")
        .agg(*zone_aggs)
        .filter("temperatures > 0")
    )


def harvest_forecasts(telemetry_df: DataFrame, now: datetime) -> DataFrame:
    """Forecast when each zone's crop will reach the harvest GDD threshold under its current climate."""
    temperature = col("temperature")
    gdd = col("gdd_accumulated")
    stress = col("stress_factor")
    climate_cols = {
        "vpd_kpa": clamp_min(
            agronomy.vapour_pressure_deficit(temperature, col("humidity")), 0.0
        ),
        "dli_mol": agronomy.daily_light_integral(col("ppfd")),
    }
    days_to_harvest = try_divide(
        clamp_min(agronomy.HARVEST_DEGREE_DAYS - gdd, 0.0),
        agronomy.degree_days(temperature) * stress,
    )
    forecast_cols = alias_columns(
        harvest_date=date_after_days(
            lit(now), least("days_to_harvest", lit(_NO_HARVEST_SENTINEL_DAYS))
        ),
        biomass_g=agronomy.gompertz_biomass(gdd),
        confidence="0.5 + 0.3 * least(reports / 100, 1) + 0.2 * stress_factor",
        growth_stage=first_match(
            ((gdd < end, stage) for stage, end in _STAGE_END_DEGREE_DAYS.items()),
            "HARVEST_READY",
        ),
    )
    return per_logical_zone(
        _aggregate_zone_conditions(telemetry_df, now)
        .withColumns(climate_cols)
        .withColumn(
            "stress_factor", agronomy.stress_factor(col("vpd_kpa"), col("dli_mol"))
        )
        .withColumn(
            "days_to_harvest", coalesce(days_to_harvest, lit(_NO_HARVEST_SENTINEL_DAYS))
        )
        .select(
            "farm_id",
            "zone_id",
            *climate_cols,
            "stress_factor",
            "gdd_accumulated",
            "days_to_harvest",
            *forecast_cols,
        )
    )


@job
def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's daily biomass gain, relative growth rate and net assimilation rate."""
    return daily_growth(read_table(spark, data_dir, "telemetry"))


@job
def growth_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports in which a batch's biomass decreases or its growth stage regresses."""
    return growth_reversals(read_table(spark, data_dir, "telemetry"))


@job
def stage_plan_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's temperature and conductivity with the growing plan for its age."""
    return plan_deviations(read_table(spark, data_dir, "telemetry"))


@job
def harvest_forecast_by_zone(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Forecast each zone's harvest date, stage and biomass from growing degree days, and log the forecasts."""
    telemetry_df = read_table(spark, data_dir, "telemetry")
    now = resolve_as_of(telemetry_df, "event_ts", as_of)
    forecasts_df = materialise(harvest_forecasts(telemetry_df, now))
    log_df = forecasts_df.withColumns(
        {"predicted_at": lit(now), "model_version": lit(HEAT_MODEL_VERSION)}
    )
    Output(spark, output_dir).table("harvest_predictions").append(log_df)
    return forecasts_df

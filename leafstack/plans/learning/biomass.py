"""Fit a growth model on the daily history of all batches and forecast biomass for the active ones.

The model predicts the daily relative growth rate from plant age, biomass and the trailing 7-day average climate.
The forecast is recursive: it holds the climate constant and feeds each day's predicted biomass into the next.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lag, last, lead, lit, struct

from leafstack.functions.basics import alias_columns
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise, with_columns_once
from leafstack.operators.least_squares import LinearFit, fit_least_squares
from leafstack.operators.picking import resolve_as_of, get_last_per_key, filter_lookback
from leafstack.sinks.output import Output
from leafstack.sources.tables import read_table
from leafstack.vocabulary import TARGET_WEIGHT_G

HORIZON_DAYS = 45
ON_TRACK_DAYS = 20
MAX_INACTIVE_DAYS = 3
MAX_BIOMASS_G = 5000.0

# Per feature: its daily aggregate over in-range readings, and the typical value used as a default when it is missing.
CLIMATE_FEATURES = {
    "temperature": (
        "avg(air_temp_internal) FILTER (WHERE air_temp_internal BETWEEN 1 AND 50)",
        24.0,
    ),
    "dli": (
        "max(light_dli_accumulated) FILTER (WHERE light_dli_accumulated BETWEEN 0.1 AND 100)",
        15.0,
    ),
    "vpd": (
        "avg(vapor_pressure_deficit) FILTER (WHERE vapor_pressure_deficit BETWEEN 0.01 AND 5)",
        1.0,
    ),
    "co2": (
        "avg(co2_level_ambient) FILTER (WHERE co2_level_ambient BETWEEN 200 AND 5000)",
        800.0,
    ),
}
# The ages, in days, at which the growth rate may change its slope.
_SPLINE_KNOTS = range(5, 45, 5)
# Roughly ln(2): biomass can at most double in a day.
_MAX_GROWTH_RATE = 0.7


def _build_regression_terms(age: str, biomass: str) -> list[str]:
    """Build linear spline terms for age, plus biomass and climate interactions that decay to zero at the last knot."""
    hinge_terms = [f"greatest({knot} - ({age}), 0)" for knot in _SPLINE_KNOTS]
    covariates = [
        biomass,
        *(
            f"({name} / {default} - 1)"
            for name, (_, default) in CLIMATE_FEATURES.items()
        ),
    ]
    return [
        *hinge_terms,
        *(f"{hinge_terms[-1]} * {covariate}" for covariate in covariates),
    ]


def aggregate_daily_growth(
    telemetry: DataFrame, heaviest_g: float = MAX_BIOMASS_G
) -> DataFrame:
    """Return each batch's daily maximum biomass with its age, target weight and trailing 7-day average climate.

    Days on which biomass drops by more than 10% are treated as scale faults and filtered out.
    Window partitions hold one row per day, regardless of how often a batch reports.
    """
    valid = telemetry.filter("data_integrity_flag = 0 AND batch_id IS NOT NULL")
    weight_readings = valid.filter(col("fresh_biomass_est").between(0.001, heaviest_g))
    aggregations = alias_columns(
        biomass_g="max(fresh_biomass_est)",
        weighed_at="max(event_ts)",
        clock="unix_seconds(max(event_ts)) / 86400",
        sown="avg(unix_seconds(event_ts) / 86400 - days_since_planting) FILTER (WHERE days_since_planting >= 0)",
        target_weight_g="max(target_harvest_weight) FILTER (WHERE target_harvest_weight > 0)",
        **{name: aggregate for name, (aggregate, _) in CLIMATE_FEATURES.items()},
    )
    batch_window = Window.partitionBy("batch_id")
    ordered_window = batch_window.orderBy("day")
    window_columns = {
        "age": col("clock")
        - coalesce(avg("sown").over(batch_window), F.min("clock").over(batch_window)),
        "target_weight_g": coalesce(
            last("target_weight_g", True).over(ordered_window), lit(TARGET_WEIGHT_G)
        ),
        **{
            name: coalesce(
                avg(name).over(ordered_window.rangeBetween(-6, 0)), lit(default)
            )
            for name, (_, default) in CLIMATE_FEATURES.items()
        },
    }
    return (
        weight_readings.groupBy("batch_id", expr("unix_date(to_date(event_ts)) AS day"))
        .agg(*aggregations)
        .withColumn("previous_g", lag("biomass_g", default=0.0).over(ordered_window))
        .filter("biomass_g >= 0.9 * previous_g")
        .withColumns(window_columns)
        .drop("sown", "clock", "previous_g")
    )


def fit_growth(daily_growth: DataFrame) -> LinearFit:
    """Fit the relative growth rate between consecutive weight measurements 0.5 to 3 days apart."""
    next_reading = lead(struct("age", "biomass_g")).over(
        Window.partitionBy("batch_id").orderBy("day")
    )
    intervals = daily_growth.withColumn("next", next_reading).filter(
        "next.age - age BETWEEN 0.5 AND 3"
    )
    rates = intervals.withColumn(
        "rate", expr("try_divide(ln(next.biomass_g / biomass_g), next.age - age)")
    )
    valid_rates = rates.filter(col("rate").between(-0.1, _MAX_GROWTH_RATE))
    return fit_least_squares(
        valid_rates,
        _build_regression_terms("(age + next.age) / 2", "biomass_g"),
        "rate",
    )


def get_active_batches(
    daily_growth: DataFrame, telemetry: DataFrame, now: datetime, lookback: timedelta
) -> DataFrame:
    """Return the latest daily record and location of each recently weighed batch not yet replaced in its module."""
    recent = filter_lookback(
        telemetry.filter("batch_id IS NOT NULL"), "event_ts", lookback, now
    )
    order_by = ["event_ts", "record_id"]
    locations = recent.select(
        "sensor_hardware_id", "batch_id", "farm_id", "rack_id", *order_by
    )
    active = get_last_per_key(
        get_last_per_key(locations, ["sensor_hardware_id"], order_by),
        ["batch_id"],
        order_by,
    )
    latest = get_last_per_key(
        daily_growth.filter(col("weighed_at") > now - lookback), ["batch_id"], ["day"]
    )
    return latest.join(active.select("batch_id", "farm_id", "rack_id"), "batch_id")


def project_biomass(batches: DataFrame, model: LinearFit) -> DataFrame:
    """Forecast each batch's daily biomass from its last measurement until it reaches its target or the horizon."""
    last_biomass_sql = "element_at(path, -1)"
    rate_sql = model.sql(_build_regression_terms("age + step - 0.5", last_biomass_sql))
    trajectory_sql = f"""
        aggregate(sequence(1, {HORIZON_DAYS}), array(biomass_g), (path, step) ->
            if({last_biomass_sql} >= target_weight_g, path,
                array_append(path, {last_biomass_sql} * exp(least(greatest({rate_sql}, 0), {_MAX_GROWTH_RATE})))))"""
    return (
        with_columns_once(batches, path=expr(trajectory_sql))
        .selectExpr(
            "*",
            "size(path) - 1 AS days_remaining",
            f"{last_biomass_sql} >= target_weight_g AS reaches_target",
        )
        .selectExpr(
            "batch_id",
            "farm_id",
            "rack_id",
            "weighed_at",
            "biomass_g",
            "target_weight_g",
            "days_remaining",
            f"{last_biomass_sql} AS predicted_biomass_g",
            "if(reaches_target, date_add(weighed_at, days_remaining), NULL) AS predicted_harvest_date",
            f"""CASE WHEN NOT reaches_target THEN 'OUT_OF_REACH'
                     WHEN days_remaining = 0 THEN 'READY'
                     WHEN days_remaining < {ON_TRACK_DAYS} THEN 'ON_TRACK'
                     ELSE 'DELAYED'
                END AS status""",
            "slice(path, 2, days_remaining) AS daily_biomass_g",
        )
    )


@job
def biomass_rollforward_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime | None = None,
    silent_days: int = MAX_INACTIVE_DAYS,
    heaviest_g: float = MAX_BIOMASS_G,
) -> DataFrame:
    """Fit the growth model and forecast when each active batch will reach its target weight.

    Data after ``as_of`` is ignored, so an earlier timestamp can be used for backtesting.
    A batch that has not been weighed for ``silent_days`` is considered inactive, and weights above ``heaviest_g``
    are treated as scale faults.
    """
    telemetry = read_table(spark, data_dir, "telemetry")
    now = resolve_as_of(telemetry, "event_ts", as_of)
    daily_growth = materialise(
        aggregate_daily_growth(telemetry.filter(col("event_ts") <= now), heaviest_g)
    )
    model = fit_growth(daily_growth)
    summary = {
        "as_of": now,
        "steps": model.rows,
        "r2": model.r2,
        "rate": model.sql(_build_regression_terms("age", "biomass_g")),
    }
    Output(spark, output_dir).report("growth_model", summary)
    return project_biomass(
        get_active_batches(daily_growth, telemetry, now, timedelta(days=silent_days)),
        model,
    )

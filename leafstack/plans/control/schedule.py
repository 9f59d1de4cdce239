"""Weekly irrigation, nutrient and lighting schedule per zone that maximizes growth within resource budgets.

A crop's potential daily biomass gain is the growth curve's increase over that day's degree days, scaled by its
health score. The full gain requires the water, nutrients and light specified by its recipe. Supplying only a
fraction ``x`` of one resource loses ``importance * (1 - x)²`` of the gain, so marginal returns diminish.

Because returns diminish and the resources are independent, a greedy allocation is optimal: split each demand into
equal increments and allocate each farm's weekly budget in descending order of marginal gain (grams per unit).
"""

from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
)

from leafstack.functions import agronomy
from leafstack.functions.aggregates import last_non_null_aggs, sum_aggs
from leafstack.functions.basics import alias_columns
from leafstack.jobs import job
from leafstack.operators.joins import lookup_join
from leafstack.operators.picking import resolve_as_of, filter_lookback
from leafstack.plans.agronomy.recipe_store import recipes_as_changed
from leafstack.plans.agronomy.recipes import CROP_KEY_COLUMNS, recipe_in_force
from leafstack.sinks.output import Output
from leafstack.sources.tables import read_table
from leafstack.vocabulary import PLANTS_PER_TRAY

HORIZON_DAYS = 7
ALLOCATION_STEPS = 20


class Resource(NamedTuple):
    """A resource's weight in the growth model, and its daily demand (SQL) and default daily allowance per tray."""

    importance: float
    demand: str
    allowance: float


# A tray covers one square metre, with an indoor reference evapotranspiration of 3 litres a day. Raising the
# conductivity of a litre by 1 mS/cm takes 2 ml of concentrate.
RESOURCES = {
    "water_liters": Resource(0.35, "3 * kc", 2.0),
    "nutrients_ml": Resource(0.20, "3 * kc * 2 * target_ec", 7.0),
    "light_mol": Resource(0.45, "target_dli", 13.0),
}
# Defaults for trays with no matching recipe or with missing telemetry values.
_DEFAULT_VALUES = {
    "target_temp_day": 24.0,
    "target_ec": 1.8,
    "target_dli": 14.0,
    "age": 20,
    "health": 1.0,
}
_ZONE_DAY_KEYS = ("farm_id", "zone_id", "day")


def forecast_zone_demands(
    telemetry: DataFrame, recipes: DataFrame, as_of: datetime
) -> DataFrame:
    """Forecast the potential biomass gain and resource demand of active trays per zone and day."""
    state_aggs = last_non_null_aggs(
        "event_ts, record_id",
        **{name: name for name in ("zone_id", *CROP_KEY_COLUMNS)},
        age="days_since_planting",
        heat="thermal_sum_accumulated",
        health="health_score",
    )
    valid = telemetry.filter("data_integrity_flag = 0 AND module_id IS NOT NULL")
    trays = (
        filter_lookback(valid, "event_ts", timedelta(days=1), as_of)
        .groupBy("farm_id", "module_id")
        .agg(*state_aggs)
    )
    targets = recipe_in_force(recipes).select(
        *CROP_KEY_COLUMNS, "target_temp_day", "target_ec", "target_dli"
    )

    daily_degree_days = agronomy.degree_days(col("target_temp_day"))
    thermal_sum = (
        coalesce("heat", col("age") * daily_degree_days)
        + col("day") * daily_degree_days
    )
    plant_gain = agronomy.gompertz_biomass(thermal_sum) - agronomy.gompertz_biomass(
        thermal_sum - daily_degree_days
    )
    return (
        lookup_join(trays, targets, CROP_KEY_COLUMNS)
        .fillna(_DEFAULT_VALUES)
        .withColumn("day", explode(sequence(lit(1), lit(HORIZON_DAYS))))
        .withColumns(
            {
                "kc": agronomy.crop_coefficient(expr("bigint(age) + day")),
                "plant_gain": plant_gain,
            }
        )
        .groupBy(*_ZONE_DAY_KEYS)
        .agg(
            *alias_columns(trays="count(*)"),
            *sum_aggs(
                potential_gain_g=f"{PLANTS_PER_TRAY} * plant_gain * least(greatest(health, 0), 1)",
                **{name: resource.demand for name, resource in RESOURCES.items()},
            ),
        )
    )


def optimize_schedule(demands: DataFrame, allowances: Mapping[str, float]) -> DataFrame:
    """Allocate each farm's budgets (``allowances`` per tray and day) across the zones and days in ``demands``.

    Window partition size depends only on zones, days and allocation steps, not on tray or telemetry row counts.
    """
    resources_sql = ", ".join(
        f"'{name}', {name}, {resource.importance}D, {float(allowances[name])}D"
        for name, resource in RESOURCES.items()
    )
    budget_window = Window.partitionBy("farm_id", "resource")
    gain_window = budget_window.orderBy(
        try_divide("gain", "amount").desc_nulls_first(), "portion", "day", "zone_id"
    )
    allocations = (
        demands.selectExpr(
            *_ZONE_DAY_KEYS,
            "trays",
            "potential_gain_g",
            f"stack({len(RESOURCES)}, {resources_sql}) AS (resource, demand, importance, allowance)",
        )
        .withColumn("budget", F.sum(expr("trays * allowance")).over(budget_window))
        .selectExpr("*", f"explode(sequence(1, {ALLOCATION_STEPS})) AS portion")
        .selectExpr(
            "*",
            f"greatest(demand, 0) / {ALLOCATION_STEPS} AS amount",
            f"potential_gain_g * importance * (2 * ({ALLOCATION_STEPS} - portion) + 1) / {ALLOCATION_STEPS**2} AS gain",
        )
        .withColumn(
            "left_before",
            col("budget") - F.sum("amount").over(gain_window) + col("amount"),
        )
        .withColumn(
            "granted",
            expr("if(amount > 0, least(greatest(left_before / amount, 0), 1), 1)"),
        )
    )
    return allocations.groupBy(*_ZONE_DAY_KEYS, "trays").agg(
        *sum_aggs(
            **{
                name: f"if(resource = '{name}', granted * amount, 0)"
                for name in RESOURCES
            }
        ),
        *alias_columns(
            expected_gain_g="sum(granted * gain)",
            potential_gain_g="max(potential_gain_g)",
        ),
    )


@job
def weekly_control_schedule(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    allowances: Mapping[str, float] | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Plan the next seven days of water, nutrients and light per zone, within each farm's budgets.

    ``allowances`` overrides the daily per-tray allowance of any resource. Intended to run daily: the output is
    partitioned by ``planned_on``, and each run overwrites only the partition for its own date.
    """
    if unknown := sorted(set(allowances or {}) - set(RESOURCES)):
        raise ValueError(f"Unknown resources {unknown}; choose from {list(RESOURCES)}.")
    effective_allowances = {
        name: resource.allowance for name, resource in RESOURCES.items()
    } | dict(allowances or {})
    telemetry = read_table(spark, data_dir, "telemetry")
    as_of_ts = resolve_as_of(telemetry, "event_ts", as_of)
    output = Output(spark, output_dir)
    recipes = recipes_as_changed(output, read_table(spark, data_dir, "plant_recipes"))
    schedule = optimize_schedule(
        forecast_zone_demands(telemetry, recipes, as_of_ts), effective_allowances
    )
    dated_schedule = schedule.withColumn("planned_on", lit(as_of_ts.date())).selectExpr(
        "farm_id",
        "zone_id",
        "date_add(planned_on, day) AS plan_date",
        "* EXCEPT (farm_id, zone_id, day)",
    )
    table = output.table("control_schedules", partition_by="planned_on")
    table.replace_partitions(dated_schedule, also=[as_of_ts.date()])
    return table.read([as_of_ts.date()])

"""Optimal temperature, light and conductivity within biological bounds, from an expert model or harvest history."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leafstack.functions.basics import alias_columns
from leafstack.jobs import job
from leafstack.operators.least_squares import fit_least_squares
from leafstack.operators.picking import resolve_as_of, filter_lookback
from leafstack.plans.agronomy.recipe_store import load_store, update_store
from leafstack.plans.agronomy.studies import batch_yields
from leafstack.sinks.output import Output
from leafstack.sources.tables import read_table, create_literal_df

Bounds = tuple[float, float]

TEMPERATURE_BOUNDS: Bounds = (18.0, 28.0)
DLI_BOUNDS: Bounds = (10.0, 20.0)
EC_BOUNDS: Bounds = (1.2, 2.5)

_CONDITION_COLUMNS = ("temperature", "dli", "ec")
_SURROGATE_SCHEMA = """
    batches bigint, r2 double, temp_opt double, dli_target double, ec_target double, predicted_score double
"""


@dataclass(frozen=True)
class ResponseSurface:
    """A quadratic in temperature, DLI and conductivity: ``level + slope·d + d·curvature·d`` at ``centre + d``."""

    centre: np.ndarray
    level: float
    slope: np.ndarray
    curvature: np.ndarray

    def at(self, point: Sequence[float]) -> float:
        """Evaluate the response surface at ``point``."""
        offset = np.asarray(point) - self.centre
        return float(
            self.level + self.slope @ offset + offset @ self.curvature @ offset
        )

    def best_within(self, bounds: Sequence[Bounds]) -> list[float]:
        """Return the exact box-constrained maximizer: each coordinate is at a bound or has zero gradient."""
        lower, upper = np.array(bounds, dtype=float).T
        if (lower > upper).any():
            raise ValueError(f"A lower bound is above its upper bound: {bounds}")
        candidates = []
        for active_bounds in itertools.product(
            *((lo, hi, np.nan) for lo, hi in bounds)
        ):
            offset = np.array(active_bounds) - self.centre
            is_free = np.isnan(offset)
            offset[is_free] = 0
            gradient = self.slope + 2 * self.curvature @ offset
            offset[is_free] = (
                -np.linalg.pinv(2 * self.curvature[np.ix_(is_free, is_free)])
                @ gradient[is_free]
            )
            candidates.append(np.clip(self.centre + offset, lower, upper))
        return max(candidates, key=self.at).tolist()


# Weighted score: 60% yield (peak at 24 °C) and 40% aroma (peak at 1.8 mS/cm), minus 2.5 points per mol of light.
EXPERT_RESPONSE_SURFACE = ResponseSurface(
    centre=np.array([24.0, 0.0, 1.8]),
    level=100.0,
    slope=np.array([0.0, -2.5, 0.0]),
    curvature=np.diag([0.6 * -1.5, 0.0, 0.4 * -5.0]),
)


def compute_rack_performance(telemetry: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each rack's average biomass, average oil yield and biomass per kWh over the last 30 days."""
    metrics = alias_columns(
        avg_biomass_g="avg(fresh_biomass_est)",
        avg_oil_pct="avg(essential_oil_yield)",
        efficiency="try_divide(avg(fresh_biomass_est), avg(energy_footprint_hourly))",
    )
    return (
        filter_lookback(telemetry, "event_ts", timedelta(days=30), as_of)
        .groupBy("rack_id")
        .agg(*metrics)
    )


def _apply_optimum(
    output: Output,
    store: DataFrame,
    recipe_id: str,
    optimum: dict[str, float],
    as_of: datetime,
) -> None:
    schema = ", ".join(
        [
            "recipe_id string",
            "optimized_at timestamp",
            *(f"{name} double" for name in optimum),
        ]
    )
    optimization_record = create_literal_df(
        output.spark, [(recipe_id, as_of, *optimum.values())], schema
    )
    # If the recipe's last update is later than as_of, timestamp this one just after it so it always takes effect.
    recipe_update = optimization_record.join(
        store.select("recipe_id", "updated_at"), "recipe_id"
    ).selectExpr(
        "recipe_id",
        "optimized_at",
        "struct(greatest(optimized_at, updated_at + INTERVAL 1 MICROSECOND) AS at, 0L AS file_id, 0 AS record_no)"
        " AS stamp",
        "temp_opt AS target_temp_day",
        "ec_target AS target_ec",
        "dli_target AS target_dli",
    )
    update_store(output, store, recipe_update)
    output.table("recipe_optimizations").append(optimization_record)


@job
def recipe_optimization_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    recipe_id: str | None = None,
    temperature_bounds: Bounds = TEMPERATURE_BOUNDS,
    dli_bounds: Bounds = DLI_BOUNDS,
    ec_bounds: Bounds = EC_BOUNDS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Update one recipe with the expert model's optimal set points and return rack performance metrics.

    A trial run without ``output_dir`` may omit ``recipe_id``, which then defaults to the lowest recipe ID.
    """
    if output_dir and recipe_id is None:
        raise ValueError("Name the recipe to update with recipe_id.")
    telemetry = read_table(spark, data_dir, "telemetry")
    as_of_ts = resolve_as_of(telemetry, "event_ts", as_of)
    point = [
        round(value, 1)
        for value in EXPERT_RESPONSE_SURFACE.best_within(
            [temperature_bounds, dli_bounds, ec_bounds]
        )
    ]
    temperature, dli, ec = point
    score = EXPERT_RESPONSE_SURFACE.at(point)
    optimum = {
        "temp_opt": temperature,
        "ec_target": ec,
        "dli_target": dli,
        "optimization_score": score,
    }

    output = Output(spark, output_dir)
    store = load_store(output, read_table(spark, data_dir, "plant_recipes"))
    candidates = (
        store if recipe_id is None else store.filter(col("recipe_id") == recipe_id)
    )
    target_recipe_id = candidates.agg(F.min("recipe_id")).first()[0]
    if target_recipe_id is not None:
        _apply_optimum(output, store, target_recipe_id, optimum, as_of_ts)
    elif recipe_id is not None:
        raise ValueError(f"There is no recipe {recipe_id}.")
    return compute_rack_performance(telemetry, as_of_ts).withColumns(
        {name: lit(value) for name, value in optimum.items()}
    )


def batch_conditions(telemetry: DataFrame, harvests: DataFrame) -> DataFrame:
    """Return the growing conditions and yield of each harvested batch."""
    condition_aggs = alias_columns(
        temperature="avg(air_temp_internal)",
        dli="max(light_dli_accumulated)",
        ec="avg(nutrient_solution_ec)",
    )
    conditions = (
        telemetry.filter("data_integrity_flag = 0")
        .groupBy("batch_id")
        .agg(*condition_aggs)
    )
    return conditions.dropna().join(batch_yields(harvests), "batch_id")


def find_surrogate_optimum(batches: DataFrame, bounds: Sequence[Bounds]) -> DataFrame:
    """Fit a quadratic model of yield on the three conditions and return its optimum within ``bounds`` as one row.

    All columns except ``batches`` are null if there are no more batches than coefficients or all yields are equal.
    """
    centre = np.mean(bounds, axis=1)
    offsets = [
        f"({name} - {midpoint})"
        for name, midpoint in zip(_CONDITION_COLUMNS, centre, strict=True)
    ]
    index_pairs = list(itertools.combinations_with_replacement(range(len(offsets)), 2))
    terms = [*offsets, *(f"{offsets[i]} * {offsets[j]}" for i, j in index_pairs)]
    fit = fit_least_squares(batches, terms, "yield_g")
    if fit.rows <= len(terms) + 1 or fit.r2 is None:
        return create_literal_df(
            batches.sparkSession, [(fit.rows, *[None] * 5)], _SURROGATE_SCHEMA
        )

    quad_coefs = np.zeros((len(offsets), len(offsets)))
    quad_coefs[tuple(zip(*index_pairs, strict=True))] = fit.coefficients[len(offsets) :]
    surface = ResponseSurface(
        centre,
        fit.intercept,
        np.array(fit.coefficients[: len(offsets)]),
        (quad_coefs + quad_coefs.T) / 2,
    )
    optimum = surface.best_within(bounds)
    return create_literal_df(
        batches.sparkSession,
        [(fit.rows, fit.r2, *optimum, surface.at(optimum))],
        _SURROGATE_SCHEMA,
    )


@job
def recipe_surrogate_optimum(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    temperature_bounds: Bounds = TEMPERATURE_BOUNDS,
    dli_bounds: Bounds = DLI_BOUNDS,
    ec_bounds: Bounds = EC_BOUNDS,
) -> DataFrame:
    """Fit a surrogate yield model on past harvests and report the optimal set points as JSON."""
    batches = batch_conditions(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "harvests"),
    )
    optimum = find_surrogate_optimum(
        batches, [temperature_bounds, dli_bounds, ec_bounds]
    )
    Output(spark, output_dir).report("recommended_set_points", optimum.first().asDict())
    return optimum

"""Grower recommendations based on recipes, including updates from recipe files and the optimiser."""

from pyspark.sql import DataFrame, SparkSession

from leafstack.jobs import job
from leafstack.operators.joins import lookup_join
from leafstack.plans.agronomy.recipe_store import recipes_as_changed
from leafstack.plans.agronomy.recipes import CROP_KEY_COLUMNS, recipe_in_force
from leafstack.sinks.output import Output
from leafstack.sources.tables import read_table

# Parameter name -> (telemetry column, recipe lower bound column, recipe upper bound column).
_RECIPE_RANGES = {
    "temperature": ("air_temp_internal", "target_temp_night", "target_temp_day"),
    "humidity": ("air_humidity", "target_humidity_min", "target_humidity_max"),
}


def recommendations(telemetry_df: DataFrame, recipes_df: DataFrame) -> DataFrame:
    """Recommend an increase or decrease for each valid reading outside its recipe's range."""
    stack_args = ", ".join(
        f"'{name}', {', '.join(columns)}" for name, columns in _RECIPE_RANGES.items()
    )
    valid_df = telemetry_df.filter("data_integrity_flag = 0")
    return (
        lookup_join(
            valid_df, recipe_in_force(recipes_df), CROP_KEY_COLUMNS, how="inner"
        )
        .selectExpr(
            "*",
            f"stack({len(_RECIPE_RANGES)}, {stack_args}) AS (parameter, value, low, high)",
        )
        .filter("value < low OR value > high")
        .selectExpr(
            "record_id",
            "parameter",
            "recipe_id",
            "if(value < low, 'increase', 'decrease') AS action",
            "value AS current_value",
            "if(value < low, low, high) AS target_value",
        )
    )


@job
def recipe_recommendations(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Recommend adjustments wherever temperature or humidity is outside the recipe's range.

    ``store_dir`` is the output directory of the jobs that update recipes. If given, their updates are applied first.
    """
    recipes_df = read_table(spark, data_dir, "plant_recipes")
    if store_dir:
        recipes_df = recipes_as_changed(Output(spark, store_dir), recipes_df)
    return recommendations(read_table(spark, data_dir, "telemetry"), recipes_df)

"""Growing recipe version resolution and farm compliance metrics.

The recipe table holds a few rows per variety and stage, and its size is independent of the number of farms.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc_nulls_last,
    row_number,
    try_divide,
)

from leafstack.functions.basics import alias_columns
from leafstack.jobs import job
from leafstack.operators.joins import lookup_join
from leafstack.operators.picking import get_last_per_key
from leafstack.sources.tables import read_table

CROP_KEY_COLUMNS = ["species_variety", "growth_stage"]
_VERSION_ORDER = ["recipe_version", "recipe_row_id"]


def newest_recipe_per_crop(recipes_df: DataFrame) -> DataFrame:
    """Return the latest recipe for each variety and stage, whether or not it is active."""
    return get_last_per_key(recipes_df, CROP_KEY_COLUMNS, _VERSION_ORDER)


def newest_recipe_per_id(recipes_df: DataFrame) -> DataFrame:
    """Return the latest version of each recipe, whether or not it is active."""
    return get_last_per_key(recipes_df, ["recipe_id"], _VERSION_ORDER)


def active_recipes(recipes_df: DataFrame) -> DataFrame:
    """Return the latest version per recipe, variety and stage, if that version is active."""
    return get_last_per_key(
        recipes_df, ["recipe_id", *CROP_KEY_COLUMNS], _VERSION_ORDER
    ).filter("is_active = 1")


def recipe_in_force(recipes_df: DataFrame) -> DataFrame:
    """Return the effective recipe for each variety and stage: the active one with the lowest ``recipe_id``."""
    rank = row_number().over(Window.partitionBy(*CROP_KEY_COLUMNS).orderBy("recipe_id"))
    return (
        active_recipes(recipes_df)
        .withColumn("rank", rank)
        .filter("rank = 1")
        .drop("rank")
    )


def catalog(recipes_df: DataFrame) -> DataFrame:
    """Return the active recipes with the averages for their growth stage and recipe type."""
    stage_window = Window.partitionBy("growth_stage")
    type_window = Window.partitionBy("recipe_type")
    return active_recipes(recipes_df).select(
        "recipe_id",
        *CROP_KEY_COLUMNS,
        "recipe_version",
        *alias_columns(
            label="concat(species_variety, ' (', recipe_type, ')')",
            target_temp_day="target_temp_day",
            target_ec="target_ec",
            stage_avg_temp=avg("target_temp_day").over(stage_window),
            stage_avg_ec=avg("target_ec").over(stage_window),
            type_recipes=count("*").over(type_window),
            type_avg_score=avg("optimization_score").over(type_window),
        ),
    )


def scorecard(recipes_df: DataFrame, telemetry_df: DataFrame) -> DataFrame:
    """Compare the scores and targets of initial and optimal recipes per variety, and add mean plant health."""

    def build_mean_sql(column: str, recipe_type: str) -> str:
        return f"avg({column}) FILTER (WHERE recipe_type = '{recipe_type}')"

    shift_targets = {
        "temp_shift": "target_temp_day",
        "ec_shift": "target_ec",
        "dli_shift": "target_dli",
    }
    aggs = alias_columns(
        recipes="count(*)",
        optimal_recipes="count_if(recipe_type = 'optimal')",
        authors="count(DISTINCT author)",
        initial_score=build_mean_sql("optimization_score", "initial"),
        optimal_score=build_mean_sql("optimization_score", "optimal"),
        **{
            name: f"{build_mean_sql(target, 'optimal')} - {build_mean_sql(target, 'initial')}"
            for name, target in shift_targets.items()
        },
    )
    valid_df = telemetry_df.filter("data_integrity_flag = 0")
    health_stats_df = valid_df.groupBy("species_variety").agg(
        *alias_columns(records="count(*)", avg_health="avg(health_score)")
    )
    recipe_stats_df = active_recipes(recipes_df).groupBy("species_variety").agg(*aggs)
    return recipe_stats_df.join(health_stats_df, "species_variety", "left").fillna(
        {"records": 0}
    )


def temperature_efficiency(
    telemetry_df: DataFrame, sensors_df: DataFrame, recipes_df: DataFrame
) -> DataFrame:
    """Compute each farm's ratio of mean to target temperature, per recipe of its registered cultivars.

    Reports are pre-aggregated by sensor and stage before joining, to avoid skew from high-volume sensors.
    """
    sensor_totals_df = telemetry_df.groupBy(
        col("sensor_hardware_id").alias("sensor_id"), "growth_stage"
    ).agg(
        *alias_columns(
            reports="count(*)",
            degrees="sum(air_temp_internal)",
            measured="count(air_temp_internal)",
        )
    )
    enriched_df = sensor_totals_df.join(
        sensors_df.selectExpr("sensor_id", "farm_id", "cultivar AS species_variety"),
        "sensor_id",
    )
    return (
        lookup_join(
            enriched_df,
            newest_recipe_per_crop(recipes_df),
            CROP_KEY_COLUMNS,
            how="inner",
        )
        .groupBy("farm_id", "recipe_row_id", "recipe_id")
        .agg(
            *alias_columns(
                records="sum(reports)",
                avg_temp="try_divide(sum(degrees), sum(measured))",
                optimal_temp="max(target_temp_day)",
            )
        )
        .withColumn("efficiency", try_divide("avg_temp", "optimal_temp"))
    )


@job
def current_recipe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue of active recipes, with averages by growth stage and by type."""
    return catalog(read_table(spark, data_dir, "plant_recipes"))


@job
def recipe_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank active recipes by score within each growth stage, and add each author's active recipe count."""
    score_window = Window.partitionBy("growth_stage").orderBy(
        desc_nulls_last("optimization_score")
    )
    ranking_cols = alias_columns(
        score_rank=F.rank().over(score_window),
        author_recipes=count("*").over(Window.partitionBy("author")),
    )
    recipes_df = active_recipes(read_table(spark, data_dir, "plant_recipes"))
    return recipes_df.select(
        "recipe_id", *CROP_KEY_COLUMNS, "author", "optimization_score", *ranking_cols
    )


@job
def recipe_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each variety's initial and optimised recipes, and add its reported plant health."""
    return scorecard(
        read_table(spark, data_dir, "plant_recipes"),
        read_table(spark, data_dir, "telemetry"),
    )


@job
def farm_recipe_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each farm's mean temperatures with the targets in its crops' recipes."""
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("telemetry", "sensors", "plant_recipes")
    )
    return temperature_efficiency(*input_dfs)

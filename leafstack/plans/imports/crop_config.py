"""Flatten nested crop configurations into threshold and nutrient-range tables."""

from pyspark.sql import DataFrame, SparkSession

from leafstack.functions.parsing import parse_json_number
from leafstack.jobs import job
from leafstack.operators.picking import get_last_per_key
from leafstack.session import run_concurrently
from leafstack.sinks.output import Output
from leafstack.sources.json_text import documents
from leafstack.sources.tables import read_dropped_files

CONFIG_SCHEMA = """
    crop string,
    optimal_ranges map<string, struct<min string, max string>>,
    nutrition map<string, map<string, string>>
"""


def get_latest_configs(files: DataFrame) -> DataFrame:
    """Return the latest configuration for each crop, by landing time."""
    configs = documents(files, "file_text", CONFIG_SCHEMA).select(
        "doc.*", "landed_at", "file_id"
    )
    return get_last_per_key(
        configs.filter("crop IS NOT NULL"), ["crop"], ["landed_at", "file_id"]
    )


def derive_climate_thresholds(configs: DataFrame) -> DataFrame:
    """Derive warning and critical thresholds 10% and 20% beyond the bounds of each optimal range."""
    return (
        configs.selectExpr("crop", "explode(optimal_ranges) AS (parameter, bounds)")
        .withColumns(
            {
                "optimal_min": parse_json_number("bounds.min"),
                "optimal_max": parse_json_number("bounds.max"),
            }
        )
        .filter("optimal_min IS NOT NULL AND optimal_max IS NOT NULL")
        .selectExpr(
            "crop",
            "'RANGE' AS kind",
            "'all' AS stage",
            "parameter",
            "optimal_min",
            "optimal_max",
            "0.9 * optimal_min AS warning_min",
            "1.1 * optimal_max AS warning_max",
            "0.8 * optimal_min AS critical_min",
            "1.2 * optimal_max AS critical_max",
        )
    )


def nutrient_ranges(configs: DataFrame) -> DataFrame:
    """Return each nutrient's target per crop and growth stage, with a 20% tolerance on either side."""
    return (
        configs.selectExpr("crop", "explode(nutrition) AS (stage, doses)")
        .selectExpr("crop", "stage", "explode(doses) AS (element, dose)")
        .withColumn("target_ppm", parse_json_number("dose"))
        .filter("element != 'ec_target' AND target_ppm IS NOT NULL")
        .selectExpr(
            "crop",
            "'NUTRIENT' AS kind",
            "stage",
            "upper(element) AS parameter",
            "target_ppm",
            "0.8 * target_ppm AS optimal_min",
            "1.2 * target_ppm AS optimal_max",
        )
    )


@job
def crop_threshold_seed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the crop threshold and nutrient-range tables from the latest configuration files."""
    output = Output(spark, output_dir)
    configs = get_latest_configs(read_dropped_files(spark, data_dir, "crop_config"))
    nutrients, thresholds = run_concurrently(
        spark,
        [
            lambda: output.store("nutrient_ranges", nutrient_ranges(configs)),
            lambda: output.store("crop_thresholds", derive_climate_thresholds(configs)),
        ],
    )
    return nutrients.unionByName(thresholds, allowMissingColumns=True)

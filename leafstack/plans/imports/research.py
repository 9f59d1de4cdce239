"""Import CSV files from sensory panels, the laboratory and manually measured growing trials."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col

from leafstack.functions.basics import alias_columns
from leafstack.functions.parsing import parse_decimal_sql, cast_text
from leafstack.jobs import job
from leafstack.operators.evaluation import with_columns_once
from leafstack.operators.joins import lookup_join
from leafstack.sinks.output import Output
from leafstack.sources.csv_text import read_by_name
from leafstack.sources.tables import read_dropped_files

_GAS_EXCHANGE_COLUMNS = {"stomatal_conductance": "gsw", "transpiration": "E_apparent"}

# Per lab sheet type: the numeric source fields, and the SQL that converts each measure to the platform's unit.
LAB_SHEETS = {
    "leaf_traits": (
        ("amass", "rmass", "area", "leafn", "leafc"),
        {
            "fresh_biomass_est": "amass * 1000",
            "dry_biomass_est": "rmass * 1000",
            "leaf_area_index_lai": "area / 10",
            "nutrient_n_total": "leafn * 100",
            "chlorophyll_index_spad": "leafc * 1.2",
        },
    ),
    "gas_dark": (("gsw", "E_apparent"), _GAS_EXCHANGE_COLUMNS),
    "gas_light": (
        ("gsw", "E_apparent", "ETR"),
        _GAS_EXCHANGE_COLUMNS | {"net_photosynthesis": "ETR"},
    ),
}
TRIAL_PLANT_SCHEMA = {
    **dict.fromkeys(("container", "crop", "date", "plant"), "string"),
    **dict.fromkeys(("harvest_fresh_mass_g", "harvest_dry_mass_g"), "double"),
}
TRIAL_SETUP_SCHEMA = dict.fromkeys(("container", "bay", "res_design"), "string")


def build_tasting_profiles(files: DataFrame) -> DataFrame:
    """Compute each sample's aroma intensity and top three notes. Every ``*_Aroma`` column is treated as a score."""
    samples = read_by_name(files, {"Sample_Name": "string", "Leaf_Thickness": "double"})
    scored = with_columns_once(
        samples,
        aromas=F.expr(f"""
            array_compact(transform(header, (name, position) -> CASE WHEN endswith(name, '_Aroma') THEN struct(
                position,
                left(name, length(name) - length('_Aroma')) AS note,
                {parse_decimal_sql("get(fields, position)")} AS score) END))
        """),
    )
    ranked_aromas_sql = """
        sort_array(transform(aromas, aroma -> struct(-coalesce(aroma.score, 0), aroma.position, aroma.note AS note)))"""
    return scored.withColumn("scores", array_compact("aromas.score")).selectExpr(
        "file_id",
        "line_no",
        "Sample_Name AS sample_name",
        "try_divide(aggregate(scores, 0D, (sum, score) -> sum + score), size(scores)) / 100 AS aroma_compounds_ratio",
        "array_max(scores) * 0.008 AS essential_oil_yield",
        "Leaf_Thickness / 100 AS health_score",
        f"array_join(slice({ranked_aromas_sql}, 1, 3).note, ', ') AS flavor_profile",
    )


def lab_measurements(files: DataFrame) -> DataFrame:
    """Unpivot the leaf-trait and gas-exchange sheets into one row per non-null measurement."""

    def unpivot_sheets(folder: str) -> DataFrame:
        fields, measures = LAB_SHEETS[folder]
        schema = {"sample": "string"} | dict.fromkeys(fields, "double")
        samples = read_by_name(files.filter(col("folder") == folder), schema)
        stack_args = ", ".join(
            f"'{measure}', {expr}" for measure, expr in measures.items()
        )
        return samples.selectExpr(
            "*", f"stack({len(measures)}, {stack_args}) AS (measure, measure_value)"
        ).selectExpr(
            "file_id",
            "line_no",
            "measure",
            "folder",
            "sample AS sample_id",
            "measure_value",
        )

    return reduce(DataFrame.union, map(unpivot_sheets, LAB_SHEETS)).filter(
        "measure_value IS NOT NULL"
    )


def summarize_trials(plant_files: DataFrame, setup_files: DataFrame) -> DataFrame:
    """Aggregate plant counts and mean harvest weights by container and crop, and join each container's first setup."""
    trials = (
        read_by_name(plant_files, TRIAL_PLANT_SCHEMA)
        .groupBy("container", "crop")
        .agg(
            *alias_columns(
                crop_cycle_days="count(DISTINCT date)",
                plant_count="count(DISTINCT plant)",
                fresh_weight_g="avg(harvest_fresh_mass_g)",
                dry_weight_g="avg(harvest_dry_mass_g)",
                experiment_date=F.min(cast_text("date", "date")),
            )
        )
    )
    setups = (
        read_by_name(setup_files, TRIAL_SETUP_SCHEMA)
        .groupBy("container")
        .agg(
            F.expr("min_by(struct(bay, res_design), struct(file_id, line_no)) AS setup")
        )
    )
    return lookup_join(trials, setups, ["container"]).select(*trials.columns, "setup.*")


@job
def sensory_panel_import(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Import tasting-panel sheets into the ``sensory_profiles`` table."""
    profiles = build_tasting_profiles(read_dropped_files(spark, data_dir, "sensory"))
    return Output(spark, output_dir).store("sensory_profiles", profiles)


@job
def lab_measurement_import(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Import leaf-trait and gas-exchange sheets into the ``lab_measurements`` table."""
    measurements = lab_measurements(read_dropped_files(spark, data_dir, *LAB_SHEETS))
    return Output(spark, output_dir).store("lab_measurements", measurements)


@job
def trial_summary_seed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Summarise the manually measured growing trials into the ``experiments`` table."""
    plants, setups = (
        read_dropped_files(spark, data_dir, folder)
        for folder in ("trial_plants", "trial_meta")
    )
    return Output(spark, output_dir).store(
        "experiments", summarize_trials(plants, setups)
    )

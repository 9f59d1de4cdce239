"""Train models that predict days to harvest from current conditions or from a batch's recent reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from leafstack.functions.basics import days_between, alias_columns
from leafstack.jobs import job
from leafstack.operators.joins import lookup_join
from leafstack.operators.scans import PrecedingValues
from leafstack.operators.series import Series
from leafstack.operators.trailing import TrailingMeans
from leafstack.plans.learning.forests import NUM_TREES, train_regression
from leafstack.sinks.output import Output
from leafstack.sources.tables import read_table

DEPTHS = (5, 7)
CONDITION_FEATURES = (
    "air_temp_internal",
    "light_intensity_ppfd",
    "nutrient_solution_ec",
    "days_since_planting",
)
SEQUENCE_COLUMNS = (
    "fresh_biomass_est",
    "nutrient_solution_ec",
    "vapor_pressure_deficit",
    "light_intensity_ppfd",
    "air_temp_internal",
)
SEQUENCE_LENGTH = 14


def label_pre_harvest_reports(
    reports: DataFrame, harvests: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each harvested batch's reports up to its first harvest, labelled with ``days_to_harvest``."""
    first_harvests = harvests.groupBy("batch_id").agg(
        F.min("harvested_at").alias("first_cut")
    )
    return (
        lookup_join(reports, first_harvests, ["batch_id"], how="inner")
        .filter("event_ts <= first_cut")
        .withColumn("days_to_harvest", days_between("event_ts", "first_cut"))
        .select("record_id", "batch_id", "event_ts", *features, "days_to_harvest")
    )


def condition_examples(telemetry: DataFrame, harvests: DataFrame) -> DataFrame:
    """Label the valid pre-harvest reports and add the batch's trailing 24-hour mean temperature."""
    reports = label_pre_harvest_reports(
        telemetry.filter("data_integrity_flag = 0"), harvests, CONDITION_FEATURES
    )
    trailing_mean = TrailingMeans("air_temp_internal", {"temp_mean_24h": 24 * 3600})
    return Series(["batch_id"], ["event_ts", "record_id"], like=telemetry).scan(
        reports, trailing_mean
    )


def growth_sequences(
    telemetry: DataFrame, harvests: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build ``feature_steps`` for each complete report from the preceding ``length`` reports, oldest first."""
    if length < 1:
        raise ValueError("A sequence needs at least one step.")
    reports = label_pre_harvest_reports(
        telemetry.dropna(subset=list(SEQUENCE_COLUMNS)), harvests, SEQUENCE_COLUMNS
    )
    return (
        Series(["batch_id"], ["event_ts", "record_id"], like=telemetry)
        .scan(
            reports,
            PrecedingValues(
                "feature_steps", f"array({', '.join(SEQUENCE_COLUMNS)})", length
            ),
        )
        .filter("feature_steps[0] IS NOT NULL")
        .select("record_id", "batch_id", "feature_steps", "days_to_harvest")
    )


def build_sequence_features(length: int) -> dict[str, str]:
    """Return SQL expressions for the sequence features: the mean of each column and the biomass increase."""
    means = {
        f"mean_{name}": f"({' + '.join(f'feature_steps[{step}][{index}]' for step in range(length))}) / {length}"
        for index, name in enumerate(SEQUENCE_COLUMNS)
    }
    return means | {
        "biomass_rise": f"feature_steps[{length - 1}][0] - feature_steps[0][0]"
    }


def _train(
    output: Output,
    name: str,
    examples: DataFrame,
    features: Sequence[str],
    depths: Sequence[int],
    trees: int,
) -> DataFrame:
    labelled = examples.select("record_id", "batch_id", "days_to_harvest", *features)
    predicted, _ = train_regression(
        output,
        name,
        labelled,
        features,
        "days_to_harvest",
        "predicted_days",
        depths,
        trees,
    )
    return predicted.select(
        "record_id", "batch_id", "days_to_harvest", "is_test", "predicted_days"
    )


@job
def days_to_harvest_training(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    depths: Sequence[int] = DEPTHS,
    trees: int = NUM_TREES,
) -> DataFrame:
    """Train a days-to-harvest model on batch age and current conditions, and save it with a report."""
    examples = condition_examples(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "harvests"),
    )
    features = [*CONDITION_FEATURES, "temp_mean_24h"]
    return _train(
        Output(spark, output_dir),
        "days_to_harvest_model",
        examples,
        features,
        depths,
        trees,
    )


@job
def growth_sequence_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Write a training set of sliding-window report sequences labelled with days to harvest.

    Features are not scaled. The ``growth_sequences`` report records each feature's mean and standard deviation.
    """
    output = Output(spark, output_dir)
    telemetry, harvests = (
        read_table(spark, data_dir, name) for name in ("telemetry", "harvests")
    )
    sequences = output.store(
        "growth_sequences", growth_sequences(telemetry, harvests, length)
    )
    stat_exprs = {
        name: f"struct(avg(step[{index}]) AS mean, stddev_pop(step[{index}]) AS std)"
        for index, name in enumerate(SEQUENCE_COLUMNS)
    }
    feature_stats = (
        sequences.select(explode("feature_steps").alias("step"))
        .select(*alias_columns(**stat_exprs))
        .first()
    )
    output.report(
        "growth_sequences",
        {"length": length, "features": feature_stats.asDict(recursive=True)},
    )
    return sequences


@job
def harvest_sequence_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    length: int = SEQUENCE_LENGTH,
    depths: Sequence[int] = DEPTHS,
    trees: int = NUM_TREES,
) -> DataFrame:
    """Train a days-to-harvest model using only a batch's recent reports, and save it with a report."""
    telemetry, harvests = (
        read_table(spark, data_dir, name) for name in ("telemetry", "harvests")
    )
    sequences = growth_sequences(telemetry, harvests, length)
    features = build_sequence_features(length)
    examples = sequences.select("*", *alias_columns(**features))
    return _train(
        Output(spark, output_dir),
        "harvest_sequence_model",
        examples,
        list(features),
        depths,
        trees,
    )

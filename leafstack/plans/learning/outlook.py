"""Predict each batch's final quality grade probabilities from its growing conditions to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit

from leafstack.functions.basics import (
    first_match,
    alias_columns,
    round_for_comparison,
    year_month,
)
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise
from leafstack.operators.picking import resolve_as_of
from leafstack.plans.learning import forests
from leafstack.plans.learning.quality import (
    PROBABILITY_COLUMNS,
    compute_batch_grades,
    encode_grade_label,
    predict_grades,
)
from leafstack.sinks.output import Output
from leafstack.sources.tables import read_table

FEATURES = {
    "temp_mean": "avg(air_temp_internal)",
    "temp_stddev": "stddev_pop(air_temp_internal)",
    "vpd_mean": "avg(vapor_pressure_deficit)",
    "dli_mean": "avg(light_dli_accumulated)",
    "dli_peak": "max(light_dli_accumulated)",
    "ec_mean": "avg(nutrient_solution_ec)",
}
# Minimum batch age in days for each growth stage.
STAGE_START_DAYS = {"harvest_ready": 28, "vegetative": 7}


def build_batch_profiles(telemetry: DataFrame) -> DataFrame:
    """Aggregate valid reports into one row per batch with its features, ``age_stage`` and ``last_seen``."""
    age = F.max("days_since_planting")
    stages = [
        *((age >= start, stage) for stage, start in STAGE_START_DAYS.items()),
        (isnotnull(age), "germination"),
    ]
    features = {
        name: round_for_comparison(expr(aggregate))
        for name, aggregate in FEATURES.items()
    }
    valid = telemetry.filter("data_integrity_flag = 0 AND batch_id IS NOT NULL")
    return valid.groupBy("batch_id").agg(
        *alias_columns(
            age_stage=first_match(stages), last_seen="max(event_ts)", **features
        )
    )


@job
def batch_grade_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    depth: int = 7,
    trees: int = forests.NUM_TREES
) -> DataFrame:
    """Predict grade probabilities for every batch, growing or harvested, and log the most likely grade.

    Batches are hashed by ID into three folds, each scored by a forest trained on the other two, so a batch's own
    harvest never leaks into its prediction. Without training data, all grades are equally likely.
    """
    telemetry, harvests = (
        read_table(spark, data_dir, name) for name in ("telemetry", "harvests")
    )
    batches = build_batch_profiles(telemetry).join(
        compute_batch_grades(harvests), "batch_id", "left"
    )
    batches = materialise(batches.withColumn("fold", forests.assign_hash_fold()))
    training = batches.filter("quality_grade IS NOT NULL").withColumn(
        "weight", lit(1.0)
    )
    forest = forests.fit_forest(
        training,
        list(FEATURES),
        encode_grade_label(),
        [depth],
        trees,
        classify=True,
        per_fold=True,
    )
    models = {fold: forest and forest.without_fold.get(fold) for fold in forests.FOLDS}
    predicted = materialise(
        forests.apply_models_by_fold(batches, models, predict_grades)
    )

    as_of = lit(resolve_as_of(batches, "last_seen"))
    prediction_cols = ["predicted_grade", "confidence"]
    log_df = predicted.select(
        "batch_id",
        *prediction_cols,
        *alias_columns(classified_at=as_of, year_month=year_month(as_of))
    )
    Output(spark, output_dir).table(
        "batch_classifications", partition_by="year_month"
    ).append(log_df)
    return predicted.select(
        "batch_id", "age_stage", "quality_grade", *PROBABILITY_COLUMNS, *prediction_cols
    )

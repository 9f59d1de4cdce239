"""Train the quality model, which predicts a batch's final grade from the conditions in a single report."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, get, greatest, lit, xxhash64

from leafstack.functions.basics import (
    first_match,
    alias_columns,
    round_for_comparison,
    translate,
)
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise
from leafstack.operators.joins import lookup_join
from leafstack.operators.scans import RunningAggregates, total
from leafstack.operators.series import Series
from leafstack.plans.learning.forests import (
    NUM_TREES,
    compute_confusion_counts,
    fit_forest,
    macro_f1,
    publish,
    split_by_batch,
)
from leafstack.sinks.output import Output
from leafstack.sources.tables import read_table
from leafstack.vocabulary import QUALITY_GRADES

MODEL_NAME = "quality_model"
DEPTHS = (5, 8)
FEATURES = (
    "air_temp_internal",
    "vapor_pressure_deficit",
    "light_dli_accumulated",
    "nutrient_solution_ec",
    "days_since_planting",
)
# Minimum mean tray score for each grade; lower scores are graded REJECT.
GRADE_THRESHOLDS = {"PREMIUM": 80, "STANDARD": 60}
PROBABILITY_COLUMNS = {f"p_{grade.lower()}": grade for grade in QUALITY_GRADES}


def compute_batch_grades(harvests: DataFrame) -> DataFrame:
    """Derive each scored batch's ``quality_grade`` from its mean quality score at harvest."""
    score = round_for_comparison(avg("quality_score"))
    grade = first_match(
        ((score >= threshold, name) for name, threshold in GRADE_THRESHOLDS.items()),
        "REJECT",
    )
    return (
        harvests.filter("quality_score IS NOT NULL")
        .groupBy("batch_id")
        .agg(grade.alias("quality_grade"))
    )


def graded_reports(telemetry: DataFrame, harvests: DataFrame) -> DataFrame:
    """Return the features of each valid report, labelled with its batch's grade."""
    reports = telemetry.filter("data_integrity_flag = 0").select(
        "record_id", "batch_id", *FEATURES
    )
    return lookup_join(
        reports, compute_batch_grades(harvests), ["batch_id"], how="inner"
    )


def compute_class_sizes(examples: DataFrame, weight: str = "1") -> dict[str, Any]:
    """Count examples per observed grade, weighted by the SQL expression ``weight``."""
    return dict(examples.groupBy("quality_grade").agg(F.sum(expr(weight))).collect())


def _lookup_by_grade(values: Mapping[str, Any]) -> Column:
    return translate(
        "quality_grade", {grade: values.get(grade, 1) for grade in QUALITY_GRADES}
    )


def class_weight(class_sizes: Mapping[str, float]) -> Column:
    """Return the class weight that gives every grade the same total weight while preserving the overall total."""
    weights = {
        grade: sum(class_sizes.values()) / (len(class_sizes) * size)
        for grade, size in class_sizes.items()
    }
    return _lookup_by_grade(weights).cast("double")


def with_oversampling_counts(
    examples: DataFrame, class_sizes: Mapping[str, int]
) -> DataFrame:
    """Add ``copies``, the number of copies of each example needed for every grade to match the majority class size.

    All examples of a grade get the same base count. The remainder is assigned to the first examples in hash
    order, so the sampling is deterministic and no example is dropped.
    """
    majority_size = max(class_sizes.values(), default=0)
    base_copies = _lookup_by_grade(
        {grade: majority_size // size for grade, size in class_sizes.items()}
    )
    remainder = _lookup_by_grade(
        {grade: majority_size % size for grade, size in class_sizes.items()}
    )
    hashed = examples.withColumn("_lot", xxhash64("record_id"))
    ranked = Series(["quality_grade"], ["_lot", "record_id"], like=hashed).scan(
        hashed, RunningAggregates(_place=total("1"))
    )
    return ranked.select(
        *examples.columns,
        (base_copies + (col("_place") <= remainder).cast("bigint")).alias("copies"),
    )


def encode_grade_label() -> Column:
    """Encode ``quality_grade`` as a zero-based class index."""
    return _lookup_by_grade(
        {grade: index for index, grade in enumerate(QUALITY_GRADES)}
    )


def predict_grades(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add per-grade probabilities, the most likely grade as ``predicted_grade`` and its probability as ``confidence``.

    Supports streaming DataFrames. If ``model`` is ``None``, all grades are equally likely.
    """
    if model is None:
        scored, probs = rows, lit([1 / len(QUALITY_GRADES)] * len(QUALITY_GRADES))
    else:
        scored, probs = model.transform(rows), vector_to_array("probability")
    prob_cols = {
        name: coalesce(get(probs, index), lit(0.0))
        for index, name in enumerate(PROBABILITY_COLUMNS)
    }
    predicted_grade = first_match(
        (col(name) == greatest(*prob_cols), grade)
        for name, grade in PROBABILITY_COLUMNS.items()
    )
    prediction_cols = {
        "predicted_grade": predicted_grade,
        "confidence": greatest(*prob_cols),
    }
    return scored.select(*rows.columns, *alias_columns(**prob_cols)).withColumns(
        prediction_cols
    )


def _apply_class_weights(
    training: DataFrame, balance: bool, class_weights: bool
) -> DataFrame:
    """Apply the requested oversampling and class weighting to the ``weight`` column.

    Oversampling through weights trains the same forest without duplicating rows.
    """
    if balance:
        with_counts = with_oversampling_counts(training, compute_class_sizes(training))
        training = materialise(
            with_counts.withColumn("weight", expr("weight * copies"))
        )
    if class_weights:
        training = training.withColumn(
            "weight",
            col("weight") * class_weight(compute_class_sizes(training, "weight")),
        )
    return training


def _evaluate_predictions(predictions: DataFrame) -> dict[str, Any]:
    confusion = compute_confusion_counts(
        predictions.filter("is_test"), "quality_grade", "predicted_grade"
    )
    return {
        "macro_f1": macro_f1(confusion),
        "confusion_matrix": {
            actual: {
                predicted: confusion.get((actual, predicted), 0)
                for predicted in QUALITY_GRADES
            }
            for actual in QUALITY_GRADES
        },
        "class_counts": compute_class_sizes(predictions),
    }


@job
def quality_model_training(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    balance: bool = False,
    class_weights: bool = True,
    depths: Sequence[int] = DEPTHS,
    trees: int = NUM_TREES,
) -> DataFrame:
    """Train a model that predicts the final grade from one report's conditions, and save it with a report.

    ``balance`` oversamples every grade to the majority class size; ``class_weights`` gives rare grades more weight.
    ``depths`` lists the candidate tree depths. Return every example with its prediction.
    """
    telemetry, harvests = (
        read_table(spark, data_dir, name) for name in ("telemetry", "harvests")
    )
    examples, training = split_by_batch(graded_reports(telemetry, harvests))
    weighted = _apply_class_weights(training, balance, class_weights)
    forest = fit_forest(
        weighted, FEATURES, encode_grade_label(), depths, trees, classify=True
    )
    predicted = predict_grades(examples, forest.model if forest else None)
    if forest is not None:
        publish(
            Output(spark, output_dir),
            MODEL_NAME,
            forest,
            lambda: _evaluate_predictions(predicted),
        )
    return predicted.select(
        "record_id", "batch_id", "quality_grade", "is_test", "predicted_grade"
    )


@job
def quality_class_balancing(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a class-balanced quality training set, and return each report's copy count and class weight."""
    telemetry, harvests = (
        read_table(spark, data_dir, name) for name in ("telemetry", "harvests")
    )
    examples = materialise(graded_reports(telemetry, harvests))
    sizes = compute_class_sizes(examples)
    with_counts = materialise(
        with_oversampling_counts(examples, sizes).withColumn(
            "class_weight", class_weight(sizes)
        )
    )
    # Explode in two stages, in chunks of up to 1,000 copies, to avoid building one huge array for a very rare grade.
    balanced = with_counts.selectExpr(
        "*", "explode(sequence(1, copies, 1000)) AS first_copy"
    ).selectExpr(
        *examples.columns,
        "explode(sequence(first_copy, least(first_copy + 999, copies))) AS copy_no",
    )
    Output(spark, output_dir).table("balanced_quality_set").replace(balanced)
    return with_counts.select("record_id", "quality_grade", "class_weight", "copies")

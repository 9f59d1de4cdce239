"""Random forest training: select the tree depth by cross-validation, then refit on the full training set.

Labels are defined per batch, not per report, so the train/test split and the folds are grouped by batch. Every batch
has the same total training weight, regardless of how often its module reports.
"""

import itertools
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from statistics import fmean
from typing import Any, NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from leafstack.functions.basics import alias_columns, round_for_comparison
from leafstack.operators.evaluation import cached, materialise
from leafstack.operators.joins import lookup_join
from leafstack.session import run_concurrently
from leafstack.sinks.output import Output, generate_run_id

TEST_FRACTION = 0.2
FOLDS = (1, 2, 3)
NUM_TREES = 100

# Depths rank similarly regardless of forest size, so the depth search uses only this fraction of the trees.
_SEARCH_FRACTION = 0.2
_HASH_BUCKETS = 4096
_ROWS_PER_TASK = (5_000, 500_000)


class Split(NamedTuple):
    """A train/test split: all examples with ``is_test`` and ``fold``, and the training examples with ``weight``."""

    examples: DataFrame
    training: DataFrame


class FittedForest(NamedTuple):
    """A fitted pipeline from raw feature columns to ``prediction``, with its model selection metadata.

    If per-fold models were requested, ``without_fold`` maps each fold to the model trained with that fold held out.
    """

    model: PipelineModel
    details: dict[str, Any]
    without_fold: dict[int, PipelineModel]


def require_columns(rows: DataFrame, columns: Sequence[str]) -> None:
    """Fail fast with a ``ValueError`` if any required column is missing."""
    if missing := [name for name in columns if name not in rows.columns]:
        raise ValueError(f"The training input lacks the columns {missing}.")


def with_batch_weights(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` column that sums to 1 within each batch."""
    return lookup_join(
        examples,
        examples.groupBy("batch_id").agg(*alias_columns(weight="1 / count(*)")),
        ["batch_id"],
    )


def assign_hash_fold() -> Column:
    """Return a deterministic fold number derived from a hash of ``batch_id``."""
    return pmod(F.hash("batch_id"), lit(len(FOLDS))) + FOLDS[0]


def split_by_batch(examples: DataFrame) -> Split:
    """Split the examples into training and test sets by batch, and assign each training batch to a fold.

    Batch IDs are hashed into buckets, and the test cutoff is chosen from the cumulative batch counts. Unlike
    a fixed hash threshold, this meets ``TEST_FRACTION`` even when there are only a few hundred batches.
    """
    materialised = materialise(examples)
    bucket = pmod(xxhash64("batch_id"), lit(_HASH_BUCKETS))
    bucket_sizes = dict(
        materialised.groupBy(bucket).agg(count_distinct("batch_id")).collect()
    )
    cumulative_counts = list(
        itertools.accumulate(
            bucket_sizes.get(bucket_id, 0) for bucket_id in range(_HASH_BUCKETS)
        )
    )
    is_test = bucket < sum(
        count <= TEST_FRACTION * cumulative_counts[-1] for count in cumulative_counts
    )
    split_df = materialised.withColumns(
        {"is_test": is_test, "fold": when(~is_test, assign_hash_fold())}
    )
    return Split(split_df, with_batch_weights(split_df.filter(~is_test)))


def compute_confusion_counts(
    predicted: DataFrame, actual: str, guess: str, weight: str = "1"
) -> dict[tuple[Any, Any], float]:
    """Count rows per observed (actual, predicted) class pair, weighted by the SQL expression ``weight``."""
    counts = predicted.groupBy(actual, guess).agg(F.sum(expr(weight)))
    return {
        (actual_class, predicted_class): count
        for actual_class, predicted_class, count in counts.collect()
    }


def macro_f1(confusion: Mapping[tuple[Any, Any], float]) -> float | None:
    """Return the unweighted mean F1 score over the classes present in a confusion matrix."""
    classes = {label for pair in confusion for label in pair}
    scores = [
        2
        * confusion.get((label, label), 0)
        / sum(total * pair.count(label) for pair, total in confusion.items())
        for label in classes
    ]
    return sum(scores) / len(scores) if scores else None


def _compute_validation_loss(predicted: DataFrame, classify: bool) -> float:
    if classify:
        return 1 - (
            macro_f1(
                compute_confusion_counts(predicted, "label", "prediction", "weight")
            )
            or 0.0
        )
    return (
        predicted.selectExpr(
            "sqrt(sum(weight * pow(prediction - label, 2)) / sum(weight))"
        ).first()[0]
        or 0.0
    )


def fit_forest(
    training: DataFrame,
    features: Sequence[str],
    label: Column,
    depths: Sequence[int],
    trees: int = NUM_TREES,
    *,
    classify: bool = False,
    per_fold: bool = False,
) -> FittedForest | None:
    """Select the best depth by cross-validation and refit on all rows. Requires ``fold`` and ``weight`` columns.

    Class labels are zero-based, and null features are imputed with the mean. Return ``None`` if the input is empty.
    """
    spark, depths = training.sparkSession, sorted(set(depths))
    training = training.select(
        *features, "fold", "weight", label.cast("double").alias("label")
    )
    mean_aggs = (
        coalesce(round_for_comparison(avg(name)), lit(0.0))
        for name in ("label", *features)
    )
    summary = training.select(
        F.count("*"), collect_set("fold"), F.min("label"), F.max("label"), *mean_aggs
    )
    row_count, folds, min_label, max_label, mean_label, *feature_means = summary.first()
    if row_count == 0:
        return None
    folds = sorted(folds) if len(folds) > 1 else []
    fill_values = dict(zip(features, feature_means, strict=True))
    preprocessing = _build_preprocessing_stages(fill_values)
    # Centre regression labels so that a tree with an empty bootstrap sample predicts the mean label.
    label_offset = 0.0 if classify else mean_label
    prediction_sql = (
        f"least(greatest(vote + {label_offset!r}D, {min_label!r}D), {max_label!r}D)"
    )
    postprocessor = SQLTransformer(
        statement=f"SELECT *, {prediction_sql} AS prediction FROM __THIS__"
    )
    estimator_cls: Callable[..., Any] = (
        RandomForestClassifier if classify else RandomForestRegressor
    )
    params = {
        "featureSubsetStrategy": "0.6",
        "minWeightFractionPerNode": 0.001,
        "seed": 0,
    }

    # Deterministic partitioning and row order make the bootstrap samples, and therefore the model, reproducible.
    min_rows, max_rows = _ROWS_PER_TASK
    num_partitions = max(
        min(row_count // min_rows, spark.sparkContext.defaultParallelism),
        row_count // max_rows + 1,
    )
    partitioned = training.repartition(
        num_partitions, *training.columns
    ).sortWithinPartitions(*training.columns)
    prepared = PipelineModel(preprocessing).transform(partitioned)
    with cached(
        prepared.select(
            "features", "fold", "weight", (col("label") - label_offset).alias("label")
        )
    ) as rows:

        def fit(depth: int, num_trees: int, holdout_fold: int | None) -> Transformer:
            estimator = estimator_cls(
                maxDepth=depth,
                numTrees=num_trees,
                weightCol="weight",
                predictionCol="vote",
                **params,
            )
            return estimator.fit(rows.filter(~col("fold").eqNullSafe(holdout_fold)))

        def validate(depth: int, fold: int) -> float:
            scored = fit(
                depth, max(round(trees * _SEARCH_FRACTION), 1), fold
            ).transform(rows.filter(col("fold") == fold))
            return _compute_validation_loss(
                scored.withColumnRenamed("vote", "prediction"), classify
            )

        cv_results = iter(
            run_concurrently(
                spark,
                [partial(validate, depth, fold) for depth in depths for fold in folds],
            )
        )
        losses = {depth: {fold: next(cv_results) for fold in folds} for depth in depths}
        best_depth = min(depths, key=lambda depth: fmean(losses[depth].values() or [0]))
        holdout_folds = [None, *(folds if per_fold else [])]
        forests = run_concurrently(
            spark, [partial(fit, best_depth, trees, fold) for fold in holdout_folds]
        )

    model, *fold_models = (
        PipelineModel([*preprocessing, forest, postprocessor]) for forest in forests
    )
    details = {
        "settings": params | {"maxDepth": best_depth, "numTrees": trees},
        "rows_fitted": row_count,
        "validation_loss_by_depth_and_fold": losses,
        "values_for_null": fill_values,
        "feature_importances": dict(
            zip(features, forests[0].featureImportances.toArray().tolist(), strict=True)
        ),
    }
    return FittedForest(
        model, details, dict(zip(holdout_folds[1:], fold_models, strict=True))
    )


def _build_preprocessing_stages(fill_values: Mapping[str, float]) -> list[Transformer]:
    impute_sql = ", ".join(
        f"coalesce(double({name}), {value!r}D) AS {name}_filled"
        for name, value in fill_values.items()
    )
    assembler = VectorAssembler(
        inputCols=[f"{name}_filled" for name in fill_values], outputCol="features"
    )
    return [
        SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
        assembler,
    ]


def apply_models_by_fold(
    rows: DataFrame,
    models: Mapping[int | None, PipelineModel | None],
    predict_fn: Callable[[DataFrame, PipelineModel | None], DataFrame],
) -> DataFrame:
    """Score each fold with its model and union the results. A ``None`` key matches rows with a null ``fold``."""
    scored_folds = (
        predict_fn(rows.filter(col("fold").eqNullSafe(fold)), model)
        for fold, model in models.items()
    )
    return reduce(DataFrame.unionByName, scored_folds)


def predict(rows: DataFrame, model: PipelineModel | None, name: str) -> DataFrame:
    """Add the model's prediction as column ``name``, or null if no model could be trained."""
    if model is None:
        return rows.withColumn(name, lit(None).cast("double"))
    return model.transform(rows).select(*rows.columns, col("prediction").alias(name))


def regression_errors(
    predicted: DataFrame, actual: str, guess: str
) -> dict[str, dict[str, float]]:
    """Compute the row count, MAE, RMSE and R-squared for the training and test sets."""
    split_sql = "if(is_test, 'test', 'training')"
    metrics = {
        "rows": "count(*)",
        "mae": f"avg(abs({guess} - {actual}))",
        "rmse": f"sqrt(avg(pow({guess} - {actual}, 2)))",
        "r2": f"1 - try_divide(avg(pow({guess} - {actual}, 2)), var_pop({actual}))",
    }
    metrics_by_split = predicted.groupBy(*alias_columns(part=split_sql)).agg(
        *alias_columns(**metrics)
    )
    return {
        row.part: {name: row[name] for name in metrics}
        for row in metrics_by_split.collect()
    }


def publish(
    output: Output,
    name: str,
    forest: FittedForest,
    evaluate: Callable[[], dict[str, Any]],
) -> None:
    """Save the model as a new version, which becomes current once its report has been written."""
    version = generate_run_id()
    path = model_path(output, name, version)
    _, metrics = run_concurrently(
        output.spark, [partial(forest.model.save, path), evaluate]
    )
    output.report(
        name,
        {"model_version": version, "model_path": path, **metrics, **forest.details},
    )


def model_path(output: Output, name: str, version: str) -> str:
    """Return the storage path of a model version."""
    return f"{output.folder}/models/{name}/{version}"


def current_version(output: Output, name: str) -> str | None:
    """Return the latest published version of a model, or ``None`` if there is none."""
    report = output.latest_report(name)
    return report["model_version"] if report else None


def train_regression(
    output: Output,
    name: str,
    examples: DataFrame,
    features: Sequence[str],
    actual: str,
    guess: str,
    depths: Sequence[int],
    trees: int = NUM_TREES,
) -> tuple[DataFrame, PipelineModel | None]:
    """Split the examples, then fit, evaluate and publish a regression model.

    Return the examples with ``is_test`` and the prediction column named by ``guess``, along with the model.
    """
    require_columns(examples, ["batch_id", actual, *features])
    split = split_by_batch(examples)
    forest = fit_forest(split.training, features, col(actual), depths, trees)
    if forest is None:
        return predict(split.examples, None, guess), None
    predicted = predict(split.examples, forest.model, guess)
    publish(output, name, forest, partial(regression_errors, predicted, actual, guess))
    return predicted, forest.model

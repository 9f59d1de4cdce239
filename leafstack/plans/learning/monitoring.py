"""Monitor deployed models: track training metrics over time and compare predictions with actual harvests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from leafstack.functions.aggregates import last_non_null_aggs
from leafstack.functions.basics import alias_columns
from leafstack.functions.parsing import parse_json_number
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise
from leafstack.operators.joins import null_safe_lookup_join, lookup_join
from leafstack.plans.agronomy.studies import batch_yields
from leafstack.sources.json_text import documents, build_string_schema
from leafstack.sources.tables import read_dropped_files, read_table

METRICS = ("accuracy", "f1", "rmse", "r2")
CRITICAL_METRICS = ("accuracy", "rmse", "r2")
METRIC_TOLERANCE = 0.05

_NUMERIC_FIELDS = (*METRICS, "training_samples")
RUN_SCHEMA = build_string_schema("model_name", "model_version", *_NUMERIC_FIELDS)
_MODEL_KEYS = ("model_name", "model_version")
_RUN_ORDER = "landed_at, file_id"


def parse_training_runs(files: DataFrame) -> DataFrame:
    """Parse JSON metrics files into one row per training run, skipping files without a model name."""
    runs = documents(files, "file_text", RUN_SCHEMA).filter(
        "doc.model_name IS NOT NULL"
    )
    numeric_columns = alias_columns(
        **{name: parse_json_number(f"doc.{name}") for name in _NUMERIC_FIELDS}
    )
    return runs.select(
        "landed_at", "file_id", "doc.model_name", "doc.model_version", *numeric_columns
    )


def get_latest_models(runs: DataFrame) -> DataFrame:
    """Return each model's latest non-null version and metrics, and its total training sample count."""
    latest_aggs = last_non_null_aggs(
        _RUN_ORDER,
        current_version="model_version",
        current_accuracy="accuracy",
        current_r2="r2",
        current_rmse="rmse",
    )
    summary_aggs = alias_columns(
        last_training="max(landed_at)",
        total_samples_trained="try_cast(coalesce(sum(training_samples), 0) AS bigint)",
    )
    return runs.groupBy("model_name").agg(*latest_aggs, *summary_aggs)


def compute_metric_drift(
    runs: DataFrame, tolerance: float = METRIC_TOLERANCE
) -> DataFrame:
    """Compute each metric's relative drift between a model's first and latest runs, and flag models to retrain."""
    agg_args = f"struct({', '.join(METRICS)}), struct({_RUN_ORDER})"
    stack_args = ", ".join(
        f"'{name}', baseline.{name}, latest.{name}" for name in METRICS
    )
    has_critical_drift = col("drifted") & col("metric").isin(*CRITICAL_METRICS)
    return (
        runs.groupBy("model_name")
        .agg(
            *alias_columns(baseline=f"min_by({agg_args})", latest=f"max_by({agg_args})")
        )
        .selectExpr(
            "model_name",
            f"stack({len(METRICS)}, {stack_args}) AS (metric, baseline_value, current_value)",
        )
        .dropna()
        .withColumn(
            "drift",
            expr("try_divide(abs(current_value - baseline_value), baseline_value)"),
        )
        .selectExpr(
            "*",
            f"(round(drift, 9) > {tolerance}) IS TRUE AS drifted",
            f"metric = 'accuracy' AND round(baseline_value - current_value, 9) > {tolerance} AS accuracy_dropped",
        )
        .withColumn(
            "retrain", F.max(has_critical_drift).over(Window.partitionBy("model_name"))
        )
    )


def _select_yield_predictions(predictions: DataFrame) -> DataFrame:
    yield_predictions = predictions.filter(
        "prediction_type = 'yield_g' AND prediction_value IS NOT NULL"
    )
    return yield_predictions.select(
        "prediction_id", *_MODEL_KEYS, "batch_id", "prediction_value", "confidence"
    ).distinct()


def join_predictions_to_actuals(
    predictions: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Join deduplicated yield predictions to ``actuals`` on ``batch_id`` and add the signed ``error``."""
    joined = lookup_join(
        _select_yield_predictions(predictions), actuals, ["batch_id"], how="inner"
    )
    return joined.withColumn("error", expr("prediction_value - yield_g"))


def compute_yield_errors(predictions: DataFrame, harvests: DataFrame) -> DataFrame:
    """Compute error metrics per model version on harvested batches. Relative error is null for zero yields."""
    metrics = alias_columns(
        pairs="count(*)",
        confident_pairs="count_if(confidence > 0.75)",
        mae="avg(abs(error))",
        rmse="sqrt(avg(error * error))",
        bias="avg(error)",
        r2="if(round(max(yield_g) - min(yield_g), 9) = 0, 0, 1 - avg(error * error) / var_pop(yield_g))",
        mape_pct="100 * avg(relative_error)",
        within_15_pct="100 * avg(int(relative_error <= 0.15))",
    )
    return (
        join_predictions_to_actuals(predictions, batch_yields(harvests))
        .withColumn("relative_error", expr("round(abs(try_divide(error, yield_g)), 9)"))
        .groupBy(*_MODEL_KEYS)
        .agg(*metrics)
        .withColumn(
            "drifted", expr("(round(mae, 9) > 5 OR round(mape_pct, 9) > 20) IS TRUE")
        )
        .selectExpr(
            "*",
            "drifted AND pairs >= 100 AS retrain",
            "(round(mape_pct, 9) > 15) IS TRUE AS review",
        )
    )


def calibrate_yield_predictions(
    predictions: DataFrame, harvests: DataFrame
) -> DataFrame:
    """Subtract each model version's bias on harvested batches from its predictions that have no actual yield yet."""
    biases = materialise(
        compute_yield_errors(predictions, harvests).select(
            *_MODEL_KEYS, "pairs", "bias"
        )
    )
    joined = lookup_join(
        _select_yield_predictions(predictions), batch_yields(harvests), ["batch_id"]
    )
    return null_safe_lookup_join(
        joined.filter("yield_g IS NULL"), biases, _MODEL_KEYS
    ).selectExpr(
        "prediction_id",
        *_MODEL_KEYS,
        "batch_id",
        "prediction_value AS predicted_yield_g",
        "coalesce(pairs, 0) AS calibration_pairs",
        "greatest(prediction_value - coalesce(bias, 0), 0) AS calibrated_yield_g",
    )


@job
def yield_bias_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct yield predictions that have no actual yield yet for the bias of their model version."""
    return calibrate_yield_predictions(
        read_table(spark, data_dir, "ml_predictions"),
        read_table(spark, data_dir, "harvests"),
    )


@job
def model_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's current version, metrics and total training sample count."""
    return get_latest_models(
        parse_training_runs(read_dropped_files(spark, data_dir, "model_metrics"))
    )


@job
def model_metric_drift(
    spark: SparkSession, data_dir: str, *, tolerance: float = METRIC_TOLERANCE
) -> DataFrame:
    """Compare each model's latest training metrics with those of its first run, and flag models to retrain."""
    return compute_metric_drift(
        parse_training_runs(read_dropped_files(spark, data_dir, "model_metrics")),
        tolerance,
    )


@job
def yield_feedback_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare past yield predictions with actual harvests, and flag model versions to review or retrain."""
    return compute_yield_errors(
        read_table(spark, data_dir, "ml_predictions"),
        read_table(spark, data_dir, "harvests"),
    )

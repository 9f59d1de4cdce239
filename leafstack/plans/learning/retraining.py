"""Weekly yield model retraining: test for drift, retrain, and promote the new model only if it passes validation."""

import math
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from leafstack.functions.basics import alias_columns
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise
from leafstack.operators.joins import lookup_join
from leafstack.operators.picking import resolve_as_of
from leafstack.operators.scans import RunningAggregates, grand_total, total
from leafstack.operators.series import Series
from leafstack.plans.learning import forests, yields
from leafstack.plans.learning.monitoring import join_predictions_to_actuals
from leafstack.sinks.output import Output, generate_run_id
from leafstack.sources.tables import read_table, create_literal_df

CONDITION_FEATURES = (
    "air_temp_internal",
    "light_intensity_ppfd",
    "air_humidity",
    "co2_level_ambient",
)
RECENT_WINDOW = timedelta(days=7)
DRIFT_REPORT = "distribution_drift"
# Critical value coefficient for the two-sample Kolmogorov-Smirnov test at the 5% significance level.
_KS_CRITICAL_COEFFICIENT = 1.358

_DRIFT_RESULT_SCHEMA = """measure string, recent_count bigint, baseline_count bigint, ks_statistic double, critical_value double,
    drifted boolean"""
_BATCH_RESULT_SCHEMA = """batch_id string, yield_g double, is_test boolean, fold int, predicted_g double, holdout_r2 double,
    promoted boolean"""
_REGISTRY_SCHEMA = "model_name string, model_version string, registered_at timestamp, status string, r2 double, mae double"


def summarize_batch_harvests(harvests: DataFrame) -> DataFrame:
    """Return the first harvest time (``cut``) and mean ``yield_g`` of each batch with a recorded yield."""
    aggs = alias_columns(cut="min(harvested_at)", yield_g="avg(actual_yield_g)")
    return harvests.groupBy("batch_id").agg(*aggs).filter("yield_g IS NOT NULL")


def _subtract_one_year(timestamp: datetime) -> Column:
    return lit(timestamp) - expr("INTERVAL 12 MONTHS")


def build_drift_samples(
    telemetry: DataFrame, predictions: DataFrame, harvests: DataFrame
) -> DataFrame:
    """Union valid condition readings and yield prediction errors as ``(at, measure, value)``, dropping null values."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in CONDITION_FEATURES)
    valid = telemetry.filter("data_integrity_flag = 0")
    conditions = valid.selectExpr(
        "event_ts AS at",
        f"stack({len(CONDITION_FEATURES)}, {stack_args}) AS (measure, value)",
    )
    errors = join_predictions_to_actuals(
        predictions, summarize_batch_harvests(harvests)
    ).selectExpr("cut", "'yield_error'", "round(error, 6)")
    return conditions.union(errors).filter("value IS NOT NULL")


def compute_ks_statistics(samples: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each measure's sample sizes and exact KS statistic for the last week versus the rest of the past year.

    Values are pre-aggregated into counts. Cumulative counts use :class:`Series`, so no single task sorts a whole measure.
    """
    is_recent = col("at") > as_of - RECENT_WINDOW
    count_aggs = alias_columns(
        recent=count_if(is_recent), baseline=count_if(~is_recent)
    )
    counts = materialise(
        samples.filter(col("at") > _subtract_one_year(as_of))
        .groupBy("measure", "value")
        .agg(*count_aggs)
    )
    running = RunningAggregates(
        new=total("recent"),
        old=total("baseline"),
        n=grand_total("recent"),
        m=grand_total("baseline"),
    )
    ks_aggs = alias_columns(
        n="max(n)",
        m="max(m)",
        distance="max(abs(try_divide(new, n) - try_divide(old, m)))",
    )
    return (
        Series(["measure"], ["value"], like=counts)
        .scan(counts, running)
        .groupBy("measure")
        .agg(*ks_aggs)
    )


@job
def distribution_drift_test(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Test the last week's conditions and yield errors for distribution drift against the rest of the past year.

    The result is written to the ``distribution_drift`` report, which ``weekly_retraining_cycle`` reads.
    """
    telemetry, *other_tables = (
        read_table(spark, data_dir, name)
        for name in ("telemetry", "ml_predictions", "harvests")
    )
    now = resolve_as_of(telemetry, "event_ts", as_of)
    stats = {
        row.measure: row[1:]
        for row in compute_ks_statistics(
            build_drift_samples(telemetry, *other_tables), now
        ).collect()
    }
    results = []
    for measure in (*CONDITION_FEATURES, "yield_error"):
        n, m, ks_statistic = stats.get(measure, (0, 0, None))
        threshold = (
            _KS_CRITICAL_COEFFICIENT * math.sqrt((n + m) / (n * m)) if n and m else None
        )
        results.append(
            (
                measure,
                n,
                m,
                ks_statistic,
                threshold,
                threshold is not None and ks_statistic > threshold,
            )
        )
    drifted_measures = [measure for measure, *_, has_drifted in results if has_drifted]
    Output(spark, output_dir).report(
        DRIFT_REPORT, {"as_of": now, "drifted": drifted_measures}
    )
    return create_literal_df(spark, results, _DRIFT_RESULT_SCHEMA)


def split_by_time(telemetry: DataFrame, harvests: DataFrame) -> DataFrame:
    """Return daily rows for batches first harvested in the last twelve months, split chronologically.

    The most recent 20% of batches are marked ``is_test``; the rest are assigned to folds round-robin.
    """
    recent = summarize_batch_harvests(harvests).filter(
        col("cut") > _subtract_one_year(resolve_as_of(harvests, "harvested_at"))
    )
    examples = materialise(
        yields.batch_days(telemetry, harvests).join(recent.drop("yield_g"), "batch_id")
    )
    batches = examples.select("batch_id", "cut").distinct()
    row_numbering = RunningAggregates(place=total("1"), batches=grand_total("1"))
    split_assignments = (
        Series([], ["cut", "batch_id"], like=batches)
        .scan(batches, row_numbering)
        .selectExpr("batch_id", "place", "place > batches - batches DIV 5 AS is_test")
        .selectExpr(
            "batch_id",
            "is_test",
            f"if(is_test, NULL, int((place - 1) % {len(forests.FOLDS)} + 1)) AS fold",
        )
    )
    return lookup_join(examples, materialise(split_assignments), ["batch_id"])


def _register_model(
    output: Output,
    forest: forests.FittedForest,
    r2: float | None,
    mae: float | None,
    promoted: bool,
) -> None:
    """Save and register a new model version.

    The model report is written last because scoring loads the version it references.
    """
    version = generate_run_id()
    previous_version = forests.current_version(output, yields.MODEL)
    now = datetime.now(UTC)
    path = forests.model_path(output, yields.MODEL, version)
    status = "PROMOTED" if promoted else "REJECTED"
    forest.model.save(path)
    report = {
        "model_version": version,
        "model_path": path,
        "test": {"r2": r2, "mae": mae},
        **forest.details,
    }
    output.report("yield_retraining", report | {"status": status})
    entries = [(yields.MODEL, version, now, status, r2, mae)]
    if promoted and previous_version:
        entries.append((yields.MODEL, previous_version, now, "ARCHIVED", None, None))
    output.table("model_registry").append(
        create_literal_df(output.spark, entries, _REGISTRY_SCHEMA)
    )
    if promoted:
        output.report(yields.MODEL, report)


@job
def weekly_retraining_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    only_on_drift: bool = False,
    least_r2: float = 0.92,
    depths: Sequence[int] = (4, 6, 8),
    trees: int = forests.NUM_TREES,
) -> DataFrame:
    """Retrain the yield model on the last twelve months, evaluate it on the latest harvests, and promote or reject it.

    With ``only_on_drift``, skip retraining unless the latest ``distribution_drift_test`` detected drift. Return
    each batch's mean out-of-sample prediction. Every status change is logged to ``model_registry``.
    """
    output = Output(spark, output_dir)
    if only_on_drift and not (output.latest_report(DRIFT_REPORT) or {}).get("drifted"):
        return create_literal_df(spark, [], _BATCH_RESULT_SCHEMA)
    examples = split_by_time(
        read_table(spark, data_dir, "telemetry"),
        read_table(spark, data_dir, "harvests"),
    )
    training = forests.with_batch_weights(examples.filter("NOT is_test"))
    forest = forests.fit_forest(
        training, list(yields.FEATURES), col("yield_g"), depths, trees, per_fold=True
    )
    if forest is None:
        return create_literal_df(spark, [], _BATCH_RESULT_SCHEMA)

    models = {
        fold: forest.without_fold.get(fold, forest.model)
        for fold in (None, *forests.FOLDS)
    }
    predicted = forests.apply_models_by_fold(
        examples, models, partial(forests.predict, name="guess")
    )
    per_batch = predicted.groupBy("batch_id", "yield_g", "is_test", "fold")
    batch_predictions = materialise(
        per_batch.agg(*alias_columns(predicted_g="avg(guess)"))
    )
    r2_sql = "1 - try_divide(avg(pow(predicted_g - yield_g, 2)), var_pop(yield_g))"
    metrics = [
        f"if(round(max(yield_g) - min(yield_g), 9) > 0, {r2_sql}, NULL)",
        "avg(abs(predicted_g - yield_g))",
    ]
    r2, mae = batch_predictions.filter("is_test").selectExpr(*metrics).first()
    promoted = r2 is not None and r2 > least_r2
    _register_model(output, forest, r2, mae, promoted)
    return batch_predictions.withColumns(
        {"holdout_r2": lit(r2).cast("double"), "promoted": lit(promoted)}
    )

"""Yield model: trained on daily features of harvested batches and scored on each zone's last 24 hours."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from leafstack.functions.basics import alias_columns
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise
from leafstack.operators.picking import resolve_as_of, filter_lookback
from leafstack.plans.agronomy.growth import per_logical_zone
from leafstack.plans.agronomy.studies import batch_yields
from leafstack.plans.learning.forests import (
    NUM_TREES,
    current_version,
    model_path,
    require_columns,
    train_regression,
)
from leafstack.sinks.output import Output
from leafstack.sources.tables import read_table, read_table_with_inferred_schema
from leafstack.vocabulary import LOGICAL_ZONES

MODEL = "yield_model"
DEPTHS = (4, 7)
_PANEL_SIZE = 16

# Feature name -> (aggregate function, source telemetry column).
FEATURES = {
    "temp_mean": ("avg", "air_temp_internal"),
    "par_mean": ("avg", "light_intensity_ppfd"),
    "humidity_mean": ("avg", "air_humidity"),
    "co2_mean": ("avg", "co2_level_ambient"),
    "temp_stddev": ("stddev_pop", "air_temp_internal"),
}
_AGGREGATES = {
    name: f"{agg_func}({source_col})"
    for name, (agg_func, source_col) in FEATURES.items()
}


def batch_days(
    telemetry: DataFrame,
    harvests: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Build daily features for each harvested batch, labelled with ``yield_g``. Both date bounds are inclusive."""
    valid_df = telemetry.filter("data_integrity_flag = 0")
    if start_date is not None:
        valid_df = valid_df.filter(col("event_ts") >= start_date)
    if end_date is not None:
        valid_df = valid_df.filter(col("event_ts") < end_date + timedelta(days=1))
    daily_df = valid_df.groupBy(
        "batch_id", to_date("event_ts").alias("event_date")
    ).agg(*alias_columns(**_AGGREGATES))
    return daily_df.join(batch_yields(harvests), "batch_id")


def zone_days(telemetry: DataFrame, now: datetime) -> DataFrame:
    """Build features for each zone over the last 24 hours, filling null features with 0."""
    last_day_df = filter_lookback(
        telemetry.filter(col("zone_id").isin(*LOGICAL_ZONES)),
        "event_ts",
        timedelta(days=1),
        now,
    )
    return (
        last_day_df.groupBy("farm_id", "zone_id")
        .agg(*alias_columns(**_AGGREGATES))
        .fillna(0.0, list(FEATURES))
    )


def score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_yield_g`` and a ``confidence`` that falls from 0.95 towards 0.5 as tree predictions diverge.

    Confidence is at the midpoint of that range when the standard deviation is 10% of the prediction. The standard
    deviation is estimated from a subset of the trees, while the prediction uses the full ensemble.
    """
    trees = model.stages[-2].trees[:_PANEL_SIZE]
    tree_stages = [
        tree.setFeaturesCol("features").setPredictionCol(f"tree_{i}")
        for i, tree in enumerate(trees)
    ]
    stddev_sql = f"sqrt(({' + '.join(f'pow({tree.getPredictionCol()} - vote, 2)' for tree in tree_stages)}) / {len(tree_stages)})"
    agreement_sql = (
        f"coalesce(try_divide(abs(prediction), abs(prediction) + 10 * {stddev_sql}), 1)"
    )
    scored_df = PipelineModel([*model.stages, *tree_stages]).transform(df)
    return scored_df.select(
        *df.columns,
        *alias_columns(
            predicted_yield_g="prediction", confidence=f"0.5 + 0.45 * {agreement_sql}"
        ),
    )


def _train(
    output: Output,
    examples_df: DataFrame,
    depths: Sequence[int],
    trees: int = NUM_TREES,
) -> tuple[DataFrame, PipelineModel | None]:
    return train_regression(
        output,
        MODEL,
        examples_df,
        list(FEATURES),
        "yield_g",
        "predicted_yield_g",
        depths,
        trees,
    )


@job
def yield_model_training(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
    depths: Sequence[int] = DEPTHS,
    trees: int = NUM_TREES,
) -> DataFrame:
    """Train a model to predict yield per plant from one day's growing conditions, and save it with a report.

    ``depths`` lists the candidate tree depths. Returns every example with its prediction.
    """
    required_cols = [
        "batch_id",
        "event_ts",
        "data_integrity_flag",
        *(source_col for _, source_col in FEATURES.values()),
    ]
    require_columns(
        read_table_with_inferred_schema(spark, data_dir, "telemetry"), required_cols
    )
    require_columns(
        read_table_with_inferred_schema(spark, data_dir, "harvests"),
        ["batch_id", "actual_yield_g"],
    )
    telemetry, harvests = (
        read_table(spark, data_dir, name) for name in ("telemetry", "harvests")
    )
    examples_df = batch_days(telemetry, harvests, start_date, end_date)
    predictions_df, _ = _train(Output(spark, output_dir), examples_df, depths, trees)
    return predictions_df.select(
        "batch_id", "event_date", *FEATURES, "yield_g", "is_test", "predicted_yield_g"
    )


@job
def yield_scoring_by_zone(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Predict each zone's yield from its last 24 hours and append the results to the prediction log.

    Uses the latest model saved in ``output_dir``. If none exists, one is trained and saved first.
    """
    output = Output(spark, output_dir)
    telemetry = read_table(spark, data_dir, "telemetry")
    if version := current_version(output, MODEL):
        model = PipelineModel.load(model_path(output, MODEL, version))
    else:
        _, model = _train(
            output,
            batch_days(telemetry, read_table(spark, data_dir, "harvests")),
            DEPTHS,
        )
        version = current_version(output, MODEL)
    if model is None:
        raise ValueError(
            "There is no saved yield model, and no harvested batch to learn one from."
        )

    now = resolve_as_of(telemetry, "event_ts", as_of)
    predictions_df = materialise(
        per_logical_zone(score(zone_days(telemetry, now), model))
    )
    log_df = predictions_df.withColumns(
        {"predicted_at": lit(now), "model_version": lit(version)}
    )
    output.table("yield_predictions").append(log_df)
    return predictions_df

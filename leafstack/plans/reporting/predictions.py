"""Views over the prediction log.

Retried inserts leave duplicate rows with the same ``prediction_id``. Every view filters the log to its time range
and selects the columns it needs before deduplicating.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from leafstack.functions.aggregates import last_non_null_aggs
from leafstack.functions.basics import alias_columns
from leafstack.functions.parsing import parse_json_number
from leafstack.jobs import job
from leafstack.operators.picking import resolve_as_of, filter_lookback
from leafstack.sources.json_text import with_document
from leafstack.sources.tables import read_table
from leafstack.vocabulary import QUALITY_GRADES, TARGET_WEIGHT_G

_MIN_ACCEPTABLE_YIELD_G = 0.8 * TARGET_WEIGHT_G


def get_latest_yield_predictions(
    predictions: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each batch's latest yield prediction from the last 7 days, flagged if more than 20% below target."""
    recent_df = filter_lookback(
        predictions,
        "predicted_at",
        timedelta(days=7),
        resolve_as_of(predictions, "predicted_at", as_of),
    )
    latest_aggs = last_non_null_aggs(
        "predicted_at, prediction_id",
        latest_yield_prediction="prediction_value",
        latest_confidence="confidence",
    )
    return (
        recent_df.filter("prediction_type = 'yield_g'")
        .select(
            "prediction_id",
            "predicted_at",
            "zone_id",
            "batch_id",
            "prediction_value",
            "confidence",
        )
        .distinct()
        .groupBy("zone_id", "batch_id")
        .agg(
            *alias_columns(last_prediction_time="max(predicted_at)"),
            *latest_aggs,
            *alias_columns(total_predictions="count(*)"),
        )
        .withColumn(
            "below_target",
            expr(f"(latest_yield_prediction < {_MIN_ACCEPTABLE_YIELD_G}) IS TRUE"),
        )
    )


def aggregate_grades_by_hour(
    predictions: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate quality classifications by hour over the last 24 hours."""
    recent_df = filter_lookback(
        predictions,
        "predicted_at",
        timedelta(days=1),
        resolve_as_of(predictions, "predicted_at", as_of),
    )
    aggs = alias_columns(
        **{
            f"{grade.lower()}_count": f"count_if(predicted_grade = '{grade}')"
            for grade in reversed(QUALITY_GRADES)
        },
        total_classifications="count(*)",
        premium_rate_pct="100 * count_if(predicted_grade = 'PREMIUM') / count(*)",
        avg_confidence="avg(confidence)",
    )
    return (
        recent_df.filter("prediction_type = 'quality_grade'")
        .selectExpr(
            "prediction_id",
            "date_trunc('hour', predicted_at) AS hour_start",
            "predicted_grade",
            "confidence",
        )
        .distinct()
        .groupBy("hour_start")
        .agg(*aggs)
    )


def summarize_model_activity(
    predictions: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each model's prediction count and mean temperature and humidity features over the last 24 hours."""
    now = resolve_as_of(predictions, "predicted_at", as_of)
    recent_df = filter_lookback(
        predictions, "predicted_at", timedelta(days=1), now, closed=True
    )
    feature_cols = alias_columns(
        temperature=parse_json_number("doc.temperature"),
        humidity=parse_json_number("doc.humidity"),
    )
    return (
        with_document(recent_df, "features_json", "temperature string, humidity string")
        .select("prediction_id", "model_name", *feature_cols)
        .distinct()
        .groupBy("model_name")
        .agg(
            *alias_columns(
                predictions="count(*)",
                avg_temperature="avg(temperature)",
                avg_humidity="avg(humidity)",
            )
        )
    )


@job
def latest_yield_predictions(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Report each batch's latest yield prediction from the last 7 days, flagging those well below target."""
    return get_latest_yield_predictions(
        read_table(spark, data_dir, "ml_predictions"), as_of
    )


@job
def quality_stats_hourly(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Report hourly quality grade counts and the premium rate over the last 24 hours."""
    return aggregate_grades_by_hour(
        read_table(spark, data_dir, "ml_predictions"), as_of
    )


@job
def prediction_activity(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Report prediction volume and mean feature values per model over the last 24 hours."""
    return summarize_model_activity(
        read_table(spark, data_dir, "ml_predictions"), as_of
    )

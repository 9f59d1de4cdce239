"""Low-yield and declining-quality alerts, which fire only after their condition has held for a minimum duration."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from leafstack.functions.basics import TOLERANCE, alias_columns
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise
from leafstack.operators.picking import resolve_as_of
from leafstack.operators.scans import RunningAggregates, running_max
from leafstack.operators.series import Series
from leafstack.operators.trailing import TrailingMeans
from leafstack.sources.tables import read_table

LOW_YIELD_G = 40
DECLINE_FACTOR = 0.9

_DAY_SECONDS = 24 * 3600


def flag_low_yield(predictions: DataFrame) -> DataFrame:
    """Flag whether the last logged yield prediction for each batch and timestamp is below ``LOW_YIELD_G``."""
    yields_df = predictions.filter(
        "prediction_type = 'yield_g' AND prediction_value IS NOT NULL AND batch_id IS NOT NULL"
    )
    breach_aggs = alias_columns(
        breached=f"max_by(prediction_value, prediction_id) < {LOW_YIELD_G}"
    )
    return yields_df.groupBy(
        *alias_columns(subject_id="batch_id", at="predicted_at")
    ).agg(*breach_aggs)


def flag_declining_quality(telemetry: DataFrame) -> DataFrame:
    """Flag rack timestamps where the 1-day mean of valid health scores is below ``DECLINE_FACTOR`` * the 7-day mean."""
    valid_df = telemetry.filter(
        "data_integrity_flag = 0 AND health_score IS NOT NULL AND rack_id IS NOT NULL"
    )
    scores_df = valid_df.select("rack_id", "event_ts", "record_id", "health_score")
    trailing_means = TrailingMeans(
        "health_score",
        {"day_mean": _DAY_SECONDS, "week_mean": 7 * _DAY_SECONDS},
        closed=False,
    )
    # When records share a timestamp, only the window of the highest record_id includes all of them.
    breach_aggs = alias_columns(
        breached=f"max_by({DECLINE_FACTOR} * week_mean - day_mean, record_id) > {TOLERANCE}"
    )
    means_df = Series(["rack_id"], ["event_ts", "record_id"], like=scores_df).scan(
        scores_df, trailing_means
    )
    return means_df.groupBy(*alias_columns(subject_id="rack_id", at="event_ts")).agg(
        *breach_aggs
    )


def group_breach_episodes(states_df: DataFrame) -> DataFrame:
    """Group each subject's consecutive breaches into episodes, each resolved by the next non-breaching row."""
    last_non_breach_agg = RunningAggregates(
        before=True, last_calm=running_max("if(breached, NULL, at)")
    )
    episode_aggs = alias_columns(
        started_at="min(at) FILTER (WHERE breached)",
        resolved_at="max(at) FILTER (WHERE NOT breached)",
        breaches="count_if(breached)",
    )
    episode_groups = (
        Series(["subject_id"], ["at"], like=states_df)
        .scan(states_df, last_non_breach_agg)
        .groupBy("subject_id", "last_calm")
    )
    return episode_groups.agg(*episode_aggs).filter("breaches > 0")


@job
def business_alert_episodes(
    spark: SparkSession, data_dir: str, *, hold_minutes: int = 60
) -> DataFrame:
    """Return firing and resolution times for low-yield alerts per batch and declining-quality alerts per rack.

    A state lasts until the subject's next timestamp. An unresolved breach lasts until the latest timestamp in
    its source table.
    """
    predictions, telemetry = (
        read_table(spark, data_dir, name) for name in ("ml_predictions", "telemetry")
    )

    def get_fired_alerts(
        alert_name: str, states_df: DataFrame, source_df: DataFrame, time_col: str
    ) -> DataFrame:
        return (
            group_breach_episodes(materialise(states_df))
            .withColumn("fired_at", col("started_at") + timedelta(minutes=hold_minutes))
            .filter(
                col("fired_at")
                <= coalesce("resolved_at", lit(resolve_as_of(source_df, time_col)))
            )
            .select(
                lit(alert_name).alias("alert_name"),
                "subject_id",
                "started_at",
                "fired_at",
                "resolved_at",
                "breaches",
            )
        )

    low_yield_df = get_fired_alerts(
        "YIELD_LOW", flag_low_yield(predictions), predictions, "predicted_at"
    )
    return low_yield_df.union(
        get_fired_alerts(
            "QUALITY_DECLINING",
            flag_declining_quality(telemetry),
            telemetry,
            "event_ts",
        )
    )

"""Multivariate anomaly detection on each zone's per-minute probe readings.

Each zone has one baseline profile per light regime: the mean and covariance of its per-minute measures. The score
is the Mahalanobis distance from that profile, so night temperatures under full light are flagged even though neither
value is anomalous alone. Clear outliers are excluded from training so that a long fault does not become the baseline.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_trunc,
    element_at,
    expr,
    greatest,
    isnotnull,
    last,
    lit,
    percentile_approx,
    size,
    sqrt,
    struct,
    when,
)

from leafstack.functions.basics import first_match, alias_columns
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise, with_columns_once
from leafstack.operators.joins import null_safe_lookup_join
from leafstack.plans.probes.cleaning import deduplicate_by_reading_id
from leafstack.sinks.output import Output
from leafstack.sources.tables import read_table

# Resolution of each probe type, used as a lower bound on a zone's standard deviation.
RESOLUTIONS = {
    "temperature": 0.1,
    "humidity": 0.5,
    "co2": 10.0,
    "ph": 0.02,
    "light": 5.0,
}
# Allowed deviation from each measure's typical level under normal control. In-band values are always used for training.
CONTROL_BANDS = {
    "temperature": 3.0,
    "humidity": 8.0,
    "co2": 200.0,
    "ph": 0.4,
    "light": 50.0,
}
# Chi-squared critical values (p = 0.001) for the squared distance over one to five measures.
_CHI_SQUARED_THRESHOLDS = [10.828, 13.816, 16.266, 18.467, 20.515]

DARK_THRESHOLD_PPFD = 20
# Light above or below the zone's median lit level by this factor forms a separate regime, given enough minutes of data.
LIGHT_REGIME_RATIO = 1.15
MIN_REGIME_MINUTES = 30

_ZONE_KEYS = ["farm_id", "zone_id"]
_PROFILE_KEYS = [*_ZONE_KEYS, "regime"]
_COVARIANCE_PAIRS = list(itertools.combinations_with_replacement(RESOLUTIONS, 2))


def build_minute_vectors(readings: DataFrame) -> DataFrame:
    """Pivot readings to one row per zone and observed minute, with a column for the mean of each probe type."""
    deduplicated = deduplicate_by_reading_id(
        readings, *_ZONE_KEYS, "event_ts", "sensor_type", "reading_value"
    )
    means = {
        measure: f"avg(reading_value) FILTER (WHERE sensor_type = '{measure}')"
        for measure in RESOLUTIONS
    }
    return deduplicated.groupBy(
        *_ZONE_KEYS, date_trunc("minute", "event_ts").alias("minute_start")
    ).agg(*alias_columns(**means))


def with_light_regimes(vectors: DataFrame) -> DataFrame:
    """Add a ``regime`` column (dark, dimmed, lit or boosted), forward-filled over minutes without a light reading.

    Levels with too few minutes to train on fall back to the zone's most frequent regime. Window partitions hold
    one row per minute, regardless of the number of probes in the zone.
    """
    zone_window = Window.partitionBy(*_ZONE_KEYS)
    ordered_window = zone_window.orderBy("minute_start")
    median_light = percentile_approx(
        when(col("light") >= DARK_THRESHOLD_PPFD, col("light")), 0.5
    ).over(zone_window)
    level_rules = [
        (col("light") < DARK_THRESHOLD_PPFD, "dark"),
        (col("light") < median_light / LIGHT_REGIME_RATIO, "dimmed"),
        (col("light") > median_light * LIGHT_REGIME_RATIO, "boosted"),
        (isnotnull("light"), "lit"),
    ]
    filled_level = coalesce(last("level", True).over(ordered_window), lit("lit"))
    level_count = count("*").over(Window.partitionBy(*_ZONE_KEYS, "level"))
    most_frequent_level = F.max(struct("lasting", "level")).over(zone_window)["level"]
    return (
        vectors.withColumn("level", first_match(level_rules))
        .withColumn("level", filled_level)
        .withColumn("lasting", level_count)
        .withColumn(
            "regime",
            when(col("lasting") >= MIN_REGIME_MINUTES, col("level")).otherwise(
                most_frequent_level
            ),
        )
        .drop("level", "lasting")
    )


def _compute_shortest_half_intervals(vectors: DataFrame) -> DataFrame:
    """Estimate the shortest interval containing half of the values for each zone, regime and measure.

    Unlike the interquartile range, it is robust to a fault that affects nearly half of the minutes.
    """

    def build_interval_sql(octiles: str) -> str:
        intervals = (
            f"struct({octiles}[{i + 4}] - {octiles}[{i}] AS width, {octiles}[{i}] AS low)"
            for i in range(5)
        )
        return f"least({', '.join(intervals)})"

    probabilities = [i / 8 for i in range(9)]
    percentiles = alias_columns(
        **{
            measure: percentile_approx(measure, probabilities, 1000)
            for measure in RESOLUTIONS
        }
    )
    profile_octiles = vectors.groupBy(*_PROFILE_KEYS).agg(*percentiles)
    return profile_octiles.select(
        *_PROFILE_KEYS,
        *alias_columns(
            **{
                f"half_{measure}": build_interval_sql(measure)
                for measure in RESOLUTIONS
            }
        ),
    )


def fit_zone_profiles(vectors: DataFrame) -> DataFrame:
    """Fit the means (``mean_*``) and covariances (``cov_*_*``) for each zone and regime.

    Training uses values within two widths of the shortest-half interval, or within the control band of its midpoint.
    Without the band, a zone that was very stable for half of the time would have all its slow drift flagged.
    """
    with_intervals = null_safe_lookup_join(
        vectors, _compute_shortest_half_intervals(vectors), _PROFILE_KEYS
    )

    def mask_outliers_sql(measure: str) -> str:
        midpoint = f"half_{measure}.low + half_{measure}.width / 2"
        tolerance = f"greatest(2.5 * half_{measure}.width, {CONTROL_BANDS[measure]})"
        return f"if(abs({midpoint} - {measure}) <= {tolerance}, {measure}, NULL) AS {measure}"

    def build_covariance_sql(a: str, b: str) -> str:
        if a == b:
            return f"coalesce(var_pop({a}), 0) + pow({RESOLUTIONS[a]}, 2)"
        # Centre on each measure's overall mean to keep the matrix positive definite when values are missing.
        mean_correction = (
            f"(regr_avgy({a}, {b}) - avg({a})) * (regr_avgx({a}, {b}) - avg({b}))"
        )
        cross_products = (
            f"regr_count({a}, {b}) * (covar_pop({a}, {b}) + {mean_correction})"
        )
        return f"coalesce(try_divide({cross_products}, sqrt(count({a})) * sqrt(count({b}))), 0)"

    moments = {f"mean_{measure}": f"avg({measure})" for measure in RESOLUTIONS}
    moments |= {
        f"cov_{a}_{b}": build_covariance_sql(a, b) for a, b in _COVARIANCE_PAIRS
    }
    inliers = with_intervals.selectExpr(
        *_PROFILE_KEYS, *map(mask_outliers_sql, RESOLUTIONS)
    )
    return inliers.groupBy(*_PROFILE_KEYS).agg(
        *alias_columns(minutes_learned="count(*)", **moments)
    )


def _with_squared_distance(df: DataFrame) -> DataFrame:
    """Add ``squared_distance``, the squared Mahalanobis distance over each row's non-null measures.

    Uses Gaussian elimination: each measure adds its squared standardised residual, then the remaining residuals
    and covariances are conditioned on it. A null measure gets zero precision, which marginalises it out exactly.
    """
    measures = list(RESOLUTIONS)
    df = df.selectExpr(
        "*",
        "0D AS squared_distance",
        *(f"{measure} - mean_{measure} AS rest_{measure}" for measure in measures),
    )
    for i, measure in enumerate(measures):
        remaining = measures[i + 1 :]
        precision = f"if(rest_{measure} IS NULL, 0, 1 / greatest(cov_{measure}_{measure}, pow({RESOLUTIONS[measure]}, 2)))"
        residual = f"coalesce(rest_{measure}, 0)"
        updates = {
            "squared_distance": f"squared_distance + pow({residual}, 2) * {precision}"
        }
        updates |= {
            f"rest_{a}": f"rest_{a} - cov_{measure}_{a} * {residual} * {precision}"
            for a in remaining
        }
        updates |= {
            f"cov_{a}_{b}": f"cov_{a}_{b} - cov_{measure}_{a} * cov_{measure}_{b} * {precision}"
            for a, b in itertools.combinations_with_replacement(remaining, 2)
        }
        df = df.withColumns({name: expr(update) for name, update in updates.items()})
    return df


def score_minutes(vectors: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score each minute by its distance from the zone profile, and find the measure with the largest absolute z-score.

    ``severity`` ranges from 0 to 100; values above 50 are anomalies.
    """
    z_scores_sql = ", ".join(
        f"struct(abs({measure} - mean_{measure}) / sqrt(cov_{measure}_{measure}) AS size, '{measure}' AS kind)"
        for measure in RESOLUTIONS
    )
    with_deviations = with_columns_once(
        null_safe_lookup_join(vectors, profiles, _PROFILE_KEYS),
        deviations=expr(
            f"filter(array({z_scores_sql}), deviation -> deviation.size IS NOT NULL)"
        ),
    )
    threshold = element_at(
        lit(_CHI_SQUARED_THRESHOLDS), greatest(size("deviations"), lit(1))
    )
    squared_distance = col("squared_distance")
    score_columns = alias_columns(
        anomaly_score=sqrt(squared_distance),
        severity=100 * squared_distance / (squared_distance + threshold),
        is_anomaly=squared_distance > threshold,
        leading_measure="array_max(deviations).kind",
    )
    return _with_squared_distance(with_deviations).select(
        *vectors.columns, *score_columns
    )


def with_alerts(scores: DataFrame, alert_share: float) -> DataFrame:
    """Add ``is_alert`` for each zone's most severe anomalies, capped at roughly ``alert_share`` of its minutes."""
    cutoffs = scores.groupBy(*_ZONE_KEYS).agg(
        percentile_approx("severity", 1.0 - alert_share).alias("cutoff")
    )
    with_cutoffs = null_safe_lookup_join(scores, cutoffs, _ZONE_KEYS)
    return with_cutoffs.selectExpr(
        *scores.columns, "is_anomaly AND severity >= cutoff AS is_alert"
    )


def _fit_and_score(
    readings: DataFrame, output: Output, table_prefix: str, alert_share: float
) -> DataFrame:
    if not 0 < alert_share <= 1:
        raise ValueError("alert_share must be above 0 and at most 1.")
    vectors = materialise(with_light_regimes(build_minute_vectors(readings)))
    profiles = output.store(
        f"{table_prefix}_behaviour_profiles", fit_zone_profiles(vectors)
    )
    return with_alerts(
        output.store(
            f"{table_prefix}_anomaly_scores", score_minutes(vectors, profiles)
        ),
        alert_share,
    )


@job
def learned_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    alert_share: float = 0.01,
) -> DataFrame:
    """Fit a multivariate baseline for each zone and light regime, and score every minute against it.

    Each zone's alert threshold adapts to its scores, since a bad day can produce too many anomalies to review.
    """
    readings = read_table(spark, data_dir, "sensor_readings")
    return _fit_and_score(readings, Output(spark, output_dir), "zone", alert_share)


@job
def chamber_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    alert_share: float = 0.01,
) -> DataFrame:
    """Compute per-minute anomaly scores for closed growth chambers, each with its own photoperiod and set points."""
    readings = read_table(spark, data_dir, "chamber_readings")
    return _fit_and_score(readings, Output(spark, output_dir), "chamber", alert_share)

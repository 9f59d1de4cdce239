"""Deduplication, validation, outlier detection and missing value imputation for probe readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, min_by, try_divide

from leafstack.functions.basics import TOLERANCE, all_matches
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise
from leafstack.operators.joins import lookup_join
from leafstack.operators.quantiles import values_at_positions
from leafstack.operators.scans import RunningAggregates, grand_total, last_non_null
from leafstack.operators.series import Series
from leafstack.sinks.output import Output
from leafstack.sources.tables import read_table

# Physical measurement range of each probe type. Both bounds are inclusive.
PLAUSIBLE_RANGES = {
    "temperature": (-10, 50),
    "humidity": (0, 100),
    "co2": (0, 5000),
    "ph": (0, 14),
}


def deduplicate_by_reading_id(readings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``reading_id`` with the given columns. Assumes rows with the same id are identical."""
    return readings.select("reading_id", *columns).distinct()


def deduplicate_by_probe_and_time(readings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per probe and timestamp, taking ``columns`` from the row with the lowest ``reading_id``."""
    aggs = (min_by(name, "reading_id").alias(name) for name in columns)
    return readings.groupBy("sensor_id", "event_ts").agg(*aggs)


def with_violations(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Deduplicate readings and add a ``violations`` array of failed null, range, timestamp and referential checks."""
    known_sensors_df = sensors.selectExpr("sensor_id", "true AS known_sensor")
    known_farms_df = sensors.selectExpr("farm_id", "true AS known_farm").distinct()
    joined_df = lookup_join(readings.distinct(), known_sensors_df, ["sensor_id"])
    joined_df = lookup_join(joined_df, known_farms_df, ["farm_id"])
    rules = {
        "MISSING_VALUE": "reading_value IS NULL",
        "OUT_OF_RANGE": " OR ".join(
            f"(sensor_type = '{sensor_type}' AND reading_value NOT BETWEEN {low} AND {high})"
            for sensor_type, (low, high) in PLAUSIBLE_RANGES.items()
        ),
        "FUTURE_TIME": "event_ts > received_at",
        "UNKNOWN_SENSOR": "known_sensor IS NULL",
        "UNKNOWN_FARM": "known_farm IS NULL",
    }
    violations = all_matches(
        (expr(condition), name) for name, condition in rules.items()
    )
    return joined_df.select(*readings.columns, violations.alias("violations"))


def find_iqr_outliers(readings: DataFrame) -> DataFrame:
    """Return readings more than 1.5 * IQR below Q1 or above Q3, using exact, interpolated quartiles per probe."""
    deduped_df = deduplicate_by_reading_id(
        readings.filter("reading_value IS NOT NULL"), "sensor_id", "reading_value"
    )
    order_stats_df = values_at_positions(
        deduped_df,
        ["sensor_id"],
        "reading_value",
        below_q1="(n - 1) DIV 4",
        above_q1="(n + 2) DIV 4",
        below_q3="3 * (n - 1) DIV 4",
        above_q3="3 * n DIV 4",
    )
    bounds_df = order_stats_df.selectExpr(
        "sensor_id",
        "below_q1 + (above_q1 - below_q1) * ((n - 1) % 4) / 4 AS q1",
        "below_q3 + (above_q3 - below_q3) * (3 * (n - 1) % 4) / 4 AS q3",
    ).selectExpr(
        "sensor_id",
        "q1 - 1.5 * (q3 - q1) AS lower_bound",
        "q3 + 1.5 * (q3 - q1) AS upper_bound",
    )
    joined_df = lookup_join(
        readings, materialise(bounds_df), ["sensor_id"], how="inner"
    )
    outliers_df = joined_df.filter(
        f"lower_bound - reading_value > {TOLERANCE} OR reading_value - upper_bound > {TOLERANCE}"
    )
    return deduplicate_by_reading_id(
        outliers_df, "sensor_id", "reading_value", "lower_bound", "upper_bound"
    )


def fill_missing_values(readings: DataFrame) -> DataFrame:
    """Forward-fill null values, falling back to the probe's mean. ``fill_method`` records each value's source."""
    value_col = "reading_value"
    fill_aggs = RunningAggregates(
        carried=last_non_null(value_col),
        sum=grand_total(value_col),
        count=grand_total(f"int({value_col} IS NOT NULL)"),
    )
    candidates_df = Series(["sensor_id"], ["event_ts"], like=readings).scan(
        deduplicate_by_probe_and_time(readings, value_col), fill_aggs
    )
    return candidates_df.withColumn("mean", try_divide("sum", "count")).selectExpr(
        "sensor_id",
        "event_ts",
        "coalesce(carried, mean) AS filled_value",
        """CASE WHEN reading_value IS NOT NULL THEN 'MEASURED'
                WHEN carried IS NOT NULL THEN 'CARRIED'
                WHEN mean IS NOT NULL THEN 'MEAN'
                ELSE 'NONE'
           END AS fill_method""",
    )


@job
def reading_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write readings to valid and quarantined partitions, and return the quarantined rows with their violations."""
    checked_df = with_violations(
        read_table(spark, data_dir, "sensor_readings"),
        read_table(spark, data_dir, "sensors"),
    )
    table = Output(spark, output_dir).table("checked_readings", partition_by="verdict")
    table.replace(
        checked_df.withColumn(
            "verdict", expr("if(size(violations) = 0, 'valid', 'quarantined')")
        )
    )
    return table.read(["quarantined"]).select(
        "reading_id", "sensor_id", "reading_value", "violations"
    )


@job
def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier readings per probe using the interquartile range (IQR) rule."""
    return find_iqr_outliers(read_table(spark, data_dir, "sensor_readings"))


@job
def missing_value_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing reading values from the last non-null value or the probe's mean."""
    return fill_missing_values(read_table(spark, data_dir, "sensor_readings"))

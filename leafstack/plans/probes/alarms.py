"""Alerts on probe readings: immediate high-temperature alerts and sustained threshold breach alerts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, struct, when

from leafstack.functions.basics import (
    first_match,
    alias_columns,
    seconds_between,
    translate,
)
from leafstack.jobs import job
from leafstack.operators.evaluation import materialise
from leafstack.operators.joins import lookup_join
from leafstack.operators.scans import RunningAggregates, running_max
from leafstack.operators.series import Series
from leafstack.plans.probes.cleaning import (
    deduplicate_by_probe_and_time,
    deduplicate_by_reading_id,
)
from leafstack.sources.tables import read_table


class HeatAlertLevel(NamedTuple):
    """A severity level with its inclusive temperature threshold and notification channels."""

    severity: str
    threshold: float
    channels: list[str]


class BreachRule(NamedTuple):
    """An out-of-range condition and how long it must hold before an alert fires."""

    condition: str
    hold_seconds: int
    severity: str


HEAT_ALERT_LEVELS = (
    HeatAlertLevel("critical", 32.0, ["sms", "email", "slack"]),
    HeatAlertLevel("warning", 28.0, ["email", "slack"]),
)
BREACH_RULES = {
    "temperature": BreachRule("abs(reading_value - target_value) > 5", 600, "warning"),
    "humidity": BreachRule("abs(reading_value - target_value) > 15", 600, "warning"),
    "co2": BreachRule("reading_value > 2000", 300, "critical"),
}
# A longer gap between readings ends the episode, since the breach cannot be assumed to have continued.
_MAX_GAP_SECONDS = 300
_PROBE_KEYS = ("sensor_id", "sensor_type")


def build_heat_notifications(readings: DataFrame) -> DataFrame:
    """Return one notification per high-temperature reading for each channel configured for its severity."""
    value = col("reading_value")
    high_temp_df = readings.filter(
        (col("sensor_type") == "temperature")
        & (value >= HEAT_ALERT_LEVELS[-1].threshold)
    )
    matched_level = first_match(
        (
            value >= level.threshold,
            struct(
                *(
                    lit(field_value).alias(name)
                    for name, field_value in level._asdict().items()
                )
            ),
        )
        for level in HEAT_ALERT_LEVELS
    )
    return (
        deduplicate_by_reading_id(
            high_temp_df, "sensor_id", "event_ts", "reading_value"
        )
        .withColumn("level", matched_level)
        .selectExpr(
            "reading_id",
            "explode(level.channels) AS channel",
            "sensor_id",
            "event_ts",
            "level.severity",
            "level.threshold",
            "reading_value",
        )
    )


def detect_sustained_breaches(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Find runs of consecutive out-of-range readings that last at least the hold time, and when each alert fired."""
    # Encode the sensor type as an integer so Spark deduplicates with a hash aggregate instead of a sort aggregate.
    type_codes = {sensor_type: code for code, sensor_type in enumerate(BREACH_RULES)}
    encoded_df = readings.withColumn(
        "sensor_type", translate("sensor_type", type_codes)
    )
    deduped_df = (
        deduplicate_by_probe_and_time(encoded_df, "sensor_type", "reading_value")
        .dropna()
        .withColumn("sensor_type", get(lit(list(type_codes)), "sensor_type"))
    )
    breach_sql = " OR ".join(
        f"(sensor_type = '{sensor_type}' AND {rule.condition})"
        for sensor_type, rule in BREACH_RULES.items()
    )
    flagged_df = lookup_join(
        deduped_df, sensors.select("sensor_id", "target_value"), ["sensor_id"]
    )
    flagged_df = flagged_df.withColumn("breaching", expr(f"({breach_sql}) IS TRUE"))

    last_breach = running_max("if(breaching, event_ts, NULL)")
    preceding_aggs = RunningAggregates(
        before=True, previous_at=running_max("event_ts"), breached_at=last_breach
    )
    continues_sql = f"breached_at = previous_at AND event_ts <= previous_at + INTERVAL {_MAX_GAP_SECONDS} SECONDS"
    lagged_df = Series(_PROBE_KEYS, ["event_ts"], like=readings).scan(
        flagged_df, preceding_aggs
    )
    breaches_df = materialise(
        lagged_df.filter("breaching").selectExpr(
            *deduped_df.columns, f"{continues_sql} AS continues"
        )
    )
    episode_start_agg = RunningAggregates(
        started_at=running_max("if(continues, NULL, event_ts)")
    )
    sessionized_df = Series(_PROBE_KEYS, ["event_ts"], like=breaches_df).scan(
        breaches_df, episode_start_agg
    )

    hold_seconds = translate(
        "sensor_type",
        {sensor_type: rule.hold_seconds for sensor_type, rule in BREACH_RULES.items()},
    )
    fired_at = F.min(
        when(seconds_between("started_at", "event_ts") >= hold_seconds, col("event_ts"))
    )
    return (
        sessionized_df.groupBy(*_PROBE_KEYS, "started_at")
        .agg(
            *alias_columns(
                fired_at=fired_at,
                ended_at="max(event_ts)",
                readings="count(*)",
                peak_value="max(reading_value)",
            )
        )
        .filter("fired_at IS NOT NULL")
        .withColumn(
            "severity",
            translate(
                "sensor_type",
                {
                    sensor_type: rule.severity
                    for sensor_type, rule in BREACH_RULES.items()
                },
            ),
        )
        .select(
            "sensor_id",
            "started_at",
            "fired_at",
            "ended_at",
            "sensor_type",
            "severity",
            "readings",
            "peak_value",
        )
    )


@job
def temperature_alert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out high-temperature alerts to one row per notification channel."""
    return build_heat_notifications(read_table(spark, data_dir, "sensor_readings"))


@job
def sustained_breach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for temperature, humidity or CO2 that stays out of range for the full hold time."""
    return detect_sustained_breaches(
        read_table(spark, data_dir, "sensor_readings"),
        read_table(spark, data_dir, "sensors"),
    )

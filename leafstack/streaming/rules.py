"""Threshold and safety rules evaluated on each incoming report."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from leafstack.functions.basics import all_matches, alias_columns
from leafstack.jobs import job
from leafstack.sinks.output import Output
from leafstack.sources.tables import stream_table
from leafstack.streaming.runner import (
    Transform,
    build_append_query,
    build_fan_out_query,
    run_streams,
    unchanged,
)

_ORIGIN_COLUMNS = ("record_id", "event_ts", "farm_id", "rack_id", "module_id")
_OVERHEAT_CONDITION = "air_temp_internal > 30"


class ThresholdRule(NamedTuple):
    """A threshold condition and the points it adds to the urgency score."""

    code: str
    condition: str
    points: int


class SafetyRule(NamedTuple):
    """A hazard condition and the device command to send immediately when it is met."""

    reason: str
    condition: str
    device: str
    command: str


# A nitrogen value of exactly 0 indicates a missing sensor reading.
THRESHOLD_RULES = (
    ThresholdRule("N_LOW", "nutrient_n_total < 100 AND nutrient_n_total != 0", 50),
    ThresholdRule("N_HIGH", "nutrient_n_total > 200", 20),
    ThresholdRule("HEAT", "air_temp_internal > 28", 80),
)
SAFETY_RULES = (
    SafetyRule("FLOOD_DETECTED", "leak_detection_status = 1", "pump_main", "OFF"),
    SafetyRule("MANUAL_EMERGENCY", "emergency_stop_status = 1", "power_24v", "CUT"),
    SafetyRule("OVER_PRESSURE", "irrigation_line_pressure > 5", "valve_relief", "OPEN"),
)


def assess_urgency(telemetry: DataFrame) -> DataFrame:
    """Return each report's threshold violations and an urgency score from 0 to 100."""
    alert_codes = all_matches(
        (expr(rule.condition), rule.code) for rule in THRESHOLD_RULES
    )
    score_sql = " + ".join(
        f"if({rule.condition}, {rule.points}, 0)" for rule in THRESHOLD_RULES
    )
    return telemetry.withColumn("alert_codes", alert_codes).selectExpr(
        "record_id",
        "if(size(alert_codes) > 0, 'ACTIVE', 'NORMAL') AS alert_status",
        "alert_codes",
        f"least({score_sql}, 100) AS urgency",
        f"({_OVERHEAT_CONDITION}) IS TRUE AS overheat",
    )


def detect_overheating(telemetry: DataFrame) -> DataFrame:
    """Return an alert record for each report above 30 degrees Celsius. This is the default detector."""
    return telemetry.filter(_OVERHEAT_CONDITION).selectExpr(
        *_ORIGIN_COLUMNS, "'OVERHEAT' AS alert_type", "air_temp_internal AS value"
    )


@job
def threshold_urgency_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    detector: Transform = detect_overheating,
) -> DataFrame:
    """Score incoming reports against the nitrogen and temperature thresholds, and publish detector alerts.

    ``detector`` is any function that transforms a telemetry stream into an alert stream. It runs as a separate
    query, so it reads only the columns it needs and a slow detector does not block urgency scoring.
    """
    output = Output(spark, output_dir)
    urgency_table = output.table("report_urgency")
    reports = stream_table(spark, data_dir, "telemetry")
    alerts_table = output.table("detector_alerts", file_format="json")
    run_streams(
        output,
        build_append_query(assess_urgency(reports), urgency_table),
        build_append_query(detector(reports), alerts_table),
    )
    return urgency_table.read()


def safety_incidents(telemetry: DataFrame) -> DataFrame:
    """Return one critical incident per report that violates a safety rule, listing all reasons in ``triggers``."""
    violations = telemetry.filter(
        " OR ".join(f"({rule.condition})" for rule in SAFETY_RULES)
    )
    triggers = all_matches((expr(rule.condition), rule.reason) for rule in SAFETY_RULES)
    return violations.select(
        *_ORIGIN_COLUMNS, *alias_columns(severity="'CRITICAL'", triggers=triggers)
    )


def safety_actions(incidents: DataFrame) -> DataFrame:
    """Explode each incident into one device command per trigger."""
    response_entries = ", ".join(
        f"'{rule.reason}', struct('{rule.device}' AS device, '{rule.command}' AS command)"
        for rule in SAFETY_RULES
    )
    return (
        incidents.withColumn("reason", explode("triggers"))
        .withColumn("response", expr(f"map({response_entries})[reason]"))
        .selectExpr(
            "record_id",
            "reason",
            "concat_ws('/', 'control', coalesce(rack_id, 'UNKNOWN'), response.device) AS control_topic",
            "response.command",
            "triggers",
        )
    )


@job
def safety_rule_actions_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Emit device commands and an incident record for floods, emergency stops and over-pressure."""
    output = Output(spark, output_dir)
    actions_table = output.table("safety_actions", file_format="json")
    routes = {
        actions_table: safety_actions,
        output.table("safety_incidents"): unchanged,
    }
    incidents = safety_incidents(stream_table(spark, data_dir, "telemetry"))
    run_streams(output, build_fan_out_query(incidents, "safety_rules", routes))
    return actions_table.read()

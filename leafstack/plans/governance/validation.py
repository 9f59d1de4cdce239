"""Telemetry data quality checks: schema validation, outliers, operating limits, completeness and latency."""

import math
import operator
from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count_if,
    expr,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.types import DoubleType

from leafstack.functions.basics import (
    all_matches,
    first_match,
    alias_columns,
    seconds_between,
    round_for_comparison,
)
from leafstack.functions.parsing import parse_iso_date, parse_iso_timestamp
from leafstack.jobs import job
from leafstack.operators.evaluation import with_columns_once
from leafstack.sinks.output import Output
from leafstack.sources.json_text import with_document
from leafstack.sources.tables import read_table, read_topic
from leafstack.vocabulary import DATA_SOURCES, REPORTED_GRADES

# Validation rules for a full telemetry message, using JSON Schema keywords.
MESSAGE_RULES = {
    "required": ["timestamp", "farm_id", "sensor_hardware_id", "data_source_type"],
    "properties": {
        "timestamp": {"type": "string", "format": "date-time"},
        "farm_id": {"type": "string", "pattern": "FARM-[A-Z]+-[0-9]+"},
        "sensor_hardware_id": {"type": "string", "pattern": "[A-Z0-9-]+"},
        "data_source_type": {"type": "string", "enum": DATA_SOURCES},
        "quality_grade_prediction": {"enum": REPORTED_GRADES},
        "data_integrity_flag": {"enum": [0, 1, 2]},
        "level_index": {"type": "integer", "minimum": 1, "maximum": 10},
        "air_temp_internal": {"type": "number", "minimum": -10, "maximum": 60},
        "air_humidity": {"type": "number", "minimum": 0, "maximum": 100},
        "co2_level_ambient": {"type": "integer", "minimum": 200, "maximum": 5000},
        "light_intensity_ppfd": {"type": "number", "minimum": 0, "maximum": 2000},
        "nutrient_solution_ec": {"type": "number", "minimum": 0, "maximum": 5},
        "water_ph": {"type": "number", "minimum": 3, "maximum": 10},
        "health_score": {"type": "number", "minimum": 0, "maximum": 1},
    },
}

# Valid ranges for the remaining measures in a record.
_ADDITIONAL_RANGES = {
    "tip_burn_risk": (0, 1),
    "risk_pest_outbreak": (0, 1),
    "module_integrity_score": (0, 1),
    "anomaly_confidence_score": (0, 1),
    "leak_detection_status": (0, 1),
    "emergency_stop_status": (0, 1),
    "data_integrity_flag": (0, 2),
    "vapor_pressure_deficit": (0, 5),
    "light_ratio_red_blue": (0, 10),
    "irrigation_line_pressure": (0, 10),
    "leaf_area_index_lai": (0, 10),
    "nutrient_fe_iron": (0, 20),
    "light_dli_accumulated": (0, 50),
    "nutrient_mg_magnesium": (0, 100),
    "water_recycled_rate": (0, 100),
    "chlorophyll_index_spad": (0, 100),
    "renewable_energy_pct": (0, 100),
    "nutrient_p_phosphorus": (0, 200),
    "nutrient_ca_calcium": (0, 300),
    "nutrient_n_total": (0, 500),
    "nutrient_k_potassium": (0, 500),
    "water_temp": (5, 35),
    "air_pressure": (900, 1100),
    "fresh_biomass_est": (0, math.inf),
    "days_since_planting": (0, math.inf),
}
# The full record schema: the message rules merged with the additional ranges.
RECORD_RULES = {
    "required": MESSAGE_RULES["required"],
    "properties": MESSAGE_RULES["properties"]
    | {
        name: MESSAGE_RULES["properties"].get(name, {"type": "number"})
        | {"minimum": low, "maximum": high}
        for name, (low, high) in _ADDITIONAL_RANGES.items()
    },
}

# The mean and standard deviation that agronomists expect of each measure.
EXPERT_PROFILE = {
    "air_temp_internal": (24.0, 3.5),
    "air_humidity": (60.0, 15.0),
    "nutrient_solution_ec": (1.8, 0.4),
    "water_ph": (6.0, 0.5),
}
# The range within which climate control should hold each measure.
OPERATING_LIMITS = {
    "air_temp_internal": (18, 28),
    "air_humidity": (50, 80),
    "co2_level_ambient": (400, 1200),
}

_FORMAT_VALIDATORS = {
    "date-time": lambda text: parse_iso_timestamp(text).isNotNull(),
    "date": lambda text: parse_iso_date(text).isNotNull(),
    "uuid": lambda text: expr(text).rlike(
        r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
    ),
}


def _value_and_type_sql(field: str) -> str:
    """Build the SQL for a struct of a field's string value and its JSON type."""
    return f"struct(string(doc.`{field}`) AS written, schema_of_variant(doc.`{field}`) AS kind) AS `{field}`"


def _find_first_violation(
    field: str, rules: Mapping[str, Any], required: bool
) -> Column:
    raw_value, json_type = (f"fields.`{field}`.{part}" for part in ("written", "kind"))
    string_value = f"if({json_type} = 'STRING', {raw_value}, NULL)"
    numeric_value = f"if({json_type} = 'STRING', NULL, try_cast({raw_value} AS double))"
    type_checks = {
        "string": f"{string_value} IS NOT NULL",
        "number": f"{numeric_value} IS NOT NULL",
        "integer": f"{numeric_value} % 1 = 0",
        "boolean": f"{json_type} = 'BOOLEAN'",
        "array": f"{json_type} LIKE 'ARRAY%'",
        "object": f"{json_type} LIKE 'OBJECT%'",
        "null": "false",
    }

    constraints = []
    if "type" in rules:
        allowed_types = (
            [rules["type"]] if isinstance(rules["type"], str) else rules["type"]
        )
        constraints.append(
            (expr(" OR ".join(type_checks[name] for name in allowed_types)), "TYPE")
        )
    if rules.get("format") in _FORMAT_VALIDATORS:
        constraints.append(
            (_FORMAT_VALIDATORS[rules["format"]](string_value), "FORMAT")
        )
    if "pattern" in rules:
        constraints.append(
            (expr(string_value).rlike(rf"\A(?:{rules['pattern']})\z"), "FORMAT")
        )
    if "enum" in rules:
        enum_strings = [choice for choice in rules["enum"] if isinstance(choice, str)]
        enum_numbers = [
            choice for choice in rules["enum"] if isinstance(choice, int | float)
        ]
        constraints.append(
            (
                expr(string_value).isin(enum_strings)
                | expr(numeric_value).isin(enum_numbers),
                "ENUM",
            )
        )
    if "minimum" in rules or "maximum" in rules:
        low = rules.get("minimum", float("-inf"))
        high = rules.get("maximum", float("inf"))
        constraints.append((expr(numeric_value).between(low, high), "RANGE"))

    null_case = (isnull(raw_value), "REQUIRED" if required else None)
    return first_match(
        [
            null_case,
            *((~condition.eqNullSafe(True), rule) for condition, rule in constraints),
        ]
    )


def with_schema_violations(
    messages: DataFrame, rules: Mapping[str, Any] = MESSAGE_RULES
) -> DataFrame:
    """Add a ``violations`` column listing the first rule violated by each invalid payload field.

    ``rules`` may use ``required``, ``type``, ``format`` (date-time, date or uuid), ``pattern`` (which must match
    the whole string), ``enum``, ``minimum`` and ``maximum``. Nulls count as missing. Fields without rules pass.
    """
    required = rules.get("required", [])
    properties = rules.get("properties", {})
    fields = list(dict.fromkeys([*properties, *required]))
    field_results = [
        struct(
            *alias_columns(
                field_name=lit(f),
                rule_name=_find_first_violation(
                    f, properties.get(f, {}), f in required
                ),
            )
        )
        for f in fields
    ]
    payload_type_violation = expr(
        "array(struct('payload' AS field_name, 'TYPE' AS rule_name))"
    )
    field_violations = F.filter(
        "verdicts", lambda result: result["rule_name"].isNotNull()
    )
    parsed = with_document(
        messages, "payload", ", ".join(f"`{field}` variant" for field in fields)
    )
    with_fields = with_columns_once(
        parsed, fields=expr(f"struct({', '.join(map(_value_and_type_sql, fields))})")
    )
    return (
        with_columns_once(with_fields, verdicts=array(*field_results))
        .withColumn(
            "violations",
            when(isnull("doc"), payload_type_violation).otherwise(field_violations),
        )
        .drop("doc", "fields", "verdicts")
    )


def flag_outliers(
    telemetry: DataFrame, profile: Mapping[str, tuple[float, float]] = EXPERT_PROFILE
) -> DataFrame:
    """Flag records with a measure more than three standard deviations from the profile mean. No rows are dropped."""
    z_scores = {
        name: F.abs((col(name) - mean) / stddev)
        for name, (mean, stddev) in profile.items()
    }
    # Rounding is slow, so apply it only to the few scores that already exceed the threshold.
    outliers = all_matches(
        ((score > 3) & (round_for_comparison(score) > 3), name)
        for name, score in z_scores.items()
    )
    return telemetry.withColumn("outlier_fields", outliers).select(
        "record_id",
        "outlier_fields",
        *alias_columns(
            max_abs_z=array_max(array(*z_scores.values())),
            anomaly_confidence_score="least(size(outlier_fields) / 2, 1)",
            data_integrity_flag="if(size(outlier_fields) > 0, 1, data_integrity_flag)",
        ),
    )


def completeness(telemetry: DataFrame) -> DataFrame:
    """Count the nulls and zeros in each measure per data source.

    Filtering to null and zero values before aggregating is far cheaper than two aggregates per measure.
    """
    measures = [
        field.name
        for field in telemetry.schema
        if isinstance(field.dataType, DoubleType)
    ]
    null_and_zero_counts = (
        telemetry.select(
            "data_source_type", posexplode(array(*measures)).alias("place", "value")
        )
        .filter("value IS NULL OR value = 0")
        .groupBy("data_source_type", "place")
        .agg(
            *alias_columns(
                null_count="count(*) - count(value)", zero_count="count(value)"
            )
        )
    )
    totals = alias_columns(
        records="count(*)",
        valid_pct="100 * count_if(data_integrity_flag = 0) / count(*)",
        avg_reliability="avg(source_reliability_score)",
    )
    return (
        telemetry.groupBy("data_source_type")
        .agg(*totals)
        .select("*", posexplode(lit(measures)).alias("place", "column_name"))
        .join(null_and_zero_counts, ["data_source_type", "place"], "left")
        .fillna(0, ["null_count", "zero_count"])
        .selectExpr(
            "data_source_type",
            "column_name",
            "records",
            "null_count",
            "zero_count",
            "100 * (records - null_count) / records AS complete_pct",
            "valid_pct",
            "avg_reliability",
        )
    )


def find_limit_breaches(
    telemetry: DataFrame, limits: Mapping[str, tuple[float, float]] = OPERATING_LIMITS
) -> DataFrame:
    """Return records with measures outside their inclusive limits. Multiple breaches suggest equipment failure."""
    out_of_range = {
        name: ~col(name).between(low, high) for name, (low, high) in limits.items()
    }
    breached = all_matches(
        (condition, name) for name, condition in out_of_range.items()
    )
    return (
        telemetry.filter(reduce(operator.or_, out_of_range.values()))
        .select(
            "record_id", "event_ts", "farm_id", "rack_id", breached.alias("breached")
        )
        .withColumn("breach_count", size("breached"))
    )


def compute_ingestion_latency(
    telemetry: DataFrame, tolerated_seconds: int
) -> DataFrame:
    """Summarise the latency from event time to ingestion, per arrival date and data source."""
    aggregations = alias_columns(
        records="count(*)",
        avg_delay_seconds="avg(delay)",
        max_delay_seconds="max(delay)",
        on_time_pct=f"100 * count_if(delay BETWEEN 0 AND {tolerated_seconds}) / count(*)",
        ahead_of_clock="count_if(delay < 0)",
    )
    with_delay = telemetry.withColumn(
        "delay", seconds_between("event_ts", "ingested_at")
    )
    return with_delay.groupBy(
        to_date("ingested_at").alias("arrival_date"), "data_source_type"
    ).agg(*aggregations)


def compute_daily_pass_rates(
    telemetry: DataFrame, rules: Mapping[str, Any], target_pct: float
) -> DataFrame:
    """Compute each farm's daily pass rate for the range checks in ``rules``. Bounds are inclusive and nulls pass."""
    out_of_range = {
        name: ~col(name).between(
            rule.get("minimum", -math.inf), rule.get("maximum", math.inf)
        )
        for name, rule in sorted(rules["properties"].items())
        if name in telemetry.columns and rule.keys() & {"minimum", "maximum"}
    }
    if not out_of_range:
        raise ValueError("The rules give no range for any column of the fact table.")
    counts = alias_columns(
        records="count(*)",
        failed_records=count_if(reduce(operator.or_, out_of_range.values())),
        **{name: count_if(condition) for name, condition in out_of_range.items()},
    )
    metrics = alias_columns(
        violations=" + ".join(out_of_range),
        violated_columns=all_matches((col(name) > 0, name) for name in out_of_range),
        pass_pct="100 * (records - failed_records) / records",
    )
    rolling_week = (
        Window.partitionBy("farm_id")
        .orderBy(unix_date("report_date"))
        .rangeBetween(-6, 0)
    )
    return (
        telemetry.groupBy("farm_id", to_date("event_ts").alias("report_date"))
        .agg(*counts)
        .select("farm_id", "report_date", "records", "failed_records", *metrics)
        .withColumns(
            {
                "meets_target": col("pass_pct") >= target_pct,
                "week_pass_pct": avg("pass_pct").over(rolling_week),
            }
        )
    )


@job
def farm_data_quality_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Mapping[str, Any] = RECORD_RULES,
    target_pct: float = 99.5,
) -> DataFrame:
    """Validate the fact table against every range in the record schema and return each farm's daily pass rate."""
    return compute_daily_pass_rates(
        read_table(spark, data_dir, "telemetry"), rules, target_pct
    )


@job
def schema_violation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rules: Mapping[str, Any] = MESSAGE_RULES,
    all_fields: bool = False,
) -> DataFrame:
    """Validate full telemetry messages, store them partitioned by validity, and list every field violation.

    ``all_fields`` applies the full record schema instead of ``rules``.
    """
    messages = read_topic(spark, data_dir, "telemetry.full")
    validated = with_schema_violations(messages, RECORD_RULES if all_fields else rules)
    table = Output(spark, output_dir).table("checked_messages", partition_by="verdict")
    table.replace(
        validated.withColumn(
            "verdict", expr("if(size(violations) = 0, 'valid', 'invalid')")
        )
    )
    return table.read(["invalid"]).selectExpr("message_id", "inline(violations)")


@job
def zscore_flagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records, flagging climate and water outliers by z-score against the expert profile."""
    return flag_outliers(read_table(spark, data_dir, "telemetry"))


@job
def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each telemetry measure and the average reliability, per data source."""
    return completeness(read_table(spark, data_dir, "telemetry"))


@job
def operating_limit_breaches(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: Mapping[str, tuple[float, float]] = OPERATING_LIMITS,
) -> DataFrame:
    """Return records with temperature, humidity or CO2 outside the operating limits, listing each breached measure."""
    return find_limit_breaches(read_table(spark, data_dir, "telemetry"), limits)


@job
def ingestion_freshness(
    spark: SparkSession, data_dir: str, *, tolerated_seconds: int = 10
) -> DataFrame:
    """Report the daily ingestion latency and on-time percentage for each data source."""
    return compute_ingestion_latency(
        read_table(spark, data_dir, "telemetry"), tolerated_seconds
    )

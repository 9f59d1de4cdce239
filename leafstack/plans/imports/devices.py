"""Normalise device messages that do not use the canonical telemetry format."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnull, when

from leafstack.functions.basics import alias_columns
from leafstack.functions.parsing import (
    parse_decimal,
    parse_iso_timestamp,
    cast_json_field,
    parse_json_number,
)
from leafstack.jobs import job
from leafstack.operators.evaluation import with_columns_once
from leafstack.sinks.output import Output
from leafstack.sources.json_text import parse_json_variant, with_document
from leafstack.sources.schemas import get_column_types
from leafstack.sources.tables import read_topic

COMPACT_SCHEMA = """
    t string, id string,
    m struct<t string, h string, c string>,
    val struct<temp string, hum string, co2 string, ppfd string, ec string, ph string>,
    meta struct<bat string>
"""

# Vendor field names for each telemetry column, in priority order. Dots denote nested fields.
VENDOR_ALIASES = {
    "event_ts": ("timestamp", "event_time", "time"),
    "farm_id": ("farmId", "farm"),
    "sensor_hardware_id": ("sensorId", "sensor_id", "hardwareId"),
    "data_source_type": ("sourceType", "source"),
    "data_integrity_flag": ("dataIntegrityFlag", "integrity_flag"),
    "air_temp_internal": (
        "airTempInternal",
        "temp_air",
        "temperature",
        "temp",
        "air_temperature",
        "metrics.t_air",
    ),
    "air_humidity": (
        "airHumidity",
        "humidity",
        "rh",
        "relative_humidity",
        "metrics.h_air",
    ),
    "water_ph": ("waterPh", "ph", "pH", "metrics.ph"),
    "nutrient_solution_ec": (
        "nutrientSolutionEc",
        "ec",
        "EC",
        "electrical_conductivity",
        "metrics.ec",
    ),
}
# Short aliases for less common columns. The camelCase form of each column name is also accepted.
_ADDITIONAL_ALIASES = {
    "parcel_id": (),
    "zone_id": ("zone",),
    "rack_id": ("rack",),
    "level_index": ("level",),
    "module_id": (),
    "vapor_pressure_deficit": ("vpd", "VPD"),
    "co2_level_ambient": ("co2", "co2_level", "carbon_dioxide"),
    "nutrient_n_total": ("nitrogen", "n_total"),
    "nutrient_p_phosphorus": ("phosphorus", "p_phosphorus"),
    "nutrient_k_potassium": ("potassium", "k_potassium"),
    "light_intensity_ppfd": ("ppfd", "PPFD", "light_intensity", "par"),
    "light_dli_accumulated": ("dli", "DLI"),
    "fresh_biomass_est": ("biomass", "fresh_weight"),
    "health_score": ("plant_health",),
    "leak_detection_status": ("leak_status",),
    "emergency_stop_status": ("e_stop",),
    "anomaly_confidence_score": ("anomaly_score",),
}
_DEFAULT_VALUES = {
    "data_source_type": "IoT",
    "data_integrity_flag": 0,
    "anomaly_confidence_score": 0.0,
}


def normalise_compact(messages: DataFrame) -> DataFrame:
    """Parse compact device messages into canonical columns, with an ``outcome`` of ``read`` or ``failed``.

    A message is either JSON with its measures under ``m`` or ``val``, or a ``temperature;sensor;date`` line.
    Messages that fail to parse retain their raw payload.
    """
    line_fields = expr(
        "if(payload NOT LIKE '{%' AND doc IS NULL, split(payload, ';'), NULL)"
    )
    parsed = with_columns_once(
        with_document(messages, "payload", COMPACT_SCHEMA), line=line_fields
    )
    climate = parsed.selectExpr(
        "*",
        "(doc IS NOT NULL OR size(line) = 3) IS TRUE AS readable",
        "coalesce(doc.m, struct(doc.val.temp AS t, doc.val.hum AS h, doc.val.co2 AS c)) AS air",
    )
    columns = alias_columns(
        event_ts=parse_iso_timestamp("coalesce(doc.t, get(line, 2))"),
        sensor_hardware_id="upper(coalesce(doc.id, get(line, 1)))",
        air_temp_internal=coalesce(
            parse_json_number("air.t"), parse_decimal("get(line, 0)")
        ),
        air_humidity=parse_json_number("air.h"),
        co2_level_ambient=cast_json_field("air.c", "int"),
        light_intensity_ppfd=parse_json_number("doc.val.ppfd"),
        nutrient_solution_ec=parse_json_number("doc.val.ec"),
        water_ph=parse_json_number("doc.val.ph"),
        ups_battery_health=parse_json_number("doc.meta.bat"),
        payload="if(readable, NULL, payload)",
        outcome="if(readable, 'read', 'failed')",
    )
    return climate.select("message_id", *columns)


def _to_camel_case(name: str) -> str:
    return re.sub("_(.)", lambda match: match[1].upper(), name)


def _first_non_null_sql(field_names: Sequence[str]) -> str:
    """Build SQL that selects the first of the given ``message`` fields that is present and not JSON null."""
    if any(set(name) & set("'\"\\") for name in field_names):
        raise ValueError(
            f"Field names cannot contain quotes or backslashes: {field_names}"
        )
    paths = [
        "$" + "".join(f'["{segment}"]' for segment in name.split("."))
        for name in field_names
    ]
    when_clauses = (
        f"WHEN try_variant_get(message, '{path}', 'string') IS NOT NULL THEN variant_get(message, '{path}')"
        for path in paths
    )
    return f"CASE {' '.join(when_clauses)} END"


def map_aliases(
    messages: DataFrame, aliases: Mapping[str, Sequence[str]] = VENDOR_ALIASES
) -> DataFrame:
    """Extract each telemetry column in ``aliases`` by its canonical name, falling back to the first alias present.

    A value that is present but cannot be parsed becomes null, since trying the next alias would mask the error.
    """
    column_types = get_column_types("telemetry")
    if unknown_columns := sorted(set(aliases) - set(column_types)):
        raise ValueError(f"Not telemetry columns: {unknown_columns}")
    json_objects = with_columns_once(
        messages, message=parse_json_variant("payload")
    ).filter("try_cast(message AS struct<>) IS NOT NULL")
    resolved = with_columns_once(
        json_objects.select("message_id", "message"),
        **{
            name: expr(_first_non_null_sql([name, *alias_names]))
            for name, alias_names in aliases.items()
        },
    )
    typed_columns = {
        name: when(isnull(name), _DEFAULT_VALUES.get(name)).otherwise(
            cast_json_field(name, column_types[name])
        )
        for name in aliases
    }
    return resolved.select("message_id", *alias_columns(**typed_columns))


@job
def device_payload_normalise(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Normalise the three compact device formats and quarantine malformed messages."""
    table = Output(spark, output_dir).table(
        "compact_device_messages", partition_by="outcome"
    )
    table.replace(normalise_compact(read_topic(spark, data_dir, "device.compact")))
    return table.read(["read"]).drop("payload", "outcome")


@job
def alias_field_mapping(
    spark: SparkSession,
    data_dir: str,
    *,
    aliases: Mapping[str, Sequence[str]] = VENDOR_ALIASES,
    all_columns: bool = False,
) -> DataFrame:
    """Map vendor-specific field names to the telemetry columns.

    ``all_columns`` adds location, light, nutrient and safety columns to those in ``aliases``.
    """
    extra = {
        name: (_to_camel_case(name), *alias_names)
        for name, alias_names in _ADDITIONAL_ALIASES.items()
        if name not in aliases
    }
    return map_aliases(
        read_topic(spark, data_dir, "device.aliased"),
        {**aliases, **(extra if all_columns else {})},
    )

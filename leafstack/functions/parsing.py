"""Strict parsers for numbers and timestamps in raw text. They return null for malformed input and never raise.

Spark's built-in casts are too lenient for device data: they accept ``NaN``, ``1d`` or `` 7 `` as numbers and
``2026`` as a timestamp. Every function here takes a column name, a field path or any other SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

_DECIMAL_PATTERN = r"r'\A[+-]?(\d+\.?\d*|\.\d+)\z'"
# JSON numbers are rendered with an exponent only from 1.0E7 up and below 0.001. Other exponents come from strings.
_JSON_NUMBER_PATTERN = (
    r"r'\A[+-]?(\d+\.?\d*|\.\d+|[1-9]\.\d+E(-[4-9]|[7-9]|-?[1-9]\d+))\z'"
)
_ISO_DATE_PATTERN = r"r'\A\d{4}-\d\d-\d\d\z'"
_ISO_TIMESTAMP_PATTERN = (
    r"r'\A\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z'"
)
_ZONE_AFTER_MINUTES_PATTERN = r"r'\A(.{16})(?=[Z+-])'"

# Epoch seconds at the start of the year 1 and at the end of the year 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def parse_decimal_sql(text: str) -> str:
    """Return the SQL for :func:`parse_decimal`, for use inside SQL lambdas."""
    return f"CASE WHEN {text} RLIKE {_DECIMAL_PATTERN} THEN double({text}) END"


def parse_decimal(text: str) -> Column:
    """Parse a plain decimal string as a double."""
    return expr(parse_decimal_sql(text))


def parse_json_number_sql(value: str) -> str:
    """Return the SQL for :func:`parse_json_number`, for use inside SQL lambdas."""
    return f"try_cast(regexp_extract(string({value}), {_JSON_NUMBER_PATTERN}, 0) AS double)"


def parse_json_number(value: str) -> Column:
    """Parse a JSON field containing a number or a plain decimal string as a double."""
    return expr(parse_json_number_sql(value))


def parse_iso_date(text: str) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return expr(
        f"CASE WHEN {text} RLIKE {_ISO_DATE_PATTERN} THEN try_cast({text} AS date) END"
    )


def parse_iso_timestamp(text: str) -> Column:
    """Parse an ISO date with optional time, fractional seconds and offset as a timestamp. No offset means UTC."""
    with_seconds = f"regexp_replace({text}, {_ZONE_AFTER_MINUTES_PATTERN}, '$1:00')"
    return expr(
        f"CASE WHEN {text} RLIKE {_ISO_TIMESTAMP_PATTERN} THEN try_cast({with_seconds} AS timestamp) END"
    )


def parse_device_timestamp(text: str, is_quoted: str) -> Column:
    """Parse a device timestamp: JSON numbers as epoch seconds, quoted digits as milliseconds, other text as ISO."""
    micros = f"try_cast({text} AS decimal(24, 6)) * if({is_quoted}, 1000, 1000000)"
    in_range = f"{micros} BETWEEN {_FIRST_SECOND}000000 AND {_LAST_SECOND}999999"
    from_epoch = expr(
        f"CASE WHEN {in_range} THEN timestamp_micros(try_cast({micros} AS bigint)) END"
    )
    return when(
        expr(rf"NOT {is_quoted} OR {text} RLIKE r'\A\d+\z'"), from_epoch
    ).otherwise(parse_iso_timestamp(text))


def cast_text(text: str, sql_type: str) -> Column:
    """Cast text to ``string``, ``timestamp``, ``date`` or a numeric type.

    Empty strings become null, and integer casts truncate.
    """
    if sql_type == "string":
        return expr(f"CASE WHEN {text} != '' THEN {text} END")
    if sql_type in ("timestamp", "date"):
        return parse_iso_timestamp(text).cast(sql_type)
    return parse_decimal(text).try_cast(sql_type)


def cast_json_field(value: str, sql_type: str) -> Column:
    """Cast a JSON field to ``string``, ``timestamp`` or a numeric type. Integer casts truncate."""
    if sql_type == "string":
        return expr(f"string({value})")
    if sql_type == "timestamp":
        return parse_iso_timestamp(f"string({value})")
    return (
        parse_json_number(value)
        if sql_type == "double"
        else parse_json_number(value).try_cast(sql_type)
    )

"""Parse JSON string columns against an explicit schema.

Unlike plain ``from_json``, this distinguishes two kinds of error: malformed JSON makes the whole document null, while
a type mismatch only makes that field null. Declare numeric measures as ``string`` and parse them with
:func:`leafstack.functions.parsing.parse_json_number`; declare a field as ``variant`` to distinguish quoted from
unquoted values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, posexplode, when

from leafstack.operators.evaluation import with_columns_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def build_string_schema(*names: str) -> str:
    """Build a flat DDL schema in which every field is a string."""
    return ", ".join(f"{name} string" for name in names)


def parse_json_variant(json_expr: str) -> Column:
    """Parse ``json_expr`` as a variant, returning null if the JSON is malformed or has trailing content."""
    # The parser silently stops after the first complete value. Wrapping it in an array forces it to reach the sentinel.
    values_expr = f"""try_cast(try_parse_json(concat('[', {json_expr}, ',"end"]')) AS array<variant>)"""
    return expr(
        f"get(filter(array({values_expr}), found -> size(found) = 2 AND string(get(found, 1)) = 'end'), 0)[0]"
    )


def with_json(df: DataFrame, name: str, json_expr: str, sql_type: str) -> DataFrame:
    """Parse ``json_expr`` as ``sql_type`` and add it as column ``name``.

    Nearly all values match the type and are parsed in one pass. The rest fall back to slower variant parsing.
    Types containing maps always use variant parsing, because ``from_json`` would keep duplicate keys.
    """
    if "map<" in sql_type:
        return with_columns_once(
            df, **{name: parse_json_variant(json_expr).try_cast(sql_type)}
        )
    wrapped_json = expr(
        f"""concat('{{"values":[', {json_expr}, ',null],"complete":true}}')"""
    )
    parse_result = from_json(
        wrapped_json,
        f"values array<{sql_type}>, complete boolean, fault string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = expr(
        "_attempt.complete AND _attempt.fault IS NULL AND size(_attempt.values) = 2"
    )
    value = when(is_valid, expr("get(_attempt.values, 0)")).otherwise(
        parse_json_variant(json_expr).try_cast(sql_type)
    )
    return with_columns_once(
        df.withColumn("_attempt", parse_result), **{name: value}
    ).drop("_attempt")


def with_document(df: DataFrame, json_expr: str, schema: str) -> DataFrame:
    """Parse ``json_expr`` into a ``doc`` struct with ``schema``, which is null unless the input is a JSON object."""
    return with_json(df, "doc", json_expr, f"struct<{schema}>")


def documents(df: DataFrame, json_expr: str, schema: str) -> DataFrame:
    """Parse ``json_expr`` into ``doc``, keeping only the rows where it is a valid JSON object."""
    return with_document(df, json_expr, schema).filter("doc IS NOT NULL")


def with_records(files: DataFrame, schema: str) -> DataFrame:
    """Parse each file's JSON array or single object into a ``records`` array, which is null if parsing fails."""
    is_array = r"file_text RLIKE r'\A\s*\['"
    with_doc_df = with_document(files, f"if({is_array}, NULL, file_text)", schema)
    with_records_df = with_json(
        with_doc_df,
        "records",
        f"if({is_array}, file_text, NULL)",
        f"array<struct<{schema}>>",
    )
    return with_records_df.withColumn(
        "records", expr("if(doc IS NULL, records, array(doc))")
    ).drop("doc")


def explode_records(files: DataFrame) -> DataFrame:
    """Explode ``records`` into one row per non-null ``doc``, with its one-based position as ``record_no``."""
    return (
        files.select("*", posexplode("records").alias("record_no", "doc"))
        .filter("doc IS NOT NULL")
        .withColumn("record_no", expr("record_no + 1"))
        .drop("records", "file_text")
    )

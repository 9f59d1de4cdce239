"""Parse CSV file contents in the ``file_text`` column into one row per line.

Fields are comma-separated and may be double-quoted, with inner quotes escaped by doubling. Blank lines are skipped
and do not count towards ``line_no``. Lines with too few fields are kept; missing and empty fields are both null.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, expr, posexplode, split

from leafstack.functions.parsing import cast_text
from leafstack.operators.evaluation import with_columns_once


def split_non_empty_lines(text_column: str) -> Column:
    """Split text on LF or CRLF line endings and drop empty lines."""
    return array_remove(split(text_column, r"\r?\n"), "")


def _parse_fields(line_expr: str) -> Column:
    return expr(rf"""
        CASE WHEN contains({line_expr}, '"') THEN transform(
                regexp_extract_all(concat(',', {line_expr}), r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'),
                field -> if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field))
            ELSE split({line_expr}, ',')
        END
    """)


def parse_header(text_expr: str) -> Column:
    """Parse the first non-empty line into an array of fields."""
    return _parse_fields(rf"regexp_extract({text_expr}, r'([^\r\n]+)')")


def _explode_lines(files: DataFrame, lines: Column) -> DataFrame:
    exploded_df = files.select("*", posexplode(lines).alias("line_no", "_line"))
    return (
        with_columns_once(
            exploded_df.drop("file_text", "_lines"), fields=_parse_fields("_line")
        )
        .withColumn("line_no", expr("line_no + 1"))
        .drop("_line")
    )


def parse_lines_with_header(files: DataFrame) -> DataFrame:
    """Return one row per data line, with its ``fields`` and the file's ``header`` as string arrays."""
    split_df = with_columns_once(
        files, _lines=split_non_empty_lines("file_text")
    ).filter("size(_lines) > 1")
    return _explode_lines(
        split_df.withColumn("header", _parse_fields("_lines[0]")),
        expr("slice(_lines, 2, size(_lines))"),
    )


def read_by_name(files: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Read one column per entry of ``schema`` (header name to type), locating each field by the file's header."""
    columns = {
        name: cast_text(
            f"get(fields, int(array_position(header, '{name}')) - 1)", sql_type
        )
        for name, sql_type in schema.items()
    }
    return parse_lines_with_header(files).withColumns(columns)


def read_by_position(
    files: DataFrame, layout: Mapping[int, tuple[str, str]]
) -> DataFrame:
    """Read headerless files: ``layout`` maps a zero-based field position to a column name and type."""
    columns = {
        name: cast_text(f"get(fields, {position})", sql_type)
        for position, (name, sql_type) in layout.items()
    }
    return _explode_lines(files, split_non_empty_lines("file_text")).withColumns(
        columns
    )

"""Helpers for running a job's SQL statement on DuckDB and comparing result sets."""

import math
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa

from leafstack.sources.schemas import SCHEMAS


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement on DuckDB against the input tables that exist in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(statement).to_arrow_table()


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int | Decimal):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=2e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def _sort_rows(table: pa.Table, schema: pa.Schema) -> list[tuple]:
    """Return rows sorted by non-float columns first, so that rounding errors do not affect the order."""
    scalar_fields = [field for field in schema if not pa.types.is_nested(field.type)]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    return list(
        zip(
            *(column.to_pylist() for column in table.sort_by(sort_keys).columns),
            strict=True,
        )
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order and small floating-point errors."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sort_rows(actual, actual.schema),
        _sort_rows(expected, actual.schema),
        strict=True,
    ):
        if actual_row != expected_row and not _values_match(actual_row, expected_row):
            column_values = zip(
                actual.column_names, actual_row, expected_row, strict=True
            )
            differences = {
                name: (left, right)
                for name, left, right in column_values
                if not _values_match(left, right)
            }
            raise AssertionError(
                f"(actual, expected) {differences} in row {actual_row}"
            )

"""Control over where and how often Spark evaluates an expression or a whole plan."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from leafstack.functions.basics import alias_columns
from leafstack.session import generate_scratch_path


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression, which re-parses a
    payload for every field that the filter references. It never inlines the output of a generator.
    """
    struct_df = rows.select("*", struct(*alias_columns(**columns)).alias("_once"))
    return struct_df.selectExpr("* EXCEPT (_once)", "inline(array(_once))")


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that the result survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives the join planner the actual size.
    """
    path = generate_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

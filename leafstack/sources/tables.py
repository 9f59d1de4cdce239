"""Batch and streaming readers for the input tables.

Each table is stored at ``<data_dir>/<name>.parquet``, either as a single file or as a folder that receives new files.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leafstack.folders import Folder
from leafstack.operators.evaluation import estimate_size_bytes
from leafstack.operators.picking import filter_since
from leafstack.session import configure_session
from leafstack.sources import kafka
from leafstack.sources.files import DROP_ROOT_SETTING, load_landed_files
from leafstack.sources.schemas import SCHEMAS

BATCH_BYTES_SETTING = "spark.leafstack.stream.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 64 * 1024**3
_SPLIT_BYTES = 32 * 1024**2
_MIN_BYTES_PER_TASK = 128 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full input table using its declared schema."""
    configure_session(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table using its files' schema, whereas :func:`read_table` fills missing columns with null."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, processing any backlog in micro-batches of bounded size."""
    configure_session(spark)
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
    path = f"{data_dir}/{name}.parquet"
    if not Folder(spark, path).exists():
        # The file source rejects a single file or a folder that does not exist yet, but accepts a glob for either.
        path = f"{data_dir}/{{{name}.parquet}}"
    # By default, Spark ignores late files that are more than a week older than the newest file.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "3650d"}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)


def _repartition_for_parsing(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition compressed text that spans few input splits to parse it in parallel. Larger inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(parallelism, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions, id_column)
        if num_partitions > 1 and size_bytes < parallelism * _SPLIT_BYTES
        else df
    )


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read a topic's messages from ``raw_messages``."""
    return _repartition_for_parsing(
        read_table(spark, data_dir, "raw_messages").where(col("topic") == topic),
        "message_id",
    )


def stream_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Stream a topic from Kafka if bootstrap servers are configured, otherwise from ``raw_messages``."""
    if spark.conf.get(kafka.SERVERS_SETTING, None):
        configure_session(spark)
        return kafka.subscribe(spark, topic)
    return stream_table(spark, data_dir, "raw_messages").where(col("topic") == topic)


def read_dropped_files(spark: SparkSession, data_dir: str, *folders: str) -> DataFrame:
    """Read one row per file in ``folders``, from the drop root if configured, otherwise from ``landing_files``."""
    configure_session(spark)
    root = spark.conf.get(DROP_ROOT_SETTING, None)
    files = (
        load_landed_files(spark.read, root)
        if root
        else read_table(spark, data_dir, "landing_files")
    )
    return _repartition_for_parsing(
        files.where(col("folder").isin(*folders)), "file_id"
    )


def stream_dropped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the files from all drop folders."""
    configure_session(spark)
    root = spark.conf.get(DROP_ROOT_SETTING, None)
    return (
        load_landed_files(spark.readStream, root)
        if root
        else stream_table(spark, data_dir, "landing_files")
    )


def read_successful_responses(
    spark: SparkSession, data_dir: str, source: str, since: datetime | None = None
) -> DataFrame:
    """Read the successful responses from an external source."""
    fetches = filter_since(
        read_table(spark, data_dir, "external_fetches"), "fetched_at", since
    )
    return _repartition_for_parsing(
        fetches.where(col("success") & (col("source_name") == source)), "fetch_id"
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values. They are embedded in the plan, so no Python worker is started."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

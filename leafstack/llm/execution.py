"""Helpers for processing Arrow batches in Python workers and checkpointing intermediate DataFrames."""

import ctypes
import io
import platform
import threading
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leafstack.folders import Folder
from leafstack.llm.arrays import run_start_mask, lengths_to_offsets
from leafstack.session import configure_session, generate_scratch_path

Columns = dict[str, pa.Array | np.ndarray | list]

SLICE_BYTES = 1024**2

_ARCHIVE = "leafstack.zip"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_upload_lock = threading.Lock()

_MAX_IDLE_TASKS = 3
_worker_cache: dict[tuple[Callable, str], Any] = {}
_idle_task_counts: Counter = Counter()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to the Python workers once per application and default to small Arrow batches."""
    configure_session(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "2m")
    with _upload_lock:
        if any(path.endswith(f"/{_ARCHIVE}") for path in spark.sparkContext.listFiles):
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        folder = Folder(spark, generate_scratch_path(spark))
        folder.create_bytes(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri()}/{_ARCHIVE}")


def get_or_build_cached[Built](build: Callable[[str], Built], definition: str) -> Built:
    """Return ``build(definition)``, cached per Python worker until unused for more than ``_MAX_IDLE_TASKS`` tasks."""
    if (build, definition) not in _worker_cache:
        _worker_cache[build, definition] = build(definition)
    _idle_task_counts[build, definition] = 0
    return _worker_cache[build, definition]


def release_memory() -> None:
    """Return freed memory to the OS, since Python workers share the host's memory budget with the JVM."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _make_room() -> None:
    """Evict idle cache entries and switch Arrow to the system allocator so it can reuse memory freed by NumPy."""
    pa.set_memory_pool(pa.system_memory_pool())
    _idle_task_counts.update(_worker_cache.keys())
    for key in [
        key for key in _worker_cache if _idle_task_counts[key] > _MAX_IDLE_TASKS
    ]:
        del _worker_cache[key], _idle_task_counts[key]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and read it back, so executor loss cannot change its rows.

    The upstream shuffle files are no longer needed, so Spark is configured to clean them up after the write.
    """
    spark = df.sparkSession
    path = generate_scratch_path(spark)
    previous_setting = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        df.write.option("parquet.block.size", 16 * 1024**2).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def slice_bounds(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column at row boundaries into slices of about ``size`` bytes to limit peak memory usage."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_start_mask(starts // size)).tolist(), len(texts)]
        )
    )


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that converts a dict of columns to a record batch with the given Spark schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        return (
            pa.RecordBatch.from_pydict(columns)
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )

    return build_batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition with ``mapInArrow``, casting the column dicts it yields to ``schema``."""
    prepare_workers(df.sparkSession)
    build_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _make_room()
        yield from map(build_batch, func(batches))
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like :func:`map_partitions`, but apply a stateless function to each batch."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Like :func:`map_batches`, but ``func`` returns one result per slice of about ``size`` bytes of ``text``."""
    return map_batches(
        df,
        lambda batch: (
            func(batch[bounds]) for bounds in slice_bounds(batch["text"], size)
        ),
        schema,
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column in slices of about ``size`` bytes."""
    prepare_workers(spark)

    @arrow_udf(return_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        _make_room()
        results = pa.concat_arrays(
            [func(texts[bounds]) for bounds in slice_bounds(texts, size)]
        )
        release_memory()
        return results

    return map_slices

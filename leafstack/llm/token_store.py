"""Compressed, sharded storage for a tokenized corpus, with random access to individual documents.

``<store_path>/shards/*.zst`` are :mod:`~leafstack.llm.seekable` files of little-endian token ids in ascending ``doc_id``
order. Each embeds its own document index. ``<store_path>/manifest`` is a Parquet table with one row per shard.

Each task attempt uses unique file names and Spark commits the manifest rows of only one attempt, so orphaned files
from failed or duplicate attempts are never read. Tasks access the directory through ``pyarrow.fs``.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leafstack.folders import Folder
from leafstack.llm.arrays import to_binary_array, run_start_mask, lengths_to_offsets
from leafstack.llm.corpus import select_texts
from leafstack.llm.execution import Columns, map_batches, map_partitions, slice_bounds
from leafstack.llm.seekable import SeekableReader, SeekableWriter
from leafstack.llm.tokenizing import (
    TOKENIZING_SLICE_BYTES,
    encode_with_end_id,
    narrowest_id_dtype,
    read_tokenizer,
)

_MANIFEST_SCHEMA = "part int, shard int, file string, id_type string, first_doc_id long, last_doc_id long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_INDEX_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
_TOKENS_PER_BATCH = 1024**2


def write_token_store(
    docs: DataFrame,
    store_path: str,
    *,
    end_id: int,
    tokenizer_path: str | None = None,
    frame_tokens: int = 32 * 1024,
    shard_tokens: int = 256 * 1024**2,
) -> None:
    """Tokenize each document without truncation, append ``end_id``, and write a new store. Fails if the store exists.

    Null or empty text is stored as just ``end_id``, and long text spans several frames. Every row is stored, with
    duplicate ids adjacent and null ids first. Empty input produces a store with no shards. Other columns are ignored.
    """
    definition = read_tokenizer(tokenizer_path)
    id_type = narrowest_id_dtype(definition, end_id)
    shards_uri = Folder(docs.sparkSession, f"{store_path}/shards").uri()

    def write_shard(
        writer: SeekableWriter, slices: Iterator[pa.RecordBatch]
    ) -> pa.RecordBatch:
        index_batches, tokens_written = [], 0
        for batch in slices:
            ids, offsets = encode_with_end_id(batch["text"], definition, end_id)
            writer.write(ids.astype(id_type).tobytes())
            # Copy doc_id so the batch can be freed; the column shares its memory with the texts.
            index_batches.append(
                pa.record_batch(
                    [pa.concat_arrays([batch["doc_id"]]), np.diff(offsets)],
                    _INDEX_SCHEMA,
                )
            )
            if (tokens_written := tokens_written + len(ids)) >= shard_tokens:
                break
        index = pa.concat_batches(index_batches)
        writer.finish(index.serialize().to_pybytes())
        return index

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, shards_dir = FileSystem.from_uri(shards_uri)
        partition_id = TaskContext.get().partitionId()
        slices = (
            batch[rows]
            for batch in batches
            for rows in slice_bounds(batch["text"], TOKENIZING_SLICE_BYTES)
        )
        for shard_idx, first_slice in zip(count(), slices, strict=False):
            fs.create_dir(shards_dir)
            name = f"{partition_id:06d}-{shard_idx:04d}-{uuid.uuid4().hex[:12]}.zst"
            with fs.open_output_stream(
                f"{shards_dir}/{name}", compression=None
            ) as file:
                index = write_shard(
                    SeekableWriter(file, frame_tokens * id_type.itemsize),
                    chain([first_slice], slices),
                )
            row = {
                "part": partition_id,
                "shard": shard_idx,
                "file": name,
                "id_type": id_type.str,
            }
            row |= {
                "first_doc_id": pc.min(index["doc_id"]),
                "last_doc_id": pc.max(index["doc_id"]),
            }
            yield {
                name: [value]
                for name, value in (
                    row | {"n_tokens": pc.sum(index["n_tokens"])}
                ).items()
            }

    # The text hash breaks ties between rows with the same id and lets them spread across partitions.
    sort_keys = [col("doc_id"), F.hash("text")]
    sorted_df = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{store_path}/manifest"
    )


def read_token_store(
    spark: SparkSession, store_path: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read documents from a token store. If ``doc_ids_df`` is given, fetch only the frames for its ``doc_id`` values.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit
    integers. Requested ids are deduplicated, and null or unknown ones are ignored. A corrupt frame raises an error.
    The manifest has one row per file, like a file listing, and is broadcast to the tasks.
    """
    manifest = (
        spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{store_path}/manifest").toArrow()
    )
    manifest = manifest.sort_by([("part", "ascending"), ("shard", "ascending")])
    starts = pa.array(lengths_to_offsets(manifest["n_tokens"].to_numpy())[:-1])
    broadcast_manifest = spark.sparkContext.broadcast(
        manifest.append_column("start", starts)
    )
    shards_uri = Folder(spark, f"{store_path}/shards").uri()

    def read_full_shards(batch: pa.RecordBatch) -> Iterator[Columns]:
        for shard in broadcast_manifest.value.take(batch["id"]).to_pylist():
            yield from _read_shard(shards_uri, shard, None)

    def read_requested_docs(batch: pa.RecordBatch) -> Iterator[Columns]:
        doc_ids = batch["doc_id"]
        in_range = (pc.field("first_doc_id") <= pc.max(doc_ids)) & (
            pc.field("last_doc_id") >= pc.min(doc_ids)
        )
        for shard in broadcast_manifest.value.filter(in_range).to_pylist():
            first_idx = doc_ids.to_numpy().searchsorted(shard["first_doc_id"])
            if doc_ids[first_idx].as_py() <= shard["last_doc_id"]:
                yield from _read_shard(shards_uri, shard, doc_ids)

    if doc_ids_df is None:
        return map_batches(
            spark.range(len(manifest), numPartitions=len(manifest) or 1),
            read_full_shards,
            _DOCUMENTS_SCHEMA,
        )
    doc_ids = doc_ids_df.select(col("doc_id").cast("long")).dropna().distinct()
    return map_batches(
        doc_ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id"),
        read_requested_docs,
        _DOCUMENTS_SCHEMA,
    )


def _read_shard(
    shards_uri: str, shard: dict, doc_ids: pa.Array | None
) -> Iterator[Columns]:
    fs, shards_dir = FileSystem.from_uri(shards_uri)
    id_type = np.dtype(shard["id_type"])
    with fs.open_input_file(f"{shards_dir}/{shard['file']}") as file:
        reader = SeekableReader(file)
        index = pa.ipc.read_record_batch(pa.py_buffer(reader.notes()), _INDEX_SCHEMA)
        lengths = index["n_tokens"].to_numpy()
        starts = lengths_to_offsets(lengths)
        byte_starts = (starts * id_type.itemsize).tolist()
        selected_rows = (
            np.arange(len(index))
            if doc_ids is None
            else np.flatnonzero(pc.is_in(index["doc_id"], doc_ids))
        )
        for rows in np.split(
            selected_rows,
            np.flatnonzero(run_start_mask(starts[selected_rows] // _TOKENS_PER_BATCH)),
        )[1:]:
            content = b"".join(
                reader.read(byte_starts[row], byte_starts[row + 1])
                for row in rows.tolist()
            )
            yield {
                "doc_id": index["doc_id"].take(rows),
                "start": shard["start"] + starts[rows],
                "n_tokens": lengths[rows],
                "ids": to_binary_array(
                    np.frombuffer(content, id_type).astype("<u4"),
                    lengths_to_offsets(lengths[rows]),
                ),
            }

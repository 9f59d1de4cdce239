"""Find the few records that share a key among billions of small hashed records.

Records are numpy structs packed into one binary value per text slice and key bucket, which is much cheaper to shuffle
than one Spark row per record. Each slice resolves its local collisions map-side and forwards a single placeholder
per colliding key. This limits skew: even a hot key found in a third of all documents adds at most one record per
slice to its bucket.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from leafstack.llm.arrays import to_binary_array, run_start_mask, flatten_bytes
from leafstack.llm.corpus import DOC_KEY_COLUMNS
from leafstack.llm.execution import (
    Columns,
    make_batch_builder,
    map_texts,
    release_memory,
    get_shuffle_partitions,
)

_OPEN, _STAND_IN, _DROPPED, COPY, CLASH = range(5)

_TEXT_BYTES_PER_BUCKET = 5 * 1024**2
_RECORDS_PER_CHUNK = 1_000_000
_PACKED_SCHEMA = "bucket long, records binary"
_VARIANT_COUNT_DTYPE = np.dtype([("variant", "<u8"), ("count", "<u4")])


def make_record_dtype(*payload: tuple[str, str]) -> np.dtype:
    """Build a record dtype of ``key``, ``state``, ``variant`` and ``payload``, whose first field orders the records."""
    return np.dtype([("key", "<u4"), ("state", "u1"), ("variant", "<u8"), *payload])


def estimate_bucket_count(texts_df: DataFrame) -> int:
    """Estimate how many buckets are needed for each to fit in one task, assuming at most one record per word."""
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        total_bytes // _TEXT_BYTES_PER_BUCKET,
        2 * get_shuffle_partitions(texts_df.sparkSession),
    )


def find_collisions(
    texts_df: DataFrame,
    emit_records: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    build_output: Callable[[np.ndarray], Columns],
    schema: str,
    *,
    dtype: np.dtype,
    buckets: int,
) -> DataFrame:
    """Find records with colliding keys and convert them to output columns with ``build_output``.

    ``emit_records`` maps a batch of texts to 64-bit keys and records whose ``state`` is zero.

    A record is marked ``COPY`` if an earlier record has the same key and variant, or ``CLASH`` if its key also occurs
    with another variant. If both apply, it may get either state. About one record in ten thousand is a false-positive
    clash, because buckets store only 32 bits of each key.
    """
    build_batch = make_batch_builder(schema)

    def map_slice(batch: pa.RecordBatch) -> Columns:
        keys, records = _resolve_collisions(*emit_records(batch))
        records["key"] = keys.astype(np.uint32)
        # Resolved records need no further comparison, so they all go to one arbitrary bucket.
        partition_keys = np.where(
            records["state"] >= COPY, keys.sum(), keys >> np.uint64(32)
        )
        keep_mask = records["state"] != _DROPPED
        return _pack_records(
            records.compress(keep_mask), partition_keys[keep_mask], buckets
        )

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.empty(0, dtype)
        for chunk in _iter_chunks(batches, _RECORDS_PER_CHUNK * dtype.itemsize):
            records = np.concatenate([pending.view(np.uint8), *chunk]).view(dtype)
            unresolved = records.compress(records["state"] <= _STAND_IN)
            _, classified = _resolve_collisions(unresolved["key"].copy(), unresolved)
            pending = classified.compress(classified["state"] <= _STAND_IN)
            yield build_batch(
                build_output(
                    np.concatenate(
                        [
                            part.compress(part["state"] >= COPY)
                            for part in (records, classified)
                        ]
                    )
                )
            )
        release_memory()

    # Map-side results depend on which rows share a slice. Sort so that a retried task writes the same shuffle blocks.
    packed_df = map_texts(
        texts_df.sortWithinPartitions(*DOC_KEY_COLUMNS), map_slice, _PACKED_SCHEMA
    )
    return packed_df.groupBy("bucket").applyInArrow(reduce_bucket, schema)


def count_collisions_per_variant(
    texts_df: DataFrame,
    emit_records: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    dtype: np.dtype,
) -> DataFrame:
    """Count the records reported by :func:`find_collisions` per ``variant``. Partial counts are shuffled packed."""
    buckets = estimate_bucket_count(texts_df)

    def count_variants(records: np.ndarray) -> Columns:
        variants, counts = np.unique(records["variant"], return_counts=True)
        return _pack_records(
            np.rec.fromarrays([variants, counts], _VARIANT_COUNT_DTYPE),
            variants,
            buckets,
        )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        partial_counts = flatten_bytes(bucket["records"].combine_chunks())[0].view(
            _VARIANT_COUNT_DTYPE
        )
        variants, variant_idx = np.unique(
            partial_counts["variant"], return_inverse=True
        )
        totals = np.bincount(variant_idx, partial_counts["count"]).astype(np.int64)
        return pa.table({"variant": variants.view(np.int64), "clashes": totals})

    partial_counts_df = find_collisions(
        texts_df,
        emit_records,
        count_variants,
        _PACKED_SCHEMA,
        dtype=dtype,
        buckets=buckets,
    )
    return partial_counts_df.groupBy("bucket").applyInArrow(
        merge_counts, "variant long, clashes long"
    )


def _pack_records(
    records: np.ndarray, partition_keys: np.ndarray, buckets: int
) -> Columns:
    """Pack records into one row per bucket. Order is preserved so that each document's records compress well."""
    bucket_ids = (partition_keys % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    offsets = np.append(bucket_starts, len(order))
    return {
        "bucket": bucket_ids[order[bucket_starts]],
        "records": to_binary_array(records.take(order), offsets),
    }


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[list[np.ndarray]]:
    chunk = []
    for batch in batches:
        chunk.append(flatten_bytes(batch["records"])[0])
        if sum(map(len, chunk)) >= chunk_bytes:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _resolve_collisions(
    keys: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Set the state of records that share a key, and append a placeholder for each key with multiple variants."""
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    colliding_idx = order[~(is_first & np.roll(is_first, -1))]
    if not len(colliding_idx):
        return keys, records
    sort_fields = [*records.dtype.names[2:], "state"]
    colliding = records.take(colliding_idx)
    colliding_idx = colliding_idx[
        np.lexsort(
            [*(colliding[name] for name in reversed(sort_fields)), keys[colliding_idx]]
        )
    ]
    colliding = records.take(colliding_idx)

    is_new_key = run_start_mask(keys[colliding_idx])
    is_new_variant = is_new_key | run_start_mask(colliding["variant"])
    is_placeholder = colliding["state"] == _STAND_IN
    has_clash = np.logical_or.reduceat(
        is_placeholder | (is_new_variant & ~is_new_key), np.flatnonzero(is_new_key)
    )[is_new_key.cumsum() - 1]
    rank = colliding[sort_fields[1]]
    is_copy = rank != rank[is_new_variant][is_new_variant.cumsum() - 1]
    is_exact_duplicate = ~(
        is_new_key | run_start_mask(*(colliding[name] for name in sort_fields))
    )
    records["state"][colliding_idx] = np.select(
        [is_placeholder | is_exact_duplicate, is_copy, has_clash],
        [_DROPPED, COPY, CLASH],
        _OPEN,
    )

    clash_idx = colliding_idx[is_new_key & has_clash]
    output_idx = np.concatenate([np.arange(len(keys)), clash_idx])
    keys = keys[output_idx]
    records = records.take(output_idx)
    records["state"][len(keys) - len(clash_idx) :] = _STAND_IN
    return keys, records

"""Pack documents into training sequences along a Hilbert curve, so that similar documents share a sequence.

Each document's hashed token counts are randomly projected to a low-dimensional space. The Hilbert curve preserves
locality, so sorting by Hilbert index puts similar documents next to each other. The documents are then concatenated
and split every ``sequence_length`` tokens, so only the final sequence needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    crc32,
    expr,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from leafstack.llm.arrays import (
    to_binary_array,
    expand_counts,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from leafstack.llm.corpus import select_texts
from leafstack.llm.execution import Columns, map_batches, map_texts, write_checkpoint
from leafstack.llm.tokenizing import (
    TOKENIZING_SLICE_BYTES,
    encode_with_end_id,
    narrowest_id_dtype,
    read_tokenizer,
)
from leafstack.sources.tables import create_literal_df

_HASHED_FEATURES = 256
_KEY_BITS = 60
_ENCODED_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, curve_key long, ids binary"


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below ``2 ** bits`` (Skilling, 2004)."""
    axes = coordinates.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level) & 1 == 1
            swap_bits = np.where(is_reflected, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_reflected, low_bits_mask, swap_bits)
            axis ^= swap_bits
    keys = np.zeros(len(coordinates), np.int64)
    parity = 0
    for level in reversed(range(bits)):
        for axis in axes:
            parity = parity ^ (axis >> level) & 1
            keys = keys << 1 | parity
    return keys


def _compute_curve_keys(
    token_ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    token_to_feature = (
        mix64(np.arange(token_ids.max() + 1, dtype=np.uint64))
        % np.uint64(_HASHED_FEATURES)
    ).astype(np.int32)
    flat_indices = (
        offsets_to_row_indices(offsets) * _HASHED_FEATURES + token_to_feature[token_ids]
    )
    counts = np.bincount(
        flat_indices, minlength=(len(offsets) - 1) * _HASHED_FEATURES
    ).reshape(-1, _HASHED_FEATURES)
    # Square roots of relative frequencies form unit vectors, so their projections are approximately standard normal.
    points = np.sqrt(counts / np.diff(offsets)[:, None]) @ projection
    bits = min(_KEY_BITS // projection.shape[1], 20)
    return hilbert_keys(
        ((1 + np.tanh(points)) / 2 * (2**bits - 1)).astype(np.int64), bits
    )


def pack_documents(
    docs: DataFrame,
    *,
    end_id: int,
    sequence_length: int = 4096,
    dimensions: int = 6,
    seed: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per document piece, with its ``start`` in the document and its ``sequence_id`` and ``offset``.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit integers, and ``doc_tokens`` is the document's
    token count including ``end_id``. All rows are packed, including duplicates and null ids. A null or empty text
    encodes to ``end_id`` alone, and a long text spans multiple sequences. Ties in Hilbert index are broken by
    ``doc_id``, so the result does not depend on partitioning. Empty input returns no rows. Other columns are ignored.
    """
    if sequence_length < 1 or not 1 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"sequence_length must be positive, and dimensions between 1 and {_KEY_BITS}."
        )
    tokenizer_definition = read_tokenizer(tokenizer_path)
    id_dtype = narrowest_id_dtype(tokenizer_definition, end_id)
    projection = np.random.default_rng(seed).standard_normal(
        (_HASHED_FEATURES, dimensions)
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = encode_with_end_id(
            batch["text"], tokenizer_definition, end_id
        )
        return {
            "doc_id": batch["doc_id"],
            "curve_key": _compute_curve_keys(token_ids, offsets, projection),
            "doc_tokens": np.diff(offsets),
            "ids": to_binary_array(token_ids.astype(id_dtype), offsets),
        }

    def split_into_pieces(batch: pa.RecordBatch) -> Iterator[Columns]:
        doc_starts = batch["position"].to_numpy()
        token_counts = batch["doc_tokens"].to_numpy()
        first_sequence = doc_starts // sequence_length
        last_sequence = (doc_starts + token_counts - 1) // sequence_length
        doc_idx, piece_idx = expand_counts(last_sequence - first_sequence + 1)
        sequence_ids = first_sequence[doc_idx] + piece_idx
        piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * sequence_length)
        piece_lengths = (
            np.minimum(
                (doc_starts + token_counts)[doc_idx],
                (sequence_ids + 1) * sequence_length,
            )
            - piece_starts
        )
        yield {
            name: batch[name].take(doc_idx)
            for name in ("doc_id", "doc_tokens", "curve_key")
        } | {
            "start": piece_starts - doc_starts[doc_idx],
            "length": piece_lengths,
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "ids": to_binary_array(
                flatten_bytes(batch["ids"])[0].view(id_dtype).astype("<u4"),
                lengths_to_offsets(piece_lengths),
            ),
        }

    encoded_docs = map_texts(
        select_texts(docs), encode_batch, _ENCODED_SCHEMA, TOKENIZING_SLICE_BYTES
    )
    encoded_docs = write_checkpoint(
        encoded_docs.withColumns(
            {"checksum": crc32("ids"), "row": monotonically_increasing_id()}
        )
    )
    return map_batches(
        encoded_docs.join(_compute_token_offsets(encoded_docs), "row").drop(
            "row", "checksum"
        ),
        split_into_pieces,
        _PIECES_SCHEMA,
    )


def _compute_token_offsets(encoded_docs: DataFrame) -> DataFrame:
    """Return the token offset of each ``row`` in Hilbert order: its partition's base offset plus a running sum."""
    sort_columns = ["curve_key", "doc_id", "checksum", "row"]
    # Range partition bounds are resampled by every query, so checkpoint the result before reading it twice.
    partitioned = encoded_docs.select(*sort_columns, "doc_tokens").repartitionByRange(
        *sort_columns
    )
    partitioned = write_checkpoint(
        partitioned.withColumn("range", spark_partition_id())
    )
    partition_totals = sorted(partitioned.groupBy("range").sum("doc_tokens").collect())
    base_offsets = lengths_to_offsets(
        [token_count for _, token_count in partition_totals]
    ).tolist()
    offset_rows = [
        (partition_id, base)
        for (partition_id, _), base in zip(partition_totals, base_offsets, strict=False)
    ]
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = (
        col("base") + F.sum("doc_tokens").over(running_window) - col("doc_tokens")
    )
    with_base_offsets = partitioned.join(
        broadcast(
            create_literal_df(
                partitioned.sparkSession, offset_rows, "range int, base long"
            )
        ),
        "range",
    )
    return with_base_offsets.select("row", position.alias("position"))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``offsets`` for masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id"))).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
            sorted_pieces,
        )
        .selectExpr(
            "sequence_id",
            "length",
            "ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )

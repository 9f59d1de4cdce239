"""Document fingerprints from locally consistent parsing.

A text's bytes are split into short phrases, the phrase hashes are grouped into longer phrases, and so on until one
hash covers the whole text. Boundaries come from deterministic coin tossing (Cole and Vishkin, 1986), which depends
on only a few symbols around each position. A passage is therefore parsed the same way wherever it occurs, apart from
a few phrases at its ends, and an edit changes only a few phrases per level. No word tokenization is needed, so any
writing system is supported.

The fingerprint is a one-permutation MinHash of the phrase hashes. Comparing two fingerprints estimates the Jaccard
similarity of their phrase sets.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    lit,
    regexp_extract_all,
    struct,
    try_divide,
    when,
    zip_with,
)

from leafstack.llm.arrays import (
    to_binary_array,
    run_start_mask,
    combine_hashes,
    flatten_bytes,
    mix64,
)
from leafstack.llm.corpus import select_texts
from leafstack.llm.execution import Columns, map_batches, slice_bounds, make_text_udf

_BIN_BITS, _BIN_DIGITS = 7, 4
_BINS = 2**_BIN_BITS
_EMPTY_BIN = "0" * _BIN_DIGITS
# Phrases below this level are only a few bytes long and are common to all texts in a language.
_MIN_FINGERPRINT_LEVEL = 2
_SLICE_BYTES = 256 * 1024
_POSITION_WEIGHTS = mix64(np.arange(16, dtype=np.uint64)) | np.uint64(1)


class Phrases(NamedTuple):
    """One parse level of a batch: each phrase's hash, its start byte offset, and whether it is first in its text."""

    names: np.ndarray
    starts: np.ndarray
    opens: np.ndarray

    def take(self, indices: np.ndarray) -> "Phrases":
        """Return the phrases at the given indices."""
        return Phrases(*(column[indices] for column in self))


def parse_phrases(data: np.ndarray, offsets: np.ndarray) -> Iterator[Phrases]:
    """Yield the phrases of each level, from level 1. A text is included up to the level where it is a single phrase."""
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    phrases = Phrases(
        mix64(np.arange(256, dtype=np.uint64)).take(data),
        np.arange(len(data), dtype=np.int32),
        is_text_start[:-1],
    )
    while len(phrases.names):
        phrases = _split_at_local_maxima(_collapse_runs(phrases))
        yield phrases
        if (is_finished := phrases.opens & np.roll(phrases.opens, -1)).any():
            phrases = phrases.take(np.flatnonzero(~is_finished))


def _collapse_runs(phrases: Phrases) -> Phrases:
    """Collapse each run of identical symbols into one, since coin tossing requires adjacent symbols to differ."""
    is_run_start = run_start_mask(phrases.names) | phrases.opens
    repeat_idx = np.flatnonzero(~is_run_start)
    runs = phrases.take(np.flatnonzero(is_run_start))
    run_idx, repeat_counts = np.unique(
        repeat_idx - np.arange(len(repeat_idx)) - 1, return_counts=True
    )
    runs.names[run_idx] = combine_hashes(runs.names[run_idx], repeat_counts)
    return runs


def _relabel_by_coin_toss(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel by the index and value of the lowest bit differing from the left neighbour. Neighbours stay distinct."""
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)


def _split_at_local_maxima(phrases: Phrases) -> Phrases:
    """Build the next level by splitting at local maxima of the coin-toss labels.

    Four rounds leave six distinct labels, so the maxima are between 2 and 10 symbols apart.
    """
    labels = phrases.names
    text_starts = np.flatnonzero(phrases.opens)
    for _ in range(4):
        labels = _relabel_by_coin_toss(labels, text_starts)
    is_local_max = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    boundaries = np.flatnonzero(
        phrases.opens
        | is_local_max & ~np.roll(phrases.opens, 1) & ~np.roll(phrases.opens, -1)
    )
    positions = np.arange(len(labels)) - np.repeat(
        boundaries, np.diff(boundaries, append=len(labels))
    )
    prefix_sums = np.cumsum(phrases.names * _POSITION_WEIGHTS.take(positions))[
        np.append(boundaries[1:], len(labels)) - 1
    ]
    return Phrases(
        mix64(np.diff(prefix_sums, prepend=np.uint64(0))),
        phrases.starts[boundaries],
        phrases.opens[boundaries],
    )


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    """Return each text's fingerprint: 128 bins of four hexadecimal digits, with 0000 for empty bins."""
    data, offsets = flatten_bytes(texts)
    sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full(len(texts) * _BINS, sentinel, np.uint64)
    for level, phrases in enumerate(parse_phrases(data, offsets), start=1):
        if level < _MIN_FINGERPRINT_LEVEL:
            phrases = phrases.take(
                np.flatnonzero(phrases.opens & np.roll(phrases.opens, -1))
            )
        text_idx = (
            np.searchsorted(offsets, phrases.starts[phrases.opens], "right") - 1
        )[phrases.opens.cumsum() - 1]
        np.minimum.at(
            min_hashes,
            text_idx * _BINS
            + (phrases.names >> np.uint64(64 - _BIN_BITS)).view(np.int64),
            phrases.names,
        )
    bins = np.where(
        min_hashes == sentinel, 0, min_hashes % np.uint64(2**16 - 1) + 1
    ).astype(">u2")
    hex_digits = np.frombuffer(bins.tobytes().hex().encode(), np.uint8)
    return to_binary_array(
        hex_digits, np.arange(len(texts) + 1) * _BINS * _BIN_DIGITS
    ).view(pa.string())


def compute_fingerprint(spark: SparkSession, text: Column | str) -> Column:
    """Compute the fingerprint of a text column. Equal texts have equal fingerprints, and null is treated as empty."""
    return make_text_udf(spark, fingerprint_texts, "string", _SLICE_BYTES)(text)


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    Two empty texts have similarity 1. The result is null if either fingerprint is null.
    """
    bin_pattern = lit(f"(.{{{_BIN_DIGITS}}})")
    bin_matches = zip_with(
        regexp_extract_all(left, bin_pattern),
        regexp_extract_all(right, bin_pattern),
        lambda a, b: when(a != b, 0).when(a != _EMPTY_BIN, 1),
    )
    return aggregate(
        array_compact(bin_matches),
        struct(lit(0).alias("same"), lit(0).alias("used")),
        lambda acc, x: struct(
            (acc.same + x).alias("same"), (acc.used + 1).alias("used")
        ),
        lambda acc: coalesce(try_divide(acc.same, acc.used), lit(1.0)),
    )


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row.

    No shuffle is needed. Duplicate rows and null ids get no special handling, null text is treated as empty, and
    long texts are not truncated. Other columns are ignored.
    """
    return select_texts(docs_df).select(
        "doc_id", compute_fingerprint(docs_df.sparkSession, "text").alias("fingerprint")
    )


def document_phrases(docs_df: DataFrame, *, min_level: int = 4) -> DataFrame:
    """Return ``doc_id``, ``level``, ``start`` (byte offset) and ``name`` (hash) of phrases at ``min_level`` or above.

    A phrase at level n spans about ``2.8 ** n`` bytes. Join on ``name`` to find passages shared between documents.
    """

    def extract_phrases(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice in slice_bounds(batch["text"], _SLICE_BYTES):
            data, offsets = flatten_bytes(batch["text"][row_slice])
            for level, phrases in enumerate(parse_phrases(data, offsets), start=1):
                if level >= min_level:
                    text_idx = np.searchsorted(offsets, phrases.starts, "right") - 1
                    yield {
                        "doc_id": batch["doc_id"][row_slice].take(text_idx),
                        "level": np.full(len(text_idx), level),
                        "start": phrases.starts - offsets[text_idx],
                        "name": phrases.names.view(np.int64),
                    }

    return map_batches(
        select_texts(docs_df),
        extract_phrases,
        "doc_id long, level int, start long, name long",
    )

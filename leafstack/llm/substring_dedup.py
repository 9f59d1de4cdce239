"""Substring deduplication: remove passages that already appear in an earlier document.

:mod:`~leafstack.llm.recompression` assigns each sliding window of words an *anchor*, a high-level symbol shared by
identical windows. Consecutive windows with the same anchor form a *passage*. Duplicates are found in two passes:

1. Group passages by anchor. Most anchors are unique, so their passages need no further checks. A passage that
   exactly matches one in an earlier document is a duplicate.
2. Where different passages share an anchor, such as at the boundaries of a duplicate, compare individual windows.

There are no false negatives. Matching uses the anchor together with a 64-bit hash of all the words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, expr, flatten

from leafstack.llm.arrays import (
    RollingHash,
    Words,
    to_binary_array,
    run_start_mask,
    combine_hashes,
    expand_counts,
    flatten_bytes,
    lengths_to_offsets,
    row_sums,
    window_starts,
)
from leafstack.llm.collisions import (
    COPY,
    estimate_bucket_count,
    find_collisions,
    make_record_dtype,
)
from leafstack.llm.corpus import DOC_KEY_COLUMNS, Corpus, join_doc_results
from leafstack.llm.execution import slice_bounds, write_checkpoint
from leafstack.llm.recompression import MAX_WINDOW, window_anchors
from leafstack.operators.evaluation import with_columns_once

_RECORD_DTYPE = make_record_dtype(
    ("doc_id", "<i8"), ("version", "<i4"), ("start", "<i4"), ("windows", "u1")
)
_MATCH_SCHEMA = "doc_id long, version int, start int, windows int, repeated boolean"
_MAX_PASSAGE_WINDOWS = 255


def remove_repeated_passages(docs: DataFrame, *, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller ``doc_id``.

    Adds ``n_words``, the input word count (split on ASCII whitespace), and ``n_removed``, the number of words removed.
    Windows are matched against the original text. Each word is removed along with its trailing whitespace; the rest
    of the text is unchanged.

    No rows are dropped. Null text stays null and has no words, text shorter than a window is unchanged, and long text
    is not truncated. Duplicates within a document, or between rows with the same id, are retained. Rows with a null id
    are excluded from matching. Other columns are preserved, but existing ``n_words`` and ``n_removed`` are overwritten.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be between 1 and {MAX_WINDOW} words.")
    corpus = Corpus(docs)
    texts_df = corpus.texts().filter("doc_id IS NOT NULL")
    options = {"dtype": _RECORD_DTYPE, "buckets": estimate_bucket_count(texts_df)}
    duplicate_spans, candidate_spans = (
        expr(f"collect_set((start, windows)) FILTER (WHERE {negation} repeated)")
        for negation in ("", "NOT")
    )

    passages_df = find_collisions(
        texts_df,
        lambda batch: _emit_passages(batch, window),
        _records_to_matches,
        _MATCH_SCHEMA,
        **options,
    )
    passages_df = write_checkpoint(
        passages_df.groupBy(DOC_KEY_COLUMNS).agg(
            duplicate_spans.alias("spans"), candidate_spans.alias("unsure")
        )
    )
    candidates_df = join_doc_results(
        texts_df, passages_df.filter("size(unsure) > 0").drop("spans")
    )
    windows_df = find_collisions(
        candidates_df,
        lambda batch: _emit_candidate_windows(batch, window),
        _records_to_matches,
        _MATCH_SCHEMA,
        **options,
    )
    windows_df = (
        windows_df.filter("repeated")
        .groupBy(DOC_KEY_COLUMNS)
        .agg(duplicate_spans.alias("spans"))
    )
    duplicates_df = windows_df.unionByName(
        passages_df.filter("size(spans) > 0").drop("unsure")
    )
    duplicates_df = write_checkpoint(
        duplicates_df.groupBy(DOC_KEY_COLUMNS).agg(
            flatten(collect_list("spans")).alias("spans")
        )
    )

    @arrow_udf("text string, n_words long, n_removed long")
    def remove_spans_udf(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(text[rows], spans[rows], window)
                for rows in slice_bounds(text)
            ]
        )

    deduped_df = with_columns_once(
        join_doc_results(corpus.rows, duplicates_df, "left"),
        cut=remove_spans_udf("text", "spans"),
    )
    return corpus.restore(
        deduped_df,
        **{name: col("cut")[name] for name in ("text", "n_words", "n_removed")},
    )


def _emit_passages(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(*flatten_bytes(batch["text"]))
    hashes = words.hashes()
    rolling_hash = RollingHash(hashes)
    doc_idx, start = window_starts(words.offsets, window)
    anchors = window_anchors(hashes, rolling_hash, window)[start]
    _, position_in_run = expand_counts(
        np.diff(np.flatnonzero(run_start_mask(anchors, doc_idx)), append=len(doc_idx))
    )
    first_windows = np.flatnonzero(position_in_run % _MAX_PASSAGE_WINDOWS == 0)
    doc_idx, start, counts = (
        doc_idx[first_windows],
        start[first_windows],
        np.diff(first_windows, append=len(doc_idx)),
    )
    content_hashes = rolling_hash.of(start, start + counts + window - 1)
    return anchors[first_windows], _build_records(
        batch, doc_idx, start - words.offsets[doc_idx], counts, content_hashes
    )


def _emit_candidate_windows(
    batch: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Emit a record for each window in the candidate passages, identified by two independent hashes of its words."""
    words = Words.split(*flatten_bytes(batch["text"]))
    hashes = words.hashes()
    doc_idx, span_starts, counts = _flatten_spans(batch["unsure"])
    passage_idx, window_idx = expand_counts(counts)
    doc_idx = doc_idx[passage_idx]
    start_in_doc = span_starts[passage_idx] + window_idx
    start = words.offsets[doc_idx] + start_in_doc
    keys = hashes[start]
    for word_idx in range(1, window):
        keys = combine_hashes(keys, hashes[start + word_idx])
    return keys, _build_records(
        batch, doc_idx, start_in_doc, 1, RollingHash(hashes).of(start, start + window)
    )


def _build_records(
    batch: pa.RecordBatch,
    doc_idx: np.ndarray,
    start: np.ndarray,
    n_windows: np.ndarray | int,
    content_hashes: np.ndarray,
) -> np.ndarray:
    records = np.zeros(len(doc_idx), _RECORD_DTYPE)
    records["variant"], records["start"], records["windows"] = (
        content_hashes,
        start,
        n_windows,
    )
    for name in DOC_KEY_COLUMNS:
        records[name] = batch[name].to_numpy()[doc_idx]
    return records


def _records_to_matches(records: np.ndarray) -> dict[str, np.ndarray]:
    return {name: records[name].copy() for name in _RECORD_DTYPE.names[3:]} | {
        "repeated": records["state"] == COPY
    }


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, first word index and window count of each span."""
    row_idx, _ = expand_counts(spans.value_lengths().fill_null(0).to_numpy())
    start, n_windows = spans.flatten().flatten()
    return row_idx, start.to_numpy(), n_windows.to_numpy()


def _remove_spans(texts: pa.Array, spans: pa.ListArray, window: int) -> pa.StructArray:
    data, text_offsets = flatten_bytes(texts)
    words = Words.split(data, text_offsets)
    doc_idx, span_starts, counts = _flatten_spans(spans)
    start = words.offsets[doc_idx] + span_starts
    size = len(words.starts) + 1
    coverage = np.cumsum(
        np.bincount(start, minlength=size)
        - np.bincount(start + counts + window - 1, minlength=size)
    )
    is_removed = coverage[:-1] > 0

    # Split the bytes into segments: each text's leading whitespace, then each word with its trailing whitespace.
    segment_starts = np.insert(words.starts, words.offsets[:-1], text_offsets[:-1])
    keep_mask = np.insert(~is_removed, words.offsets[:-1], True)
    segment_sizes = np.diff(segment_starts, append=len(data))
    output_offsets = lengths_to_offsets(segment_sizes * keep_mask)[
        words.offsets + np.arange(len(text_offsets))
    ]
    output_texts = to_binary_array(
        data[np.repeat(keep_mask, segment_sizes)], output_offsets
    ).view(pa.string())
    columns = [
        pc.if_else(texts.is_null(), None, output_texts),
        np.diff(words.offsets),
        row_sums(is_removed, words.offsets),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])

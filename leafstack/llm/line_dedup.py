"""Deduplicate lines across the corpus by removing any line within a small edit distance of an earlier one.

Two lines are within edit distance k only if deleting up to k characters from each yields the same string. Each line
therefore emits its deletion variants as hashed join keys. Matches are verified by edit distance, and the earliest
line is kept. Three optimizations reduce the cost without changing the result:

* Exact duplicates are collapsed first, so a line shared by millions of pages is processed once.
* k edits leave at least one of a line's k + 1 segments intact, so a line with no shared segment emits no variants.
* Deletion positions bound the distance between two lines with the same variant. A line is compared only with the
  earliest line of each compatible deletion pattern, not with every line that shares the variant.
"""

from collections.abc import Iterator
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    get,
    inline,
    isnull,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    transform,
    unhex,
    when,
)

from leafstack.llm.arrays import RollingHash, to_list_array, mix64, lengths_to_offsets
from leafstack.llm.corpus import DOC_KEY_COLUMNS, Corpus, join_doc_results
from leafstack.llm.execution import Columns, map_batches, write_checkpoint
from leafstack.operators.evaluation import with_columns_once

_LINE_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "line_no"]
_WHITESPACE = " \t\r\v\f"
_VARIANTS_PER_BATCH = 200_000


def remove_repeated_lines(
    docs: DataFrame, *, max_edits: int = 1, min_near_length: int = 10
) -> DataFrame:
    """Remove exact and near-duplicate lines from ``docs``, and add ``n_lines`` and ``n_lines_removed``.

    Lines are compared after trimming whitespace. The first occurrence by ``doc_id``, then position, is kept. An edit
    inserts, deletes or substitutes one character. Lines shorter than ``min_near_length`` must match exactly, since one
    edit can change their meaning. Matching runs on the input, so a removed line still causes later matches to be
    removed. A line of n characters has about ``n ** max_edits`` variants, so values above 1 suit short lines only.

    All rows are returned. Blank lines are kept, null texts stay null with zero lines, and long texts are not truncated.
    Rows with a null id are excluded from matching. Duplicate rows get identical results; different texts with the same
    id are ordered by checksum. Other columns are preserved, but the two count columns overwrite any of the same name.
    """
    if not 0 <= max_edits < min_near_length:
        raise ValueError("max_edits must be at least 0 and below min_near_length.")
    corpus = Corpus(docs)
    texts = corpus.texts().filter("doc_id IS NOT NULL")
    trimmed_lines = transform(split("text", "\n"), _trim_line)
    occurrences = write_checkpoint(
        texts.select(
            *DOC_KEY_COLUMNS, posexplode(trimmed_lines).alias("line_no", "line")
        )
        .filter("line != ''")
        .withColumn("size", length("line"))
        .select(
            *_LINE_KEY_COLUMNS,
            unhex(md5("line")).alias("digest"),
            _segment_keys(max_edits, min_near_length),
        )
    )
    first_occurrence = F.min(struct(*_LINE_KEY_COLUMNS)).alias("first")
    distinct_lines = write_checkpoint(
        occurrences.groupBy("digest").agg(
            first_occurrence,
            count("*").alias("uses"),
            first("segments").alias("segments"),
        )
    )
    exact_duplicates = occurrences.join(
        distinct_lines.filter("uses > 1"), "digest"
    ).filter(struct(*_LINE_KEY_COLUMNS) > col("first"))
    near_duplicates = _find_near_duplicate_lines(
        _attach_line_text(texts, _find_candidate_lines(distinct_lines)), max_edits
    )
    removed_lines = (
        exact_duplicates.select(_LINE_KEY_COLUMNS)
        .union(near_duplicates)
        .groupBy(DOC_KEY_COLUMNS)
        .agg(collect_set("line_no").alias("removed"))
    )

    docs_with_lines = with_columns_once(
        join_doc_results(corpus.rows, write_checkpoint(removed_lines), "left"),
        lines=split("text", "\n"),
    )
    retained_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    )
    deduplicated_text = when(isnull("removed"), col("text")).otherwise(
        array_join(retained_lines, "\n")
    )
    return corpus.restore(
        with_columns_once(docs_with_lines, edited=deduplicated_text),
        text=col("edited"),
        n_lines=coalesce(array_size("lines"), lit(0)).cast("long"),
        n_lines_removed=coalesce(array_size("removed"), lit(0)).cast("long"),
    )


def _trim_line(line: Column) -> Column:
    """Trim whitespace only if the line starts or ends with it, as trimming a character set indexes the whole line."""
    line_bytes = line.cast("binary")
    whitespace_bytes = [char.encode() for char in _WHITESPACE]
    needs_trim = F.substring(line_bytes, 1, 1).isin(whitespace_bytes) | F.substring(
        line_bytes, -1, 1
    ).isin(whitespace_bytes)
    return when(needs_trim, btrim(line, lit(_WHITESPACE))).otherwise(line)


def _segment_keys(max_edits: int, min_length: int) -> Column:
    """Hash a line's segments and the substrings that could match a segment of a shorter line (Li et al., 2011)."""
    keys = []
    for length_diff, segment in product(range(max_edits + 1), repeat=2):
        size, edits_after = f"(size - {length_diff})", max_edits - segment
        start, end = (
            f"int({size} * {boundary}L DIV {max_edits + 1})"
            for boundary in (segment, segment + 1)
        )
        for shift in range(
            max(-segment, length_diff - edits_after),
            min(segment, length_diff + edits_after) + 1,
        ):
            substring = f"substr(line, {start} + {shift + 1}, {end} - {start})"
            keys.append(
                f"if({size} >= {min_length}, xxhash64({size}, {segment}, {substring}), NULL)"
            )
    return expr(f"array_except(array({', '.join(keys)}), array(NULL)) AS segments")


def _find_candidate_lines(lines: DataFrame) -> DataFrame:
    segments = lines.select("first.*", explode("segments").alias("segment"))
    shared_segments = write_checkpoint(
        segments.groupBy("segment").count().filter("count > 1").select("segment")
    )
    candidates = segments.join(shared_segments, "segment", "semi")
    return write_checkpoint(
        candidates.groupBy(DOC_KEY_COLUMNS).agg(
            collect_set("line_no").alias("line_nos")
        )
    )


def _attach_line_text(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    docs_with_lines = with_columns_once(
        join_doc_results(texts, candidates), lines=split("text", "\n")
    )
    line = _trim_line(get("lines", "line_no")).alias("line")
    candidate_lines = docs_with_lines.withColumn("line_no", explode("line_nos")).select(
        struct(*_LINE_KEY_COLUMNS).alias("place"), line
    )
    return write_checkpoint(
        candidate_lines.distinct().withColumn("line_id", monotonically_increasing_id())
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of the ``lines`` that are within ``max_edits`` of an earlier line."""
    schema = "line_id long, variant long, gaps array<int>"
    variants = map_batches(
        lines.select("line_id", "line"),
        lambda batch: _generate_deletion_variants(batch, max_edits),
        schema,
    )
    variant_flags = variants.groupBy("variant").agg(
        (F.min("line_id") < F.max("line_id")).alias("several")
    )
    shared_variants = write_checkpoint(
        variant_flags.filter("several").select("variant")
    )
    postings = write_checkpoint(
        variants.join(shared_variants, "variant", "semi").join(
            lines.drop("line"), "line_id"
        )
    )

    patterns = postings.select(
        "variant", "place", "line_id", inline(_gap_patterns(max_edits))
    )
    swapped_patterns = patterns.withColumns({"own": col("other"), "other": col("own")})
    join_keys = ["variant", "own", "other", "common"]
    earliest_lines = write_checkpoint(
        swapped_patterns.groupBy(join_keys).agg(
            F.min(struct("place", "line_id")).alias("leader")
        )
    )
    candidates = (
        patterns.join(earliest_lines, join_keys)
        .filter("leader.place < place")
        .select("line_id", col("leader.line_id").alias("leader_id"))
        .distinct()
        .join(lines, "line_id")
        .join(lines.selectExpr("line_id AS leader_id", "line AS earlier"), "leader_id")
    )

    def verify_candidates(batch: pa.RecordBatch) -> Iterator[Columns]:
        pairs = zip(
            batch["line"].to_pylist(), batch["earlier"].to_pylist(), strict=True
        )
        is_near_duplicate = pa.array(
            [
                is_within_edit_distance(line, earlier_line, max_edits)
                for line, earlier_line in pairs
            ],
            pa.bool_(),
        )
        yield {
            name: batch[name].filter(is_near_duplicate) for name in _LINE_KEY_COLUMNS
        }

    line_pairs = candidates.select("place.*", "line", "earlier")
    return map_batches(
        line_pairs, verify_candidates, "doc_id long, version int, line_no int"
    )


def _gap_patterns(max_edits: int) -> Column:
    """Enumerate the deletion patterns that match within ``max_edits``, given a line's deletion positions (``gaps``).

    Deleting at the same gap in both lines counts as one substitution, not two edits. Lines with ``own`` and ``other``
    deletions therefore match if they have at least ``own + other - max_edits`` gaps in ``common``.
    """
    when_clauses = []
    for own_deletions in range(max_edits + 1):
        patterns = [
            f"struct({own_deletions} AS own, {other_deletions} AS other, xxhash64({', '.join(['0', *common_gaps])}) AS common)"
            for other_deletions in range(max_edits + 1)
            for common_gaps in combinations(
                (f"gaps[{gap_idx}]" for gap_idx in range(own_deletions)),
                max(own_deletions + other_deletions - max_edits, 0),
            )
        ]
        when_clauses.append(f"WHEN {own_deletions} THEN array({', '.join(patterns)})")
    return expr(f"CASE size(gaps) {' '.join(when_clauses)} END")


def _generate_deletion_variants(
    batch: pa.RecordBatch, max_edits: int
) -> Iterator[Columns]:
    """Yield batches of every line's hashed deletion variants and their deletion positions (``gaps``)."""

    def to_columns(variants: list[tuple[int, np.ndarray, np.ndarray]]) -> Columns:
        line_ids, hashes, gaps = zip(*variants, strict=True)
        variant_counts, deletion_counts = zip(
            *(gap_matrix.shape for gap_matrix in gaps), strict=True
        )
        flat_gaps = np.concatenate([gap_matrix.ravel() for gap_matrix in gaps])
        return {
            "line_id": np.repeat(line_ids, variant_counts),
            "variant": np.concatenate(hashes).view(np.int64),
            "gaps": to_list_array(
                flat_gaps,
                lengths_to_offsets(np.repeat(deletion_counts, variant_counts)),
            ),
        }

    buffer, buffered_count = [], 0
    for line_id, line in zip(
        batch["line_id"].to_pylist(), batch["line"].to_pylist(), strict=True
    ):
        for hashes, gaps in _deletion_neighbourhood(line, max_edits):
            buffer.append((line_id, hashes, gaps))
            if (buffered_count := buffered_count + len(hashes)) >= _VARIANTS_PER_BATCH:
                yield to_columns(buffer)
                buffer, buffered_count = [], 0
    if buffer:
        yield to_columns(buffer)


def _deletion_neighbourhood(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield variant hashes, each with a row of ascending gaps. The last deletion is vectorized over all positions."""
    char_hashes = mix64(
        np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64)
    )
    yield RollingHash(char_hashes).of(np.array([0]), np.array([len(line)])), np.empty(
        (1, 0), np.int64
    )
    for prior_deletions in range(max_edits):
        for deleted_positions in combinations(
            range(len(line)) if prior_deletions else (), prior_deletions
        ):
            gaps = [position - i for i, position in enumerate(deleted_positions)]
            last_gaps = np.arange(max(gaps, default=0), len(line) - prior_deletions)
            hashes = RollingHash(
                np.delete(char_hashes, deleted_positions)
            ).without_each()[last_gaps]
            yield hashes, np.column_stack(
                [*(np.full(len(last_gaps), gap) for gap in gaps), last_gaps]
            )


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``, in time linear in the string lengths."""
    if not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_length = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_length + a :], right[prefix_length + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )

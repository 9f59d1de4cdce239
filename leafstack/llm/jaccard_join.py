"""Exact document self-join on the Jaccard similarity of word shingles, with set-relation skipping.

1. Deduplicate documents by shingle set. Prune sets that share too few shingles with the rest of the corpus to match
   any other set, which eliminates most of a corpus.
2. Sort each remaining set's shared shingles by ascending frequency, and cluster similar sets around a pivot into a
   *pivot group* (the ``family`` column).
3. Aggregate each shingle's posting list into one block per pivot group. Skip entire blocks that fail the size or
   position filter.
4. Compare the remaining pivot groups in bounded-size tiles with :mod:`~leafstack.llm.jaccard_tiles`, which applies
   the position filter within blocks and computes a set's overlaps incrementally from those of a similar set.

Shingles are compared by 64-bit hashes, and sets by 128-bit digests.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from leafstack.llm import jaccard_tiles
from leafstack.llm.arrays import (
    RollingHash,
    Words,
    run_start_mask,
    expand_counts,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from leafstack.llm.collisions import count_collisions_per_variant, make_record_dtype
from leafstack.llm.components import connected_components, find_component_roots
from leafstack.llm.corpus import DOC_KEY_COLUMNS, Corpus, join_doc_results
from leafstack.llm.execution import Columns, map_batches, map_texts, write_checkpoint

_DIGEST_COLUMNS = ["digest", "digest_rest"]
_DIGEST_COUNT_COLUMNS = (*_DIGEST_COLUMNS, "copies")
_CHUNK_TOKENS = 64 * 1024
_TOKENS_PER_SET = 128
_RECORD_DTYPE = make_record_dtype()
_LINK_SCHEMA = "doc_id long, other_doc_id long, jaccard double"


def similarity_groups(
    docs: DataFrame, *, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the connected component) per row.

    A document's shingle set is its distinct n-grams of ``words`` words after ASCII lowercasing; a shorter text is a
    single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``. Sets already
    connected through their pivot are not compared pairwise, so a large group of near-duplicates takes linear time.

    Null or blank texts have an empty set and no links; long texts are not truncated. Rows that share an id form one
    node with the links of all their texts. Rows with a null id are excluded from matching and get a null component.
    Empty input returns no rows. Other columns are ignored.
    """
    return _assign_groups(Corpus(docs).texts(), words, threshold).select(
        "doc_id", "n_shingles", "component_id"
    )


def keep_one_per_group(
    docs: DataFrame, *, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`similarity_groups`, preserving all columns.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    corpus = Corpus(docs)
    duplicate_keys = write_checkpoint(
        _assign_groups(corpus.texts(), words, threshold)
        .filter("component_id < doc_id")
        .select(DOC_KEY_COLUMNS)
    )
    deduplicated = join_doc_results(
        corpus.rows.filter("doc_id IS NOT NULL"), duplicate_keys, "anti"
    ).dropDuplicates(DOC_KEY_COLUMNS)
    return corpus.restore(
        deduplicated.unionByName(corpus.rows.filter("doc_id IS NULL"))
    )


def similar_pairs(
    docs: DataFrame, *, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each similar pair of distinct shingle sets once, as ``doc_id``, ``other_doc_id`` and ``jaccard``.

    Each set is represented by its smallest document id; :func:`link_counts` maps every document to that id. Shingling
    and edge cases follow :func:`similarity_groups`. Prefer that function for corpora with large groups of
    near-duplicates, where the number of pairs is quadratic in the group size.
    """
    texts = Corpus(docs).texts()
    sets = _distinct_sets(_compute_set_digests(texts, words))
    return _find_links(
        _build_ordered_sets(texts, sets, words, _to_fraction(threshold)),
        _to_fraction(threshold),
        spanning=False,
    )


def link_counts(
    docs: DataFrame, *, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``representative_id`` (the smallest id with the same shingle set) and ``n_links`` per row.

    ``n_links`` is the number of other rows directly linked to the row. Identical sets are counted without being
    compared, and each tile pre-aggregates its links, so pairs are never shuffled. Unlike :func:`similarity_groups`,
    this compares all distinct sets within a pivot group.

    Duplicate rows link to each other. A row with no words or a null id has no links and is its own representative.
    Long texts are not truncated, empty input returns no rows, and other columns are ignored.
    """
    texts = Corpus(docs).texts()
    exact_threshold = _to_fraction(threshold)
    doc_digests = _compute_set_digests(texts, words)
    sets = _distinct_sets(doc_digests, count("*").alias("copies"))
    tiles = _build_tiles(
        _assign_pivots(
            _build_ordered_sets(
                texts, sets, words, exact_threshold, _DIGEST_COUNT_COLUMNS
            ),
            exact_threshold,
        ),
        exact_threshold,
        _DIGEST_COUNT_COLUMNS,
    )

    def count_batch_links(batch: pa.RecordBatch) -> Iterator[Columns]:
        for left, right in zip(
            batch["probing_sets"], batch["indexed_sets"], strict=True
        ):
            yield _count_tile_links(left.values, right.values, exact_threshold)

    partial_counts = map_batches(
        tiles, count_batch_links, "digest long, digest_rest long, others long"
    )
    totals = sets.join(
        partial_counts.groupBy(_DIGEST_COLUMNS).agg(F.sum("others").alias("others")),
        _DIGEST_COLUMNS,
        "left",
    )
    totals = write_checkpoint(
        totals.selectExpr(
            *_DIGEST_COLUMNS,
            "doc_id AS first",
            "coalesce(others, 0) + copies - 1 AS links",
        )
    )
    return doc_digests.join(totals, _DIGEST_COLUMNS, "left").selectExpr(
        "doc_id",
        "if(doc_id IS NULL, NULL, coalesce(first, doc_id)) AS representative_id",
        "if(doc_id IS NULL, 0, coalesce(links, 0)) AS n_links",
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0.001 <= threshold <= 1:
        raise ValueError("threshold must be between 0.001 and 1.")
    return Fraction(threshold).limit_denominator(10**6)


def _assign_groups(texts: DataFrame, words: int, threshold: float) -> DataFrame:
    exact_threshold = _to_fraction(threshold)
    doc_digests = _compute_set_digests(texts, words)
    sets = _distinct_sets(doc_digests)
    links = _find_links(
        _build_ordered_sets(texts, sets, words, exact_threshold),
        exact_threshold,
        spanning=True,
    )
    components = connected_components(links.drop("jaccard")).toDF("doc_id", "root")
    roots = write_checkpoint(
        sets.join(components, "doc_id", "left").select(
            *_DIGEST_COLUMNS, expr("coalesce(root, doc_id) AS root")
        )
    )
    component_id = expr(
        "if(doc_id IS NULL, NULL, coalesce(root, doc_id)) AS component_id"
    )
    return doc_digests.join(roots, _DIGEST_COLUMNS, "left").select(
        *DOC_KEY_COLUMNS, col("size").alias("n_shingles"), component_id
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, their offsets, and the set digest as two 64-bit halves."""
    words = Words.split(*flatten_bytes(pc.ascii_lower(texts)))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    doc_idx, position = expand_counts(shingle_counts)
    start = words.offsets[doc_idx] + position
    shingles = RollingHash(words.hashes()).of(
        start, start + np.minimum(word_counts, shingle_size)[doc_idx]
    )
    for begin, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        shingles[begin:end].sort()
    distinct_mask = run_start_mask(shingles, doc_idx)
    shingles, offsets = (
        shingles[distinct_mask],
        lengths_to_offsets(distinct_mask)[lengths_to_offsets(shingle_counts)],
    )
    digests = b"".join(
        xxhash.xxh3_128_digest(shingles[begin:end])
        for begin, end in pairwise(offsets.tolist())
    )
    return shingles, offsets, np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _compute_set_digests(texts: DataFrame, shingle_size: int) -> DataFrame:
    if shingle_size < 1:
        raise ValueError("A shingle needs at least one word.")

    def digest_batch(batch: pa.RecordBatch) -> Columns:
        _, offsets, digests = _build_shingle_sets(batch["text"], shingle_size)
        set_metadata = {
            "digest": digests[0],
            "digest_rest": digests[1],
            "size": np.diff(offsets),
        }
        return {name: batch[name] for name in DOC_KEY_COLUMNS} | set_metadata

    return write_checkpoint(
        map_texts(
            texts,
            digest_batch,
            "doc_id long, version int, digest long, digest_rest long, size long",
        )
    )


def _distinct_sets(doc_digests: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per distinct non-empty set, with its lowest-id document and any ``extra_aggs``."""
    first_doc_aggs = [
        F.min("doc_id").alias("doc_id"),
        min_by("version", "doc_id").alias("version"),
    ]
    return write_checkpoint(
        doc_digests.filter("size > 0 AND doc_id IS NOT NULL")
        .groupBy(*_DIGEST_COLUMNS, "size")
        .agg(*first_doc_aggs, *extra_aggs)
    )


def _filter_by_shared_shingles(
    texts: DataFrame, sets: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Keep sets sharing at least a ``threshold`` fraction of their shingles. Errors only cause false positives."""

    def emit_records(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets, digests = _build_shingle_sets(batch["text"], shingle_size)
        records = np.zeros(len(shingles), _RECORD_DTYPE)
        records["variant"] = digests[0].view(np.uint64)[offsets_to_row_indices(offsets)]
        return shingles, records

    shared_counts = sets.join(
        count_collisions_per_variant(texts, emit_records, _RECORD_DTYPE).toDF(
            "digest", "shared"
        ),
        "digest",
    )
    return write_checkpoint(
        shared_counts.filter(
            f"shared * {threshold.denominator} >= size * {threshold.numerator}"
        ).select(DOC_KEY_COLUMNS)
    )


def _build_ordered_sets(
    texts: DataFrame,
    sets: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return candidate sets with their shared ``tokens`` in ascending frequency order and a ``typical`` score.

    The score is highest when a set's tokens have similar frequencies, as in the original of many edited copies.
    ``passthrough_columns`` are copied from ``sets``.
    """

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets, _ = _build_shingle_sets(batch["text"], shingle_size)
        return {name: batch[name] for name in DOC_KEY_COLUMNS} | {
            "tokens": to_list_array(shingles.view(np.int64), offsets)
        }

    candidates = join_doc_results(
        texts, _filter_by_shared_shingles(texts, sets, shingle_size, threshold), "semi"
    ).dropDuplicates(DOC_KEY_COLUMNS)
    full_sets = map_texts(
        candidates, shingle_batch, "doc_id long, version int, tokens array<long>"
    )
    full_sets = write_checkpoint(
        full_sets.selectExpr(
            "*",
            "monotonically_increasing_id() AS set_id",
            "bigint(size(tokens)) AS size",
        )
    )
    set_metadata = full_sets.drop("tokens")
    if passthrough_columns:
        set_metadata = join_doc_results(
            set_metadata, sets.select(*DOC_KEY_COLUMNS, *passthrough_columns)
        )
    postings = full_sets.select("set_id", explode("tokens").alias("token"))
    frequencies = write_checkpoint(
        postings.groupBy("token").agg(count("*").alias("sets")).filter("sets > 1")
    )
    return write_checkpoint(
        postings.join(frequencies, "token")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(sort_array(collect_list(struct("sets", "token"))).alias("shared"))
        .join(set_metadata, "set_id")
        .filter(
            f"size(shared) * {threshold.denominator}L >= size * {threshold.numerator}"
        )
        .selectExpr("*", "shared[int(size(shared) / 2)].sets AS usual")
        .selectExpr(
            "set_id",
            "doc_id",
            "size",
            "shared.token AS tokens",
            "2 * size(filter(shared.sets, sets -> sets BETWEEN usual / 2 AND usual * 2)) - size AS typical",
            *passthrough_columns,
        )
    )


def _build_prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix token of each set, with the ``largest`` set size that can match from its position."""
    numerator, denominator = threshold.as_integer_ratio()
    prefix = f"slice(tokens, 1, int(shared + 1 - (size * {numerator} + {denominator - 1}) DIV {denominator}))"
    return (
        sets.selectExpr("*", "bigint(size(tokens)) AS shared")
        .selectExpr("* EXCEPT (tokens)", f"posexplode({prefix}) AS (position, token)")
        .selectExpr(
            "*",
            f"(shared - position) * {numerator + denominator} DIV {numerator} - size AS largest",
        )
    )


def _assign_pivots(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set a pivot (the most ``typical`` set in its posting lists) and check whether the two are linked.

    Sets with too few shared tokens to match a set of their own size form separate groups, which are never indexed.
    """
    numerator, denominator = threshold.as_integer_ratio()
    postings = _build_prefix_postings(sets, threshold)
    token_pivots = write_checkpoint(
        postings.groupBy("token").agg(F.max(struct("typical", "set_id")).alias("head"))
    )
    pivots = (
        postings.join(token_pivots, "token")
        .groupBy("set_id")
        .agg(F.max("head")["set_id"].alias("pivot"))
    )
    pivot_lookup = sets.selectExpr(
        "set_id AS pivot", "struct(doc_id, size, tokens) AS other"
    )
    return write_checkpoint(
        sets.join(pivots, "set_id")
        .join(pivot_lookup, "pivot")
        .selectExpr(
            "*", "bigint(size(array_intersect(tokens, other.tokens))) AS overlap"
        )
        .selectExpr(
            "*",
            f"overlap * {numerator + denominator} >= (size + other.size) * {numerator} AS linked",
        )
        .selectExpr(
            "*",
            f"NOT linked AND size(tokens) * {numerator + denominator}L < size * {2 * numerator} AS unusual",
        )
        .selectExpr(
            *sets.columns,
            "other.doc_id AS other_doc_id",
            "overlap / (size + other.size - overlap) AS jaccard",
            "struct(pivot, linked, unusual) AS family",
        )
    )


def _find_pivot_group_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (probing, indexed) group pairs whose blocks pass the size and position filters for some token."""
    postings = _build_prefix_postings(members, threshold)
    size_bounds = [
        F.min("size").alias("smallest"),
        F.max(least("largest", "size")).alias("largest"),
    ]
    probing = write_checkpoint(
        postings.groupBy("token", "family").agg(*size_bounds)
    ).alias("probing")
    size_bounds = [F.min("size").alias("smallest"), F.max("largest").alias("largest")]
    indexed = write_checkpoint(
        postings.filter("largest >= size").groupBy("token", "family").agg(*size_bounds)
    ).alias("indexed")
    return (
        probing.join(indexed, "token")
        .filter(
            "probing.largest >= indexed.smallest AND indexed.largest >= probing.smallest"
        )
        .selectExpr("probing.family AS probing", "indexed.family AS indexed")
        .distinct()
    )


def _build_tiles(
    members: DataFrame,
    threshold: Fraction,
    passthrough_columns: Sequence[str] = (),
    spanning: bool = False,
) -> DataFrame:
    """Return the chunk pairs to compare. ``spanning`` skips pairs within a group already connected by its pivot."""
    pairs = _find_pivot_group_pairs(members, threshold)
    if spanning:
        pairs = pairs.filter("NOT (probing = indexed AND probing.linked)")

    chunk_count = ceil(F.sum(size("tokens") + _TOKENS_PER_SET) / _CHUNK_TOKENS)
    chunks_per_group = write_checkpoint(
        members.groupBy("family").agg(least(chunk_count, count("*")).alias("chunks"))
    )
    # Sort the most typical set first, so the other sets' overlaps can be computed incrementally from it.
    set_struct = struct(
        "typical", "set_id", "doc_id", "size", "tokens", *passthrough_columns
    )
    chunks = members.join(chunks_per_group, "family").withColumn(
        "chunk", pmod(xxhash64("set_id"), col("chunks"))
    )
    # Repartition to avoid skew: with the join's partitioning, one task would aggregate all chunks of a large group.
    chunks = chunks.repartition("family", "chunk")
    chunks = chunks.groupBy("family", "chunk").agg(
        sort_array(collect_list(set_struct), asc=False)
    )
    for side in ("probing", "indexed"):
        chunk_ids = explode(sequence(lit(0), col("chunks") - 1))
        pairs = (
            pairs.join(chunks_per_group.toDF(side, "chunks"), side)
            .withColumn(f"{side}_chunk", chunk_ids)
            .drop("chunks")
        )
    for side in ("probing", "indexed"):
        pairs = pairs.join(
            chunks.toDF(side, f"{side}_chunk", f"{side}_sets").hint("merge"),
            [side, f"{side}_chunk"],
        )
    return pairs.select("probing_sets", "indexed_sets")


def _find_links(sets: DataFrame, threshold: Fraction, *, spanning: bool) -> DataFrame:
    """Return all links between sets or, if ``spanning``, only enough to preserve the connected components."""
    members = _assign_pivots(sets, threshold)

    def compare_tiles(batch: pa.RecordBatch) -> Iterator[Columns]:
        tiles = zip(batch["probing_sets"], batch["indexed_sets"], strict=True)
        tile_links = [
            _find_tile_links(left.values, right.values, threshold, spanning)
            for left, right in tiles
        ]
        doc_ids, other_doc_ids, similarities = map(
            np.concatenate, zip(*tile_links, strict=True)
        )
        yield {
            "doc_id": doc_ids,
            "other_doc_id": other_doc_ids,
            "jaccard": similarities,
        }

    links = map_batches(
        _build_tiles(members, threshold, spanning=spanning), compare_tiles, _LINK_SCHEMA
    )
    return (
        links.unionByName(members.filter("family.linked").select(links.columns))
        if spanning
        else links
    )


def _find_tile_links(
    left_chunk: pa.StructArray,
    right_chunk: pa.StructArray,
    threshold: Fraction,
    spanning: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    probing = jaccard_tiles.Sets.of(left_chunk)
    indexed = jaccard_tiles.Sets.of(right_chunk)
    left, right, overlap = jaccard_tiles.links(probing, indexed, threshold)
    if not spanning:
        union_size = probing.sizes[left] + indexed.sizes[right] - overlap
        return probing.doc_ids[left], indexed.doc_ids[right], overlap / union_size
    doc_ids = np.concatenate([probing.doc_ids, indexed.doc_ids])
    roots = doc_ids[
        find_component_roots(len(doc_ids), left, right + len(probing.doc_ids))
    ]
    non_root_mask = roots != doc_ids
    return (
        doc_ids[non_root_mask],
        roots[non_root_mask],
        np.full(non_root_mask.sum(), np.nan),
    )


def _count_tile_links(
    left_chunk: pa.StructArray, right_chunk: pa.StructArray, threshold: Fraction
) -> Columns:
    """Return the digest of each linked set in a tile and ``others``, the total row count of the sets it links to."""
    left, right, _ = jaccard_tiles.links(
        *map(jaccard_tiles.Sets.of, (left_chunk, right_chunk)), threshold
    )
    tile_sets = pa.concat_arrays([left_chunk, right_chunk])
    right = right + len(left_chunk)
    row_counts = tile_sets.field("copies").to_numpy()
    neighbour_counts = np.bincount(
        np.hstack([left, right]), row_counts[np.hstack([right, left])], len(tile_sets)
    ).astype(np.int64)
    return {
        name: tile_sets.field(name).filter(neighbour_counts > 0)
        for name in _DIGEST_COLUMNS
    } | {"others": neighbour_counts[neighbour_counts > 0]}

"""Exact near-duplicate detection among embeddings by PCA-ordered, tiled comparison.

Rotating unit vectors onto their principal axes preserves cosine similarity but concentrates most of the variance in
the leading dimensions. Each pair of tiles is multiplied over those dimensions first. The remaining dimensions add at
most the product of the residual norms, so a vector is pruned as soon as none of its pairs can reach the threshold.
Once few candidate pairs remain, they are evaluated pairwise and each is pruned by its own upper bound.

The same axes partition the vectors into grid cells as wide as the maximum distance between near-duplicates, so only
the same or neighbouring cells are compared. Dense cells are split into several tiles, and identical vectors are
deduplicated beforehand.
"""

import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
    zip_with,
)

from leafstack.llm.arrays import flatten_values, to_list_array
from leafstack.llm.components import connected_components, find_component_roots
from leafstack.llm.execution import (
    Columns,
    map_batches,
    map_partitions,
    write_checkpoint,
)

_GRID_AXES = 2
_INITIAL_DIMENSIONS = 16
_PAIR_DIMENSIONS = 64
# Approximate cost of a standalone dot product relative to one element of a matrix product.
_PAIR_COST = 64
_ROUNDING_TOLERANCE = 1e-9
_MATCH_SCHEMA = "node long, root long, links long"


def near_duplicate_vectors(
    embeddings_df: DataFrame,
    *,
    threshold: float = 0.98,
    within: str | None = "label",
    tile_rows: int = 1024
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two rows match if they have the same non-null value in the ``within`` column, their vectors have the same
    dimension, and their double-precision cosine similarity is at least ``threshold``. There are no false negatives.
    ``n_links`` counts the other rows that match directly, ``component_id`` is the smallest id in the connected
    component, and only the row with that id is ``kept``.

    Rows with a null id, or with a vector that is null, empty, all zeros or contains null or non-finite values, match
    nothing and are kept. Duplicate rows match each other. Empty input gives empty output. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    group_key = col(within) if within else lit(0)
    input_df = embeddings_df.select(
        col("vec_id").cast("long"), group_key.alias("label"), "embedding"
    )
    is_valid = expr(
        """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    ).eqNullSafe(True)
    grouped = input_df.filter(is_valid).groupBy("label", "embedding")
    deduped_df = grouped.agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
    vectors_df = write_checkpoint(
        deduped_df.withColumn("node", monotonically_increasing_id())
    )

    axes = _compute_principal_axes(vectors_df)
    pairs_df = _build_tile_pairs(
        _assign_grid_cells(vectors_df, axes, threshold), tile_rows
    )
    matches_df = write_checkpoint(
        map_batches(
            pairs_df,
            lambda batch: _compare_tiles(batch, axes, threshold),
            _MATCH_SCHEMA,
        )
    )
    degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = vectors_df.join(degrees_df, "node", "left").join(
        connected_components(matches_df.drop("links")), "node", "left"
    )
    nodes_df = write_checkpoint(
        nodes_df.withColumn("root", coalesce("component_id", "node")).drop(
            "component_id"
        )
    )
    components_df = write_checkpoint(
        nodes_df.groupBy("root").agg(F.min("first").alias("component_id"))
    )

    clustered_df = input_df.filter(is_valid).join(
        nodes_df.join(components_df, "root"), ["label", "embedding"]
    )
    return (
        clustered_df.selectExpr(
            "vec_id", "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
        )
        .union(input_df.filter(~is_valid).selectExpr("vec_id", "0L", "vec_id"))
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


class _Tile(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.StructArray) -> "_Tile":
        return cls(
            rows.field("node").to_numpy(),
            rows.field("copies").to_numpy(),
            _to_scaled_matrix(rows.field("embedding")),
        )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaling each by a power of two to avoid over- or underflow in squares."""
    matrix = flatten_values(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _project_onto_axes(
    matrix: np.ndarray, axes: np.ndarray | None = None
) -> np.ndarray:
    """Normalize the vectors and project them onto ``axes`` if the dimensions match. Results are exact either way."""
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (
        normalized @ axes
        if axes is not None and len(axes) == matrix.shape[1]
        else normalized
    )


def _compute_principal_axes(vectors_df: DataFrame) -> np.ndarray:
    """Return the principal axes, by descending variance, of the normalized vectors of the most common dimension."""
    length_counts_df = vectors_df.groupBy(size("embedding").alias("length")).count()
    dim = (length_counts_df.orderBy(desc("count"), "length").first() or [1])[0]

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.pad(
                _project_onto_axes(_to_scaled_matrix(batch["embedding"])),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            partial_moments += augmented.T @ augmented
        yield {
            "cell": np.arange(partial_moments.size),
            "value": partial_moments.ravel(),
        }

    common_dim_df = vectors_df.filter(size("embedding") == dim).select("embedding")
    sums = (
        map_partitions(common_dim_df, compute_moments, "cell int, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    moments = np.bincount(
        sums[0].to_numpy(), sums[1].to_numpy(), (dim + 1) ** 2
    ).reshape(dim + 1, -1)
    scatter = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) / max(
        moments[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1].copy()


def _assign_grid_cells(
    vectors_df: DataFrame, axes: np.ndarray, threshold: float
) -> DataFrame:
    cell_width = math.sqrt(2 - 2 * (threshold - _ROUNDING_TOLERANCE))

    @arrow_udf("array<int>")
    def compute_grid_cell(embedding: pa.Array) -> pa.Array:
        lengths = embedding.value_lengths().to_numpy()
        cells = np.zeros((len(embedding), _GRID_AXES), np.int32)
        for length in np.unique(lengths):
            coords = _project_onto_axes(
                _to_scaled_matrix(embedding.filter(lengths == length)),
                axes[:, :_GRID_AXES],
            )[:, :_GRID_AXES]
            cells[lengths == length, :length] = np.floor(coords / cell_width)
        return to_list_array(cells.ravel(), np.arange(len(cells) + 1) * _GRID_AXES)

    return write_checkpoint(
        vectors_df.withColumns(
            {"length": size("embedding"), "cell": compute_grid_cell("embedding")}
        )
    )


def _build_tile_pairs(vectors_df: DataFrame, tile_rows: int) -> DataFrame:
    """Return each pair of tiles in the same or neighbouring cells exactly once."""
    cell_keys = ["label", "length", "cell"]
    cells_df = write_checkpoint(
        vectors_df.groupBy(cell_keys).agg(ceil(count("*") / tile_rows).alias("tiles"))
    )
    salted_df = vectors_df.join(cells_df, cell_keys).withColumn(
        "tile", pmod(xxhash64("node"), col("tiles"))
    )
    # Repartition to avoid skew: with the join's partitioning, one task would aggregate all tiles of a dense cell.
    salted_df = salted_df.repartition(*cell_keys, "tile")
    tiles_df = salted_df.groupBy(*cell_keys, "tile").agg(
        collect_list(struct("node", "copies", "embedding")).alias("rows")
    )

    forward_offsets = [
        lit(list(offset))
        for offset in product((-1, 0, 1), repeat=_GRID_AXES)
        if offset >= (0,) * _GRID_AXES
    ]
    tile_ids_df = cells_df.withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    ).drop("tiles")
    pairs_df = (
        tile_ids_df.toDF("label", "length", "own_cell", "own_tile")
        .withColumn("step", explode(array(forward_offsets)))
        .withColumn(
            "cell", zip_with("own_cell", "step", lambda coord, offset: coord + offset)
        )
        .join(tile_ids_df, cell_keys)
        .filter("cell != own_cell OR tile >= own_tile")
    )
    return (
        pairs_df.join(tiles_df.hint("merge"), [*cell_keys, "tile"])
        .selectExpr(
            "label", "length", "own_cell AS cell", "own_tile AS tile", "rows AS others"
        )
        .join(tiles_df.hint("merge"), [*cell_keys, "tile"])
        .select("rows", "others")
    )


def find_pairs_above_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and dot products of rotated unit vector pairs with similarity at least ``threshold``."""
    rows, columns, products, dims_processed = _compute_partial_dot_products(
        left, right, threshold
    )
    # Squared norms over each pair's remaining dimensions, padded to absorb rounding error in the subtractions below.
    residuals = (
        np.stack(
            [
                _squared_norms(left[:, dims_processed:])[rows],
                _squared_norms(right[:, dims_processed:])[columns],
            ]
        )
        + _ROUNDING_TOLERANCE
    )
    for start in range(dims_processed, left.shape[1], _PAIR_DIMENSIONS):
        block = slice(start, start + _PAIR_DIMENSIONS)
        subvectors = np.stack([left[rows, block], right[columns, block]])
        products = products + np.vecdot(*subvectors)
        residuals = residuals - _squared_norms(subvectors)
        is_candidate = products + np.sqrt(residuals.prod(axis=0)) >= threshold
        rows = rows[is_candidate]
        columns = columns[is_candidate]
        products = products[is_candidate]
        residuals = residuals[:, is_candidate]
    is_match = products >= threshold
    return rows[is_match], columns[is_match], products[is_match]


def _compute_partial_dot_products(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the pairs that can still reach ``threshold``, their partial dot products and the dimension count used.

    Whole tiles are multiplied only while many candidate pairs remain. Stopping on the number of remaining rows would
    not work: when a tile is compared with itself, every vector matches itself and is never pruned.
    """
    rows = np.arange(len(left))
    columns = np.arange(len(right))
    products = np.zeros((len(left), len(right)))
    dims_processed = 0
    while True:
        end = max(2 * dims_processed, _INITIAL_DIMENSIONS)
        products += (
            left[rows, dims_processed:end] @ right[columns, dims_processed:end].T
        )
        residual_bound = np.outer(
            np.linalg.norm(left[rows, end:], axis=1),
            np.linalg.norm(right[columns, end:], axis=1),
        )
        is_candidate = products + residual_bound >= threshold
        dims_processed = end
        if (
            dims_processed >= left.shape[1]
            or np.count_nonzero(is_candidate) * _PAIR_COST <= is_candidate.size
        ):
            row_idx, column_idx = np.divmod(np.flatnonzero(is_candidate), len(columns))
            return (
                rows[row_idx],
                columns[column_idx],
                products[row_idx, column_idx],
                dims_processed,
            )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        products = products[np.ix_(row_mask, column_mask)]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.vecdot(vectors, vectors)


def _compare_tiles(
    batch: pa.RecordBatch, axes: np.ndarray, threshold: float
) -> Iterator[Columns]:
    """For each pair of tiles, yield every matched vector's count of matching rows and its local component root."""
    for left_rows, right_rows in zip(batch["rows"], batch["others"], strict=True):
        left_tile = _Tile.of(left_rows.values)
        right_tile = _Tile.of(right_rows.values)
        rotated = _project_onto_axes(left_tile.vectors, axes), _project_onto_axes(
            right_tile.vectors, axes
        )
        left_idx, right_idx, cosine = find_pairs_above_threshold(
            *rotated, threshold - _ROUNDING_TOLERANCE
        )
        # Recompute borderline pairs from the original vectors, as rounding in the rotation could change the result.
        for pair in np.flatnonzero(cosine < threshold + _ROUNDING_TOLERANCE):
            a = left_tile.vectors[left_idx[pair]]
            b = right_tile.vectors[right_idx[pair]]
            cosine[pair] = a @ b / math.sqrt((a @ a) * (b @ b))
        is_match = cosine >= threshold
        if left_tile.nodes[0] in right_tile.nodes:
            is_match &= left_tile.nodes[left_idx] < right_tile.nodes[right_idx]
        if is_match.any():
            nodes, local_ids = np.unique(
                np.concatenate([left_tile.nodes, right_tile.nodes]), return_inverse=True
            )
            left_idx = left_idx[is_match]
            right_idx = right_idx[is_match]
            endpoints = local_ids[left_idx], local_ids[len(left_tile.nodes) + right_idx]
            degrees = np.bincount(
                np.hstack(endpoints),
                np.hstack([right_tile.copies[right_idx], left_tile.copies[left_idx]]),
                len(nodes),
            )
            roots = nodes[find_component_roots(len(nodes), *endpoints)]
            yield {
                "node": nodes[degrees > 0],
                "root": roots[degrees > 0],
                "links": degrees[degrees > 0].astype(np.int64),
            }

"""Test embedding deduplication against the full cosine similarity matrix."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from leafstack.llm.embedding_dedup import (
    near_duplicate_vectors,
    find_pairs_above_threshold,
)
from leafstack.sources.tables import create_literal_df
from tests.llm.corpora import find_connected_components, sort_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize(("length", "threshold"), [(64, 0.98), (40, 0.9), (3, 0.98)])
def test_clustered_vectors_match_brute_force(
    as_if_large, side_by_side, length, threshold
):
    def run_dedup(length, threshold):
        rng = np.random.default_rng(length)
        centroids = rng.normal(size=(12, length)) * np.linspace(2, 0.2, length)
        cluster_ids = np.maximum(rng.integers(-6, 12, 600), 0)
        noise = (
            rng.normal(size=(600, length))
            * rng.uniform(0.5, 2, (600, 1))
            * (1 - threshold) ** 0.5
        )
        vectors = centroids[cluster_ids] + noise
        labels = rng.integers(2, size=600)
        vectors[100:140] = vectors[0]
        vectors_df = create_literal_df(
            as_if_large,
            list(zip(range(600), vectors.tolist(), labels.tolist(), strict=True)),
            SCHEMA,
        )
        return (
            vectors,
            labels,
            near_duplicate_vectors(
                vectors_df, threshold=threshold, tile_rows=16
            ).collect(),
        )

    vectors, labels, actual = side_by_side(run_dedup)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    component_ids = find_connected_components(
        range(600), np.argwhere(adjacency).tolist()
    )
    assert sorted(map(tuple, actual)) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(600)
    ]


@pytest.mark.parametrize("length", [1, 16, 17, 80, 81, 384])
@pytest.mark.parametrize("clusters", [2, 300])
def test_early_termination_finds_all_pairs_for_dense_and_sparse_matches(
    length, clusters
):
    rng = np.random.default_rng(length)
    vectors = rng.normal(size=(clusters, length))[rng.integers(clusters, size=600)]
    vectors += rng.normal(size=vectors.shape) * 0.14
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for candidates in (unit_vectors, unit_vectors[:50], -unit_vectors[:1]):
        similarities = unit_vectors @ candidates.T
        rows, columns, dot_products = find_pairs_above_threshold(
            unit_vectors, candidates, 0.98
        )
        assert np.array_equal((rows, columns), np.nonzero(similarities >= 0.98))
        assert np.allclose(
            dot_products, similarities[rows, columns], rtol=0, atol=1e-12
        )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)),
        *[
            (20, [1.0, 0.0], None),
            (21, [1.0, 0.0], None),
            (22, [1.0, 0.0], 2),
            (None, [1.0, 0.0], 1),
        ],
        *[
            (30, [1.0, 0.0], 1),
            (30, [1.0, 0.0], 1),
            (31, [1e300, 0.0], 1),
            (32, [1e-300, -0.0], 1),
        ],
        *[
            (40, [1.0, 0.0, 0.0], 1),
            (41, [2.0, 0.1, 0.0], 1),
            (50, [3.0], 1),
            (51, [4.0], 1),
            (52, [-4.0], 1),
        ],
    ]
    conflicting_columns = {
        name: lit(0) for name in ("node", "first", "copies", "cell", "n_links", "kept")
    }
    actual_df = near_duplicate_vectors(
        create_literal_df(spark, rows, SCHEMA).withColumns(conflicting_columns)
    )
    assert sort_rows(actual_df) == sort_rows(
        [
            *(
                (vec_id, 0, vec_id, True)
                for vec_id in [*range(12), 20, 21, 22, None, 52]
            ),
            *[
                (30, 3, 30, True),
                (30, 3, 30, True),
                (31, 3, 30, False),
                (32, 3, 30, False),
            ],
            *[
                (40, 1, 40, True),
                (41, 1, 40, False),
                (50, 1, 50, True),
                (51, 1, 50, False),
            ],
        ]
    )


def test_threshold_is_inclusive_and_labels_can_be_ignored(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [4.0, 3.0], 2), (3, [4.0, -3.000000001], 3)]
    actual_df = near_duplicate_vectors(
        create_literal_df(spark, rows, SCHEMA), threshold=0.8, within=None
    )
    assert sort_rows(actual_df) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_empty_input(spark):
    assert near_duplicate_vectors(create_literal_df(spark, [], SCHEMA)).count() == 0

"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from leafstack.llm.components import connected_components
from leafstack.llm.jaccard_join import (
    keep_one_per_group,
    link_counts,
    similar_pairs,
    similarity_groups,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    find_connected_components,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def make_shingles(text, shingle_size):
    words = text.lower().split()
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def find_similar_pairs_brute_force(shingle_sets, threshold):
    pairs = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a] and shingle_sets[b]
    )
    scored_pairs = (
        (
            a,
            b,
            Fraction(
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            ),
        )
        for a, b in pairs
    )
    return [
        (a, b, float(jaccard))
        for a, b, jaccard in scored_pairs
        if jaccard >= Fraction(str(threshold))
    ]


def generate_near_duplicates(seed, count):
    """Generate texts that are mostly edited copies of one another, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for i in range(count):
        is_original = not texts or rng.random() < 0.1
        words = (
            generate_text(i, rng.randint(1, 90), 60)
            if is_original
            else rng.choice(texts)
        ).split()
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 3)] = generate_text(
                rng.random(), rng.randint(0, 3), 60
            ).split()
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("words", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.5), (2, 1.0)]
)
def test_groups_and_pairs_match_brute_force(
    as_if_large, side_by_side, words, threshold
):
    def run_join(words, threshold):
        texts = generate_near_duplicates(words, 250)
        docs_df = documents(as_if_large, texts)
        options = {"words": words, "threshold": threshold}
        return (
            texts,
            similarity_groups(docs_df, **options).collect(),
            similar_pairs(docs_df, **options).collect(),
        )

    texts, groups, pairs = side_by_side(run_join)
    shingle_sets = dict(enumerate(make_shingles(text, words) for text in texts))
    component_ids = find_connected_components(
        shingle_sets, find_similar_pairs_brute_force(shingle_sets, threshold)
    )
    assert sort_rows(groups) == sort_rows(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )
    distinct_sets = {
        doc_id: shingles
        for doc_id, shingles in shingle_sets.items()
        if list(shingle_sets.values()).index(shingles) == doc_id
    }
    assert sorted(
        (*sorted(pair[:2]), pair.jaccard) for pair in pairs
    ) == find_similar_pairs_brute_force(distinct_sets, threshold)


@pytest.mark.parametrize("count", [300, 0], ids=["copies and odd rows", "no rows"])
def test_link_counts_match_brute_force(as_if_large, side_by_side, count):
    def run_join(count):
        rows = (
            [
                *enumerate(generate_near_duplicates(3, count), 100),
                *make_edge_case_rows(),
                (31, "OTHER"),
            ]
            if count
            else []
        )
        return (
            rows,
            link_counts(
                with_conflicting_columns(documents(as_if_large, rows))
            ).collect(),
        )

    rows, actual = side_by_side(run_join)
    shingle_sets = dict(
        enumerate(
            make_shingles(text if text and doc_id is not None else "", 5)
            for doc_id, text in rows
        )
    )
    endpoints = [
        node
        for *pair, _ in find_similar_pairs_brute_force(shingle_sets, 0.8)
        for node in pair
    ]
    expected = []
    for i, (doc_id, _) in enumerate(rows):
        duplicate_ids = [
            rows[j][0]
            for j in shingle_sets
            if shingle_sets[j] and shingle_sets[j] == shingle_sets[i]
        ]
        expected.append(
            (doc_id, min(duplicate_ids, default=doc_id), endpoints.count(i))
        )
    assert sort_rows(actual) == sort_rows(expected)


def test_splitting_large_cluster_without_source_document_preserves_components(spark):
    rng = random.Random(1)
    original_words = generate_text("original", 110).split()
    texts = []
    for i in range(900):
        edit_positions = rng.sample(range(110), rng.randint(2, 3))
        texts.append(
            " ".join(
                f"e{i}" if position in edit_positions else word
                for position, word in enumerate(original_words)
            )
        )
    shingle_sets = dict(enumerate(make_shingles(text, 4) for text in texts))
    component_ids = find_connected_components(
        shingle_sets, find_similar_pairs_brute_force(shingle_sets, 0.85)
    )
    assert 1 < len(set(component_ids.values())) < 900
    groups_df = similarity_groups(documents(spark, texts), words=4, threshold=0.85)
    assert dict(groups_df.drop("n_shingles").collect()) == component_ids


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    letters = "a b c d e f g h i j k l m n o p q r s t".split()
    texts = [
        " ".join(letters),
        " ".join(letters[:17]).upper(),
        " ".join(letters[4:]),
        "É",
        "é",
    ]
    actual_df = similarity_groups(documents(spark, texts), words=1, threshold=0.85)
    assert sort_rows(actual_df) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 16, 2),
        (3, 1, 3),
        (4, 1, 4),
    ]


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (30, rows[10][1] + " more"), (31, "OTHER")])
    )
    groups = similarity_groups(docs_df).collect()
    expected = [*((doc_id, doc_id) for doc_id, _ in rows), (30, 20), (31, 21)]
    assert sort_rows((row.doc_id, row.component_id) for row in groups) == sort_rows(
        expected
    )
    assert {row.n_shingles for row in groups if row.doc_id in (0, 1, 2)} == {0}

    deduplicated_df = keep_one_per_group(docs_df)
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        set(rows)
    )


def test_empty_input(spark):
    assert similarity_groups(documents(spark, [])).count() == 0


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )

"""Test substring deduplication against brute force, and the consistency of the underlying recompression symbols."""

import random

import numpy as np
import pytest

from leafstack.llm.arrays import RollingHash, mix64
from leafstack.llm.recompression import recompress, window_anchors
from leafstack.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def deduplicate_substrings_brute_force(texts, window_size):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        words = text.split()
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        results.append((doc_id, retained_words, len(words), len(duplicate_positions)))
        seen.update(windows)
    return results


def generate_overlapping_texts(seed, count):
    """Generate texts that mix random words, single-word runs, periodic patterns and slices of earlier texts."""
    rng, texts = random.Random(seed), [["start"]]
    for _ in range(count):
        words = []
        for _ in range(rng.randint(0, 6)):
            source = rng.choice(texts)
            size = rng.randint(1, 70)
            start = rng.randint(0, len(source))
            new_words = generate_text(
                rng.random(), size, rng.choice([2, 3, 5000])
            ).split()
            words += rng.choice(
                [
                    new_words,
                    new_words[: rng.randint(1, 3)] * size,
                    source[start : start + size],
                ]
            )
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("alphabet", [2, 3, 6])
@pytest.mark.parametrize("window", [2, 5, 13, 20])
def test_equal_windows_have_equal_anchors_at_any_offset(alphabet, window):
    rng = np.random.default_rng(alphabet)
    base_ids = rng.integers(alphabet, size=300)
    word_ids = np.concatenate(
        [base_ids[start : start + 30] for start in rng.integers(300, size=500)]
    )
    word_hashes = mix64(word_ids.astype(np.uint64))
    anchor_by_window = {}
    for start, anchor in enumerate(
        window_anchors(word_hashes, RollingHash(word_hashes), window)
    ):
        assert (
            anchor_by_window.setdefault(
                word_ids[start : start + window].tobytes(), anchor
            )
            == anchor
        )


def test_recompression_shrinks_text_and_collapses_runs():
    word_hashes = mix64(
        np.concatenate([np.zeros(1000), np.arange(1, 1001)]).astype(np.uint64)
    )
    sizes = [len(level.names) for level in recompress(word_hashes, 4)]
    assert sizes[0] == 2000 and sizes[1] < 800 and sizes[4] < 370


@pytest.mark.parametrize("window", [1, 5, 13, 50])
def test_overlapping_texts_match_brute_force(as_if_large, side_by_side, window):
    def run_dedup(window):
        texts = generate_overlapping_texts(window, 300)
        actual = remove_repeated_passages(
            documents(as_if_large, texts, 5), window=window
        ).collect()
        return [
            (row.doc_id, row.text.split(), *row[2:]) for row in actual
        ], deduplicate_substrings_brute_force(texts, window)

    actual, expected = side_by_side(run_dedup)
    assert sorted(actual) == expected


def test_removes_only_duplicate_passages_and_preserves_whitespace(spark):
    texts = [
        "a b c d",
        " x\ta b\nc d  y\n\nz ",
        "a b k a b",
        "p q r p q r",
        "A b c",
        *["run " * 900] * 2,
    ]
    actual = (
        remove_repeated_passages(documents(spark, texts), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [texts[0], " x\ty\n\nz ", *texts[2:6], ""]
    assert [row.n_removed for row in actual] == [0, 4, 0, 0, 0, 0, 900]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (30, f"new {generate_text('twice', 30)}"),
        (30, "short"),
    ]
    actual = remove_repeated_passages(with_conflicting_columns(documents(spark, rows)))
    assert actual.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    actual = actual.collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        [*make_edge_case_rows(), (30, "new "), (30, "short")]
    )
    assert {(row.version, row.spans, row["a.b"]) for row in actual} == {
        ("version", "spans", "a.b")
    }
    assert {(row.n_words, row.n_removed) for row in actual if row.text is None} == {
        (0, 0)
    }


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0

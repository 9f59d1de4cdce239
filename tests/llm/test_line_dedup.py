"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from leafstack.llm.line_dedup import remove_repeated_lines, is_within_edit_distance
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def levenshtein(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


def deduplicate_lines_brute_force(texts, max_edits, min_length):
    seen, results = [], []
    for doc_id, text in enumerate(texts):
        retained_lines = []
        for raw_line in text.split("\n"):
            line = raw_line.strip()
            candidates = [
                seen_line
                for seen_line in seen
                if min(len(seen_line), len(line)) >= min_length
            ]
            if not line or not (
                line in seen
                or any(
                    levenshtein(seen_line, line) <= max_edits
                    for seen_line in candidates
                )
            ):
                retained_lines.append(raw_line)
            seen.append(line)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1,
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_random_lines_match_brute_force(as_if_large, side_by_side, max_edits):
    def run_dedup(max_edits):
        rng = random.Random(max_edits)
        lines = [
            "".join(rng.choices("aé🌿 ", k=rng.randint(0, 7 + 3 * max_edits)))
            for _ in range(240)
        ]
        texts = ["\n".join(lines[start : start + 6]) for start in range(0, 240, 6)]
        actual_df = remove_repeated_lines(
            documents(as_if_large, texts), max_edits=max_edits, min_near_length=4
        )
        return sort_rows(actual_df), sort_rows(
            deduplicate_lines_brute_force(texts, max_edits, 4)
        )

    actual, expected = side_by_side(run_dedup)
    assert actual == expected


def test_bounded_edit_distance_matches_levenshtein():
    rng = random.Random(0)
    for _ in range(2000):
        source, target = (
            "".join(rng.choices("ab", k=rng.randint(0, 6))) for _ in range(2)
        )
        assert is_within_edit_distance(source, target, 2) == (
            levenshtein(source, target) <= 2
        )


def test_handles_chained_near_duplicates_hot_keys_and_long_lines(spark):
    long_line = generate_text("long", 20_000)
    page_lines = [f"You are on page {chr(0x4E00 + i)}" for i in range(2000)]
    texts = [
        f"grow basil here\n{long_line}\nYes.",
        f" grow basel here\r\n{long_line}!\nYes!\nYes.",
        "grow basel hero",
        *page_lines,
    ]
    actual = dict(
        remove_repeated_lines(documents(spark, texts))
        .select("doc_id", "text")
        .collect()
    )
    assert [actual[doc_id] for doc_id in range(len(texts))] == [
        texts[0],
        "Yes!",
        "",
        page_lines[0],
        *[""] * 1999,
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [*make_edge_case_rows(), (30, "other\nnew"), (30, "newer\nother")]
    actual = remove_repeated_lines(with_conflicting_columns(documents(spark, rows)))
    assert actual.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_lines_removed",
    ]
    actual = actual.collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        [*make_edge_case_rows(), (30, "new"), (30, "newer")]
    )
    assert {(row.version, row.removed, row["a.b"]) for row in actual} == {
        ("version", "removed", "a.b")
    }
    assert {row.n_lines for row in actual if row.text is None} == {0}


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0

"""Test locally consistent parsing and the fingerprints derived from it."""

import random

import numpy as np
import pyarrow as pa
import pytest

from leafstack.llm.arrays import flatten_bytes
from leafstack.llm.fingerprints import (
    document_phrases,
    fingerprint_documents,
    fingerprint_texts,
    estimate_similarity,
    parse_phrases,
)
from leafstack.sources.tables import create_literal_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TEXT_WITHOUT_SPACES = "".join(random.Random(0).choices("天地玄黄宇宙洪荒", k=3000))


def fingerprint(text):
    return fingerprint_texts(pa.array([text], pa.string()))[0].as_py()


def parse_levels(text):
    return list(parse_phrases(*flatten_bytes(pa.array([text]))))


def test_each_level_at_least_halves_phrase_count_and_reuses_boundaries():
    levels = parse_levels(generate_text(0, 3000))
    assert len(levels[-1].names) == 1
    for child_level, parent_level in zip(levels, levels[1:], strict=False):
        assert 2 * len(parent_level.names) <= len(child_level.names)
        assert np.isin(parent_level.starts, child_level.starts).all()


@pytest.mark.parametrize(
    "passage", [generate_text(0, 1500), TEXT_WITHOUT_SPACES], ids=len
)
def test_most_phrases_are_shift_invariant(passage):
    standalone_levels = parse_levels(passage)
    for offset in range(1, 12):
        embedded_levels = parse_levels(
            generate_text(offset, 99)[:offset] + passage + generate_text(-offset, 5)
        )
        for standalone, embedded in zip(
            standalone_levels, embedded_levels, strict=False
        ):
            assert len(np.setdiff1d(standalone.names, embedded.names)) <= 8


def test_fingerprint_is_independent_of_other_texts_in_batch():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aab ", k=rng.choice([0, 1, 2, 3, 9, 200])))
        for _ in range(300)
    ]
    assert fingerprint_texts(pa.array(texts)).to_pylist() == [
        fingerprint(text) for text in texts
    ]
    assert len({fingerprint(text) for text in texts}) == len(set(texts))


def test_similarity_approximates_fraction_of_shared_text(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 2000)
    pairs = [
        (text, text),
        (text, f"x{text}"),
        (text, text[:7500] + other_text[7500:]),
        (text, other_text),
        ("", None),
        ("", "a"),
    ]
    rows = [
        *((fingerprint(a), fingerprint(b)) for a, b in pairs),
        (None, fingerprint("a")),
    ]
    actual = [
        row[0]
        for row in create_literal_df(spark, rows, "a string, b string")
        .select(estimate_similarity("a", "b"))
        .collect()
    ]
    assert actual[:4] == pytest.approx([1, 0.98, 0.5, 0.04], abs=0.1)
    assert [actual[0], *actual[4:]] == [1, 1, 0, None]


def test_shared_phrase_offsets_locate_shared_passage(spark):
    passage = generate_text("shared", 400)
    docs_df = documents(
        spark, [passage + generate_text(1, 50), "1234567" + passage, None]
    )
    phrases = document_phrases(docs_df, min_level=4).collect()
    first_offsets, second_offsets = (
        {row.name: row.start for row in phrases if row.doc_id == doc_id}
        for doc_id in (0, 1)
    )
    assert {
        second_offsets[name] - first_offsets[name]
        for name in first_offsets.keys() & second_offsets.keys()
    } == {7}


def test_edge_case_rows_and_empty_input(spark):
    actual_df = fingerprint_documents(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert sort_rows(actual_df) == sort_rows(
        (doc_id, fingerprint(text or "")) for doc_id, text in make_edge_case_rows()
    )
    assert fingerprint_documents(documents(spark, [])).count() == 0

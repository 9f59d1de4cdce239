"""Test both BPE encoders against the tokenizers library."""

import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leafstack.llm import bpe
from leafstack.llm.tokenizing import (
    CachingWordEncoder,
    encode_with_end_id,
    read_tokenizer,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [*"AaEJst'., \n\u0301\u030c1", "<|endoftext|>", "The", "'ll"]
TEXT_FRAGMENTS = st.one_of(st.text(max_size=5), st.sampled_from(EDGE_CASE_FRAGMENTS))


@pytest.fixture(scope="module")
def fragments():
    return bpe.FragmentEncoder(read_tokenizer())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_round_trip_matches_reference_tokenizer(spark, name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    tokenizer = Tokenizer.from_file(path)
    rows = make_edge_case_rows()
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert sort_rows(bpe.decode(bpe.encode(docs_df, path), path)) == sort_rows(expected)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=6)
)
def test_encoders_match_reference_tokenizer_on_arbitrary_text(
    fragments, library_ids, texts
):
    column = pa.array(texts, pa.string())
    expected = [library_ids(text) for text in texts]
    assert fragments(column).to_pylist() == expected
    assert CachingWordEncoder(fragments)(column).to_pylist() == expected
    assert encode_with_end_id(column, read_tokenizer(), 7)[0].tolist() == [
        token_id for ids in expected for token_id in [*ids, 7]
    ]


def test_byte_pairs_absent_from_vocabulary_are_not_joinable(fragments):
    assert fragments.joinable[ord("t"), ord("h")]
    assert not fragments.joinable[ord("q"), 0xC3]


def test_encoding_stays_correct_after_cache_eviction(fragments, library_ids):
    caching_encoder = CachingWordEncoder(fragments, capacity=4)
    for text in EDGE_CASE_TEXTS * 2:
        assert caching_encoder(pa.array([text], pa.string())).to_pylist() == [
            library_ids(text)
        ]


def test_cache_evicts_long_words_first(fragments, library_ids):
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return fragments(words)

    caching_encoder = CachingWordEncoder(encode, capacity=100)
    paragraphs = [f"{'漢字' * 200}{i}" for i in range(6)]
    for paragraph in paragraphs * 2:
        assert caching_encoder(pa.array([f"basil {paragraph}"])).to_pylist() == [
            library_ids(f"basil {paragraph}")
        ]
    assert cache_misses == ["basil", *paragraphs * 2]


@pytest.mark.parametrize(
    "letters", ["ab", "etaoinsr", "abcdefghijklmnopqrstuvwxyz", "!.-="]
)
def test_encodes_long_words_with_few_split_points(fragments, library_ids, letters):
    texts = [
        "".join(random.Random(size).choices(letters, k=size))
        for size in (3, 90, 200, 20_000, 7, 400)
    ]
    assert fragments(pa.array(texts)).to_pylist() == [
        library_ids(text) for text in texts
    ]


def test_handles_merge_ranked_before_its_prerequisite():
    tokenizer_config = json.loads(read_tokenizer())
    tokenizer_config["model"]["merges"] = [["ab", "a"], ["a", "b"]]
    expected = Tokenizer.from_str(json.dumps(tokenizer_config)).encode("abababx").ids
    assert bpe.FragmentEncoder(json.dumps(tokenizer_config))(
        pa.array(["abababx"])
    ).to_pylist() == [expected]


def test_decode_skips_unknown_and_null_ids(spark):
    rows = [(1, [320, 99999, None, -1, 321]), (2, None), (3, [])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    assert sort_rows(bpe.decode(encoded_df).drop("ids")) == [
        (1, "a</w> b</w>"),
        (2, ""),
        (3, ""),
    ]


def test_empty_input(spark):
    assert bpe.decode(bpe.encode(documents(spark, []))).count() == 0


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(read_tokenizer()) | {"pre_tokenizer": None})
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, ["a"]), str(tmp_path / "other.json"))

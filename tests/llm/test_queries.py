"""Test the queries on the sample tables against reference SQL or the tokenizers library."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from leafstack.jobs import load_expected_sql
from leafstack.llm import queries
from leafstack.llm.tokenizing import read_tokenizer
from tests.comparing import assert_same_rows

QUERIES_WITH_SQL = [
    queries.deduplicated_lines,
    queries.deduplicated_passages,
    queries.near_duplicate_groups,
    queries.near_duplicate_embeddings,
]


@pytest.fixture(scope="module")
def encoded(samples, library_ids):
    rows = (
        pq.read_table(samples / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    return {row["doc_id"]: library_ids(row["text"]) for row in rows}


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, samples, side_by_side, query):
    def assert_matches_sql(query):
        with duckdb.connect() as connection:
            for table_name in ("documents", "embeddings"):
                connection.read_parquet(
                    str(samples / "sf0.01" / f"{table_name}.parquet")
                ).create_view(table_name)
            expected = connection.sql(load_expected_sql(query)).to_arrow_table()
        assert_same_rows(query(spark, str(samples / "sf0.01")).toArrow(), expected)

    side_by_side(assert_matches_sql)


def test_token_store_round_trip_returns_offsets_and_checksums(spark, samples, encoded):
    expected, start = [], 0
    for doc_id, ids in encoded.items():
        expected.append((doc_id, start, len(ids) + 1, checksum([*ids, 1])))
        start += len(ids) + 1
    assert (
        sorted(
            queries.token_store_round_trip(spark, str(samples / "sf0.001")).collect()
        )
        == expected
    )


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, samples, encoded):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = []
    for doc_id, ids in encoded.items():
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs),
            )
        )
    assert (
        sorted(queries.bpe_round_trip(spark, str(samples / "sf0.001")).collect())
        == expected
    )


def test_packed_pieces_checksums_match_token_ids(spark, samples, encoded):
    chunks = queries.packed_pieces(spark, str(samples / "sf0.001")).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        len(ids) + 1 for ids in encoded.values()
    )
    for chunk in chunks:
        assert chunk.ids_crc32 == checksum(
            [*encoded[chunk.doc_id], 2][chunk.start : chunk.start + chunk.length]
        )

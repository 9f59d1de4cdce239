"""Test token store round trips and corruption handling."""

import io
import shutil

import numpy as np
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from leafstack.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from leafstack.llm.token_store import read_token_store, write_token_store
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def decode_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, library_ids):
    rows = make_edge_case_rows()
    write_token_store(
        with_conflicting_columns(documents(spark, rows)), str(tmp_path), end_id=1
    )
    actual = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert sort_rows(
        (row.doc_id, decode_token_ids(row)) for row in actual
    ) == sort_rows((i, [*library_ids(t), 1]) for i, t in rows)
    assert [row.doc_id for row in actual] == [None, None, *range(10), 20, 21, 21, 21]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]


def test_shards_are_valid_zstandard_and_support_32_bit_ids(
    spark, tmp_path, library_ids, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 4,
        }
    )
    texts = [generate_text(seed, 40) for seed in range(60)]
    write_token_store(
        documents(spark, texts),
        str(tmp_path),
        end_id=70_000,
        frame_tokens=100,
        shard_tokens=1000,
    )
    shards = sorted((tmp_path / "shards").iterdir())
    content = b"".join(
        zstandard.open(io.BytesIO(shard.read_bytes())).read() for shard in shards
    )
    expected_ids = [
        token_id for text in texts for token_id in [*library_ids(text), 70_000]
    ]
    assert len(shards) > 4
    assert np.frombuffer(content, "<u4").tolist() == expected_ids

    shutil.copy(shards[0], tmp_path / "shards" / "left-by-a-lost-task.zst")
    assert read_token_store(spark, str(tmp_path)).count() == 60
    requested_df = documents(
        spark, [(doc_id, "") for doc_id in (59, 3, 3, 31, None, 1000, -5)]
    )
    actual = (
        read_token_store(spark, str(tmp_path), requested_df).orderBy("doc_id").collect()
    )
    assert [row.doc_id for row in actual] == [3, 31, 59]
    assert all(
        decode_token_ids(row) == expected_ids[row.start : row.start + row.n_tokens]
        for row in actual
    )


def test_reads_only_frames_of_requested_documents(spark, tmp_path):
    docs_df = documents(spark, [generate_text(seed, 200) for seed in range(8)])
    write_token_store(docs_df, str(tmp_path), end_id=1, frame_tokens=256)
    first_shard = min((tmp_path / "shards").iterdir())
    # Deliberately corrupt a byte in the first frame.
    content = bytearray(first_shard.read_bytes())
    content[60] ^= 0xFF
    first_shard.write_bytes(content)
    assert (
        read_token_store(spark, str(tmp_path), documents(spark, [(1, "")])).count() == 1
    )
    with pytest.raises(PythonException, match="CorruptFileError"):
        read_token_store(spark, str(tmp_path), documents(spark, [(0, "")])).collect()


def test_detects_checksum_mismatch_and_missing_seek_table():
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer, 4)
    writer.write(b"abcdef")
    writer.finish(b"notes")
    assert (SeekableReader(buffer).read(3, 6), SeekableReader(buffer).notes()) == (
        b"def",
        b"notes",
    )

    # Deliberately corrupt the last byte of the second of three seek table entries.
    corrupted = bytearray(buffer.getvalue())
    corrupted[-9 - 12 - 1] ^= 1
    assert SeekableReader(io.BytesIO(corrupted)).read(0, 4) == b"abcd"
    with pytest.raises(CorruptFileError, match="checksum"):
        SeekableReader(io.BytesIO(corrupted)).read(0, 5)
    for truncated in (buffer.getvalue()[:-1], b"abc"):
        with pytest.raises(CorruptFileError):
            SeekableReader(io.BytesIO(truncated))


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), end_id=1)
    assert read_token_store(spark, str(tmp_path)).count() == 0
    assert read_token_store(spark, str(tmp_path), documents(spark, ["a"])).count() == 0
    with pytest.raises(AnalysisException):
        write_token_store(documents(spark, ["a"]), str(tmp_path), end_id=1)

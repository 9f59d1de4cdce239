"""Test that sequence packing preserves all tokens, leaves no gaps and follows Hilbert curve order."""

from itertools import groupby, pairwise, product

import numpy as np
import pytest

from leafstack.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_edge_case_rows_without_token_loss_or_gaps(spark, library_ids):
    rows = make_edge_case_rows()
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)), end_id=2
    )
    chunks = packed_df.orderBy("sequence_id", "offset").collect()
    reconstructed_docs, position = [], 0
    for chunk in chunks:
        assert (chunk.sequence_id, chunk.offset) == divmod(position, 4096)
        assert 0 < chunk.length == len(chunk.ids) // 4 <= 4096 - chunk.offset
        if chunk.start == 0:
            reconstructed_docs.append((chunk.doc_id, chunk.doc_tokens, []))
        assert chunk.start == len(reconstructed_docs[-1][2])
        reconstructed_docs[-1][2].extend(np.frombuffer(chunk.ids, "<u4").tolist())
        position += chunk.length
    expected = [(doc_id, [*library_ids(text), 2]) for doc_id, text in rows]
    assert sort_rows(reconstructed_docs) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(chunks))

    sequences = assemble_sequences(packed_df).orderBy("sequence_id").collect()
    assert b"".join(sequence.ids for sequence in sequences) == b"".join(
        chunk.ids for chunk in chunks
    )
    assert [offset for sequence in sequences for offset in sequence.offsets] == [
        chunk.offset for chunk in chunks
    ]


def test_packing_clusters_documents_by_topic(spark):
    topics = ["basil mint sage thyme", "volt amp watt ohm", "euro dollar yen pound"]
    texts = [f"{topics[i % 3]} " * 60 + generate_text(i, 1) for i in range(60)]
    chunks = (
        pack_documents(documents(spark, texts), end_id=2)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert len(list(groupby(chunk.doc_id % 3 for chunk in chunks))) <= 9


def test_packing_duplicates_is_independent_of_partitioning(spark, configure):
    texts = ["the same text"] * 50 + [generate_text(seed, 20) for seed in range(30)]
    single_partition_rows = sort_rows(
        pack_documents(documents(spark, texts, 1), end_id=2, sequence_length=64)
    )
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 7})
    assert (
        sort_rows(
            pack_documents(documents(spark, texts, 5), end_id=2, sequence_length=64)
        )
        == single_partition_rows
    )


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), end_id=2).count() == 0

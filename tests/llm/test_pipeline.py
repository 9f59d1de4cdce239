"""Test the corpus pipeline stages in sequence."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from leafstack.llm.execution import write_checkpoint
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

CLEAN_DOCS = {doc_id: generate_text(doc_id, 120, 400) for doc_id in range(100)}
# "grumblefox" is a made-up insult.
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 30, 400)} grumblefox {generate_text(-doc_id, 30, 400)}"
    for doc_id in range(100, 140)
}
UNIQUE_TEXTS = {name: generate_text(name, 100, 400) for name in ("line", "passage")}
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: f"{UNIQUE_TEXTS['line']}\n{CLEAN_DOCS[2]}!",
    202: f"{CLEAN_DOCS[3]} with a new ending",
    203: f"{' '.join(CLEAN_DOCS[4].split()[:60])} {UNIQUE_TEXTS['passage']}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs_df = documents(spark, list((CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items()))
    docs_df.selectExpr(
        "*", "'en' AS lang", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{path}/documents.parquet")
    labels_df = docs_df.filter("doc_id < 130").select(
        "doc_id", col("doc_id").isin(*TOXIC_DOCS).cast("int").alias("toxic")
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_removes_only_its_injected_content(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    changes_by_stage = [
        dict.fromkeys(TOXIC_DOCS),
        {200: None, 201: UNIQUE_TEXTS["line"]},
        {202: None},
        {203: UNIQUE_TEXTS["passage"]},
    ]
    for (_, stage), changes in zip(
        corpus_pipeline.STAGES, changes_by_stage, strict=False
    ):
        docs_df = write_checkpoint(stage(spark, docs_df, folder))
        expected = {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        assert sort_rows(docs_df) == sort_rows(
            (doc_id, text, "en", len(text)) for doc_id, text in expected.items()
        )


def test_pipeline_packs_exactly_the_retained_documents(spark, folder, library_ids):
    retained_docs = CLEAN_DOCS | {
        201: UNIQUE_TEXTS["line"],
        203: UNIQUE_TEXTS["passage"],
    }
    token_counts_df = corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length")
    assert dict(token_counts_df.collect()) == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in retained_docs.items()
    }


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_every_stage_handles_edge_case_and_empty_input(
    spark, folder, side_by_side, rows
):
    def run_all_stages(rows):
        results = [with_conflicting_columns(documents(spark, rows))]
        for _, stage in corpus_pipeline.STAGES:
            results.append(write_checkpoint(stage(spark, results[-1], folder)))
        return results

    *stage_dfs, packed_df = side_by_side(run_all_stages)
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs)
    assert sort_rows(stage_dfs[-1]) == sort_rows(stage_dfs[0].distinct())
    assert packed_df.filter("start = 0").count() == len(set(rows))

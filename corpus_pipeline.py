"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns and recompute ``n_chars`` when the text changes. Rows with a null id or text pass through,
long texts are not truncated, and empty input produces empty output. See the operators' docstrings for details.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from leafstack.llm.corpus import Corpus, read_documents
from leafstack.llm.execution import write_checkpoint
from leafstack.llm.jaccard_join import keep_one_per_group
from leafstack.llm.line_dedup import remove_repeated_lines
from leafstack.llm.packing import pack_documents
from leafstack.llm.queries import read_training_labels
from leafstack.llm.substring_dedup import remove_repeated_passages
from leafstack.llm.toxicity import predict_toxicity, train_toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop documents that score 0.5 or higher.

    The training documents also come from ``sf_dir``, so ``docs`` can be any other set of documents.
    """
    model = train_toxicity_model(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return docs.filter(predict_toxicity(spark, model, "text") < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents that become blank."""
    return _apply_text_operator(docs, remove_repeated_lines, "n_lines_removed")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return keep_one_per_group(docs, words=5, threshold=0.8)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and drop documents that become blank."""
    return _apply_text_operator(docs, remove_repeated_passages, "n_removed")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the segments with their token ids. The EOS id is 2."""
    return pack_documents(docs, end_id=2).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = write_checkpoint(stage(spark, docs, sf_dir))
    return docs


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], n_removed_col: str
) -> DataFrame:
    corpus = Corpus(docs)
    cleaned_df = operator(corpus.rows).filter(
        (col(n_removed_col) == 0) | col("text").rlike(r"[^\x09-\x0D ]")
    )
    updated_columns = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return corpus.restore(cleaned_df, **updated_columns)

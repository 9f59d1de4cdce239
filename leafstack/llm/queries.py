"""Queries that run each operator on a full table with production settings and return comparable columns.

Each query takes a Spark session and the directory containing ``documents``, ``labels`` and ``embeddings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from leafstack.llm import bpe
from leafstack.llm.corpus import read_corpus_table, read_documents
from leafstack.llm.embedding_dedup import near_duplicate_vectors
from leafstack.llm.jaccard_join import similarity_groups
from leafstack.llm.line_dedup import remove_repeated_lines
from leafstack.llm.packing import pack_documents
from leafstack.llm.quality import score_quality, train_quality_model
from leafstack.llm.substring_dedup import remove_repeated_passages
from leafstack.llm.token_store import read_token_store, write_token_store
from leafstack.llm.toxicity import score_toxicity, train_toxicity_model
from leafstack.llm.training import is_held_out
from leafstack.session import generate_scratch_path


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the 20% holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def with_ids_checksum(df: DataFrame) -> DataFrame:
    """Replace the binary column ``ids`` with its checksum, ``ids_crc32``."""
    return df.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def _sha256(text: Column | str) -> Column:
    return sha2(coalesce(text, lit("")), 256)


def _select_predictions(
    scored_df: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back, and return their offsets, lengths and checksums."""
    store_path = generate_scratch_path(spark)
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"), store_path, end_id=1
    )
    return with_ids_checksum(read_token_store(spark, store_path))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    return bpe.decode(bpe.encode(read_documents(spark, data_dir))).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(concat_ws(" ", col("ids").cast("array<string>"))).alias("ids_sha256"),
        _sha256("text").alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model and score every document; scores of at least 0.3 are classified as good."""
    docs = read_documents(spark, data_dir)
    model = train_quality_model(docs, read_training_labels(spark, data_dir))
    return _select_predictions(score_quality(docs, model), 0.3, "good_share")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each chunk's position and checksum."""
    chunks_df = with_ids_checksum(
        pack_documents(read_documents(spark, data_dir), end_id=2)
    )
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity model and score every document; scores of at least 0.5 are classified as toxic."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity_model(docs, read_training_labels(spark, data_dir))
    return _select_predictions(score_toxicity(docs, model), 0.5)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document after removing lines within edit distance 1 of an earlier line."""
    deduped_df = remove_repeated_lines(read_documents(spark, data_dir))
    return deduped_df.select("doc_id", "n_lines", "n_lines_removed", "text")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, returning word counts and a hash of the remaining words."""
    deduped_df = remove_repeated_passages(read_documents(spark, data_dir), window=13)
    single_spaced = trim(regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(single_spaced).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by Jaccard similarity on four-word shingles, using a threshold of 0.85."""
    return similarity_groups(read_documents(spark, data_dir), words=4, threshold=0.85)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors connected by cosine similarity, using a threshold of 0.98."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )

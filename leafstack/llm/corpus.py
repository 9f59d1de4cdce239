"""Corpus table readers and helpers for passing input columns through an operator unchanged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from leafstack.operators.evaluation import estimate_size_bytes

DOC_KEY_COLUMNS = ["doc_id", "version"]

_SMALL_TABLE_BYTES_PER_CORE = 4 * 1024**2
_MIN_BYTES_PER_TASK = 512 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the full ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning only if the table is too small to give every core an input split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(docs)
    tasks = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        docs.repartition(tasks, "doc_id")
        if tasks > 1 and size_bytes < cores * _SMALL_TABLE_BYTES_PER_CORE
        else docs
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` cast to string."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join documents with their results. Results grow with the corpus, so they are never broadcast."""
    return docs.join(results.hint("merge"), DOC_KEY_COLUMNS, how)


class Corpus:
    """Documents with their passthrough columns aliased to avoid name collisions with intermediate columns.

    ``rows`` adds a ``version`` column containing a hash of the text. Results are joined back on
    :data:`DOC_KEY_COLUMNS`, so different texts that share a ``doc_id`` do not receive each other's results.
    """

    def __init__(self, docs: DataFrame):
        self._names = {
            (
                name.lower()
                if name.lower() in ("doc_id", "text")
                else f"_carried_{position}"
            ): name
            for position, name in enumerate(docs.columns)
        }
        self.rows = docs.toDF(*self._names).withColumn("version", F.hash("text"))

    def texts(self) -> DataFrame:
        """Select ``doc_id`` cast to long, ``version`` and ``text``."""
        return self.rows.select(col("doc_id").cast("long"), "version", "text")

    def restore(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Restore the input column names and append ``results``, replacing any input column with the same name."""
        input_cols = [
            results.pop(name.lower(), col(alias)).alias(name)
            for alias, name in self._names.items()
        ]
        return rows.select(
            *input_cols, *(column.alias(name) for name, column in results.items())
        )

"""Training utilities shared by the two classifiers: bounded sampling of labelled texts, and an optimiser."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from leafstack.llm.arrays import RollingHash, Words, flatten_bytes, mix64, window_starts
from leafstack.llm.corpus import select_texts
from leafstack.llm.execution import Columns, map_texts, write_checkpoint
from leafstack.sources.tables import create_literal_df

_SHINGLE_WORDS = 5


class LabelledSample(NamedTuple):
    """Sampled texts with their labels, and the positive rate across all labelled documents before sampling."""

    texts: pa.Array
    labels: np.ndarray
    base_rate: float

    def has_both_labels(self) -> bool:
        """Return whether the sample contains both positive and negative examples."""
        return 0 < self.labels.sum() < len(self.labels)


def is_held_out(id_col: str = "doc_id") -> Column:
    """Flag a deterministic 20% of ids as the holdout set for measuring accuracy."""
    return crc32(col(id_col).cast("string")) % 5 == 0


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int, max_bytes: int
) -> LabelledSample:
    """Sample up to ``max_docs / 2`` whole texts for each of the labels 0 and 1, totalling at most ``max_bytes``.

    Sampling uses a hash of the id, so it is deterministic. Null labels and empty texts are skipped, and conflicting
    labels resolve to 1. Near-duplicates are removed within each label so that a model does not overfit their wording.
    """
    texts = select_texts(docs)
    input_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    )
    input_labels = input_labels.filter("label IN (0, 1)").join(texts, "doc_id", "semi")
    doc_labels = write_checkpoint(
        input_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    strata = [
        doc_labels.filter(f"label = {label}")
        .orderBy(xxhash64("doc_id"))
        .limit(max_docs // 2)
        for label in (0, 1)
    ]
    sampled_labels = create_literal_df(
        docs.sparkSession,
        strata[0].collect() + strata[1].collect(),
        "doc_id long, label int",
    )
    candidates = texts.join(broadcast(sampled_labels), "doc_id").filter("text != ''")
    candidates = candidates.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    candidates = write_checkpoint(
        map_texts(
            candidates,
            _add_minhashes,
            "doc_id long, label int, text string, sketch array<long>",
        )
    )

    selected_ids = []
    seen_keys = set()
    remaining_bytes = max_bytes
    metadata = candidates.select(
        xxhash64("doc_id"), "doc_id", "label", "sketch", octet_length("text")
    ).collect()
    for _, doc_id, label, sketch, size_bytes in sorted(metadata):
        dedup_keys = {(label, minhash) for minhash in sketch}
        if size_bytes <= remaining_bytes and not dedup_keys & seen_keys:
            selected_ids.append((doc_id,))
            remaining_bytes -= size_bytes
        seen_keys |= dedup_keys
    selected_ids_df = broadcast(
        create_literal_df(docs.sparkSession, selected_ids, "doc_id long")
    )
    sample = (
        candidates.join(selected_ids_df, "doc_id")
        .drop("sketch")
        .toArrow()
        .sort_by("doc_id")
    )
    base_rate = doc_labels.agg(coalesce(avg("label"), lit(0.0))).first()[0]
    return LabelledSample(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), base_rate
    )


def _add_minhashes(batch: pa.RecordBatch) -> Columns:
    """Add two MinHash values of each text's shingles. Near-duplicates are very likely to share at least one."""
    words = Words.split(*flatten_bytes(batch["text"]))
    hasher = RollingHash(words.hashes())
    doc_idx, starts = window_starts(words.offsets, _SHINGLE_WORDS)
    shingle_hashes = hasher.of(starts, starts + _SHINGLE_WORDS)
    doc_hashes = hasher.of(words.offsets[:-1], words.offsets[1:])
    sketch = np.stack([doc_hashes, mix64(doc_hashes)])
    np.minimum.at(sketch[0], doc_idx, shingle_hashes)
    np.minimum.at(sketch[1], doc_idx, mix64(shingle_hashes))
    return {name: batch[name] for name in batch.schema.names} | {
        "sketch": sketch.view(np.int64).T.tolist()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the ``weights`` arrays in place."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: (np.zeros_like(values), np.zeros_like(values))
            for name, values in weights.items()
        }

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        """Apply one gradient update to the weights."""
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )

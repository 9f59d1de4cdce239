"""Toxicity classification using a bidirectional GRU with attention over sliding windows of a text.

Each word is represented by a word embedding and a subword embedding pooled over its character n-grams, so that
unseen inflections of an insult are also detected. A text's score is pooled from its highest-scoring windows.

Labels are document-level, so each step trains on the windows that currently score highest. To help it find the right
ones among thousands, embeddings are initialised from per-class word and n-gram counts in the training sample.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from leafstack.llm import gru
from leafstack.llm.arrays import (
    PREFIX_BYTE_MASKS,
    Words,
    run_start_mask,
    sliding_uint64,
    expand_counts,
    flatten_bytes,
    is_ascii_letter,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from leafstack.llm.corpus import select_texts
from leafstack.llm.execution import release_memory, slice_bounds, make_text_udf
from leafstack.llm.training import Adam, LabelledSample, sample_labelled_docs, sigmoid

_TABLE_BITS = 19
_EMBEDDING_SIZE = 6
# The n-grams of a word, in UTF-8 bytes: (relative position in the word from 0 to 1, length).
_NGRAM_SPECS = [
    (0, 3),
    (0, 4),
    (0, 5),
    (0, 6),
    (0, 7),
    (0, 8),
    (1 / 3, 4),
    (2 / 3, 4),
    (1, 3),
    (1, 5),
]
_WINDOWS_PER_PASS = 1024
_TOP_K_WINDOWS = 4
_TEXTS_PER_STEP = 24


class Tokens(NamedTuple):
    """Texts encoded as word ids. ``rows`` holds the embedding indices of each distinct word, then of its n-grams."""

    words: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenise texts into lower-cased runs of letters and digits."""
        data, text_offsets = flatten_bytes(pc.utf8_lower(texts))
        words = Words.split(data, text_offsets, _is_word_byte(data))
        encoded = pc.dictionary_encode(pa.array(words.hashes()))
        word_ids = encoded.indices.to_numpy()
        occurrence_idx = np.empty(len(encoded.dictionary), np.int64)
        occurrence_idx[word_ids] = np.arange(len(word_ids))
        starts = words.starts[occurrence_idx]
        lengths = (words.ends - words.starts)[occurrence_idx]

        blocks = sliding_uint64(data)
        hashes = [encoded.dictionary.to_numpy()]
        for spec_idx, (relative_pos, size) in enumerate(_NGRAM_SPECS):
            ngram_lengths = np.minimum(lengths, size)
            ngram = (
                blocks[
                    starts + (relative_pos * (lengths - ngram_lengths)).astype(np.int64)
                ]
                & PREFIX_BYTE_MASKS[ngram_lengths]
            )
            hashes.append(mix64(ngram + np.uint64(spec_idx << 59)))
        return cls(
            word_ids,
            words.offsets,
            (np.stack(hashes) >> np.uint64(64 - _TABLE_BITS)).astype(np.int32),
        )

    def of_texts(self, indices: np.ndarray) -> "Tokens":
        """Select the texts at ``indices`` and restrict the vocabulary to their words."""
        counts = np.diff(self.offsets)[indices]
        text_idx, position = expand_counts(counts)
        encoded = pc.dictionary_encode(
            pa.array(self.words[self.offsets[indices][text_idx] + position])
        )
        return Tokens(
            encoded.indices.to_numpy(),
            lengths_to_offsets(counts),
            self.rows[:, encoded.dictionary.to_numpy()],
        )

    def windows(self, width: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's text index, and word positions by (step, window), padded with -1. Covers every word."""
        counts = np.diff(self.offsets)
        max_start = np.maximum(counts - width, 0)
        text_idx, window_idx = expand_counts(
            np.where(counts > 0, -(-max_start // stride) + 1, 0)
        )
        positions = (
            self.offsets[text_idx]
            + np.minimum(window_idx * stride, max_start[text_idx])
            + np.arange(width)[:, None]
        )
        return text_idx, np.where(positions < self.offsets[text_idx + 1], positions, -1)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    mask = is_ascii_letter(data) | (data - np.uint8(48) < 10) | (data >= 128)
    # These UTF-8 lead bytes start the non-ASCII spaces, quotation marks, dashes and emoji.
    for lead_byte, size in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = False
    return mask


@dataclass
class ToxicityModel:
    """A hashed embedding table, GRU weights, the window width and stride, and the prior log-odds of toxicity."""

    table: np.ndarray
    weights: gru.Weights
    width: int
    stride: int
    prior: float = -5.0

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 if it has no words."""
        tokens = Tokens.of(texts)
        text_idx, _, logits = self._worst_windows(tokens, self._vectors(tokens.rows))
        return np.where(
            np.diff(tokens.offsets) > 0, self._pooled(text_idx, logits, len(texts)), 0
        )

    def learn(
        self, tokens: Tokens, labels: np.ndarray, optimiser: Adam, learning_rate: float
    ) -> None:
        """Take one gradient step on the mean log loss of the batch."""
        embeddings = self._vectors(tokens.rows)
        text_idx, word_ids, logits = self._worst_windows(tokens, embeddings)
        logit_grads = (
            (self._pooled(text_idx, logits, len(labels)) - labels)[text_idx]
            * sigmoid(logits)
            / len(labels)
        )
        forward_pass = gru.Pass(
            self.weights, embeddings[word_ids], word_ids >= 0, training=True
        )
        weight_grads, input_grads = forward_pass.backward(
            logit_grads.astype(np.float32)
        )
        optimiser.step(weight_grads, learning_rate)
        rows, (word_grads, subword_grads) = tokens.rows[
            :, word_ids[word_ids >= 0]
        ], np.hsplit(input_grads[word_ids >= 0], 2)
        np.subtract.at(self.table, rows[0], 10 * learning_rate * word_grads)
        np.subtract.at(
            self.table, rows[1:], 10 * learning_rate * subword_grads / len(_NGRAM_SPECS)
        )

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        """Concatenate the word and subword embeddings, and append a row of zeros for padding."""
        subword_embeddings = sum(
            self.table.take(ngram_rows, axis=0) for ngram_rows in rows[1:]
        )
        return np.pad(
            np.hstack([self.table.take(rows[0], axis=0), subword_embeddings]),
            ((0, 1), (0, 0)),
        )

    def _worst_windows(
        self, tokens: Tokens, embeddings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score all windows and return the text index, word ids and logit of each text's top-k windows.

        Overlapping windows whose attention peaks at the same word position are deduplicated.
        """
        text_idx, positions = tokens.windows(self.width, self.stride)
        windows = np.append(tokens.words, -1)[positions]
        logits = []
        attention_peaks = []
        for batch in np.array_split(
            windows, len(text_idx) // _WINDOWS_PER_PASS + 1, axis=1
        ):
            forward_pass = gru.Pass(
                self.weights, embeddings.take(batch, axis=0), batch >= 0
            )
            logits.append(forward_pass.logits)
            attention_peaks.append(forward_pass.attention.argmax(axis=0))
        logits = np.hstack(logits)
        attention_peaks = positions[
            np.hstack(attention_peaks), np.arange(len(text_idx))
        ]
        order = np.lexsort((-logits, text_idx))
        order = order[np.sort(np.unique(attention_peaks[order], return_index=True)[1])]
        top_idx = order[expand_counts(np.bincount(text_idx[order]))[1] < _TOP_K_WINDOWS]
        return text_idx[top_idx], windows[:, top_idx], logits[top_idx]

    def _pooled(
        self, text_idx: np.ndarray, logits: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Pool logits into per-text probabilities. Windows only add to the prior, so clean text cannot mask an insult."""
        return sigmoid(
            np.bincount(text_idx, np.logaddexp(logits, 0), num_texts) + self.prior
        )


def _compute_feature_evidence(chunks: list[tuple[Tokens, np.ndarray]]) -> np.ndarray:
    """Score each embedding row by the probability that only toxic texts use it and a conservative log-odds ratio."""
    counts = np.zeros((2, 2**_TABLE_BITS))
    for tokens, labels in chunks:
        text_bits = offsets_to_row_indices(tokens.offsets) << _TABLE_BITS
        for rows in tokens.rows:
            pairs = np.sort(text_bits | rows[tokens.words])
            pairs = pairs[run_start_mask(pairs)]
            np.add.at(
                counts.reshape(-1),
                labels[pairs >> _TABLE_BITS] << _TABLE_BITS | pairs % 2**_TABLE_BITS,
                1.0,
            )
    (clean_counts, toxic_counts), base_rate = counts, (counts[1].sum() + 1) / (
        counts.sum() + 2
    )

    def log_likelihood(toxic_rate: float) -> np.ndarray:
        return toxic_counts * np.log(toxic_rate) + clean_counts * np.log1p(-toxic_rate)

    # The null hypothesis includes features only correlated with toxicity; toxic-only features have a low prior.
    null_log_prob = np.logaddexp(
        log_likelihood(base_rate), log_likelihood((1 + base_rate) / 2) - 7
    )
    log_ratio = np.log(
        (toxic_counts + base_rate)
        / (clean_counts + 1 - base_rate)
        * (1 - base_rate)
        / base_rate
    )
    margin = 2 * np.sqrt(1 / (toxic_counts + 0.5) + 1 / (clean_counts + 0.5))
    return np.stack(
        [
            2 * sigmoid(log_likelihood(0.98) - 7 - null_log_prob),
            np.maximum(log_ratio - margin, 0) / 4,
        ],
        axis=1,
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    max_docs: int = 8000,
    max_bytes: int = 24 * 1024**2,
    width: int = 32,
    stride: int = 24,
    hidden: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Train on up to ``max_docs`` labelled documents totalling at most ``max_bytes``; label 1 means toxic.

    Windows are ``width`` words long and start every ``stride`` words. If either class has no examples, training is
    skipped and the model scores every text as non-toxic.
    """
    if not 0 < stride <= width:
        raise ValueError(
            "stride must be between 1 and width, or words would be skipped."
        )
    embedding_table = np.zeros((2**_TABLE_BITS, _EMBEDDING_SIZE), np.float32)
    rng = np.random.default_rng(seed)
    model = ToxicityModel(
        embedding_table,
        gru.init_weights(2 * _EMBEDDING_SIZE, hidden, rng),
        width,
        stride,
    )
    _fit(
        model,
        sample_labelled_docs(docs, labels, label, max_docs, max_bytes),
        steps,
        rng,
    )
    release_memory()
    return model


def _fit(
    model: ToxicityModel, sample: LabelledSample, steps: int, rng: np.random.Generator
) -> None:
    if not sample.has_both_labels():
        model.weights["offset"] -= 10
        return

    chunks = [
        (Tokens.of(sample.texts[rows]), sample.labels[rows])
        for rows in slice_bounds(sample.texts)
    ]
    model.table[:, :2] = _compute_feature_evidence(chunks)
    optimiser = Adam(model.weights)
    class_weights = np.bincount(sample.labels) ** -0.5
    for step in range(steps):
        tokens, labels = chunks[step % len(chunks)]
        batch = rng.choice(
            len(labels),
            min(_TEXTS_PER_STEP, len(labels)),
            p=class_weights[labels] / class_weights[labels].sum(),
        )
        model.learn(
            tokens.of_texts(batch), labels[batch], optimiser, 0.03 * (1 - step / steps)
        )
    # Correct the prior for oversampling of the minority class.
    model.prior += np.log(
        sample.base_rate / (1 - sample.base_rate) * class_weights[1] / class_weights[0]
    )


def predict_toxicity(
    spark: SparkSession, model: ToxicityModel, text_col: Column | str
) -> Column:
    """Return the toxicity score of a text column, from 0 to 1. The model has a fixed size of about 13 MB."""
    return make_text_udf(spark, lambda texts: pa.array(model.scores(texts)), "double")(
        text_col
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity ``score`` for every row.

    No shuffle is needed, and duplicate rows and null ids are scored like any other. A text that is null or has no
    words scores 0; long texts are not truncated. Other columns are ignored.
    """
    return select_texts(docs).select(
        "doc_id", predict_toxicity(docs.sparkSession, model, "text").alias("score")
    )

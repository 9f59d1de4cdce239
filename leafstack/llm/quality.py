"""Document quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's emission score depends on its own features and those of the adjacent lines, and a learned coupling weight
encourages adjacent lines to share a label. Forward-backward computes each line's marginal probability of being good.
The length-weighted mean of the marginals is the document's ``good_share``, which a logistic function maps to a score.

Labels exist only at the document level, so line labels are latent: training backpropagates the document-level loss
through the marginals.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leafstack.llm.arrays import (
    Words,
    run_start_mask,
    expand_counts,
    flatten_bytes,
    is_ascii_letter,
    is_ascii_upper,
    is_space,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from leafstack.llm.corpus import select_texts
from leafstack.llm.execution import Columns, map_texts, slice_bounds
from leafstack.llm.training import Adam, sample_labelled_docs, sigmoid

_SENTENCE_ENDS = np.frombuffer(b'.!?"', np.uint8)
_FEATURE_COUNT = 15
_EPSILON = 1e-4
_DEFAULT_COUPLING = 0.7
# Regularise the adjacent lines' weights much more strongly, so a line's score depends mainly on its own features.
_WEIGHT_DECAY = np.repeat([1e-4, 3e-2, 0], [_FEATURE_COUNT, 2 * _FEATURE_COUNT, 1])


class Lines(NamedTuple):
    """Features and byte lengths of the non-blank lines in a batch, with ``offsets`` grouping them by document."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Extract per-line features. All features are language-agnostic and need no word list."""
        data, text_offsets = flatten_bytes(texts)
        words = Words.split(data, text_offsets)
        line_breaks = np.union1d(text_offsets, np.flatnonzero(data == ord("\n")))
        line_offsets = np.unique(np.searchsorted(words.starts, line_breaks))
        starts = words.starts[line_offsets[:-1]]
        ends = words.ends[line_offsets[1:] - 1]
        word_count = np.diff(line_offsets)
        lengths = ends - starts
        word_lengths = words.ends - words.starts
        hashes = words.hashes()

        def byte_fraction(mask: np.ndarray) -> np.ndarray:
            return row_sums(mask, np.append(starts, len(data)), np.int32) / lengths

        def mean_over_words(values: np.ndarray) -> np.ndarray:
            return row_sums(values, line_offsets) / word_count

        is_digit = data - np.uint8(48) < 10
        is_period_or_comma = (data == ord(".")) | (data == ord(","))
        is_letter = is_ascii_letter(data) | (data >= 128)
        distinct_mask = run_start_mask(
            np.sort(
                offsets_to_row_indices(line_offsets).astype(np.uint64) << np.uint64(32)
                | hashes >> np.uint64(32)
            )
        )
        offsets = np.searchsorted(starts, text_offsets)
        features = [
            np.log(lengths),
            np.log(mean_over_words(word_lengths)),
            byte_fraction(is_letter),
            np.sqrt(byte_fraction(is_ascii_upper(data))),
            np.sqrt(byte_fraction(is_digit)),
            np.sqrt(byte_fraction(is_period_or_comma)),
            np.sqrt(
                byte_fraction(
                    ~(is_letter | is_digit | is_period_or_comma | is_space(data))
                )
            ),
            mean_over_words(word_lengths <= 3),
            mean_over_words(word_lengths >= 20),
            mean_over_words(is_letter[words.starts]),
            mean_over_words(distinct_mask),
            mean_over_words(
                ~run_start_mask(hashes, offsets_to_row_indices(line_offsets))
            ),
            is_ascii_upper(data[starts]),
            np.isin(data[ends - 1], _SENTENCE_ENDS),
            _is_duplicate_line(
                row_sums(hashes, line_offsets, np.uint64),
                offsets_to_row_indices(offsets),
            ),
        ]
        return cls(np.stack(features, axis=1), lengths, offsets)

    @classmethod
    def joined(cls, batches: list["Lines"]) -> "Lines":
        """Concatenate several batches of lines."""
        features, lengths, offsets = zip(*batches, strict=True)
        return cls(
            np.vstack(features),
            np.hstack(lengths),
            lengths_to_offsets(
                np.hstack([np.diff(batch_offsets) for batch_offsets in offsets])
            ),
        )

    def of_texts(self, doc_indices: np.ndarray) -> "Lines":
        """Select the lines of the documents at the given indices."""
        counts = np.diff(self.offsets)[doc_indices]
        doc_idx, line_idx = expand_counts(counts)
        rows = self.offsets[doc_indices][doc_idx] + line_idx
        return Lines(
            self.features[rows], self.lengths[rows], lengths_to_offsets(counts)
        )

    def shares(self) -> np.ndarray:
        """Return each line's length as a fraction of its document's total line length."""
        return (
            self.lengths
            / row_sums(self.lengths, self.offsets)[offsets_to_row_indices(self.offsets)]
        )


def _is_duplicate_line(line_hashes: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    order = np.lexsort((line_hashes, doc_idx))
    return ~run_start_mask(line_hashes[order], doc_idx[order])[np.argsort(order)]


def forward_backward(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's probability of being good, and of matching the previous line's label (0 for a first line).

    A label sequence has weight ``exp(sum of good lines' emissions + coupling * number of matching adjacent pairs)``.
    Messages are log-odds, vectorised across all chains, one line per step. ``emissions`` may have several columns.
    """

    def compute_message(belief: np.ndarray) -> np.ndarray:
        return np.logaddexp(belief + coupling, 0) - np.logaddexp(belief, coupling)

    _, position = expand_counts(np.diff(offsets))
    steps = np.split(
        np.argsort(position, kind="stable"), np.cumsum(np.bincount(position))
    )[1:-1]
    forward = emissions.copy()
    backward = emissions.copy()
    for rows in steps:
        forward[rows] += compute_message(forward[rows - 1])
    for rows in reversed(steps):
        backward[rows - 1] += compute_message(backward[rows])

    prev_forward = np.roll(forward, 1, axis=0)
    same_label_probs = sigmoid(
        coupling
        + np.logaddexp(prev_forward + backward, 0)
        - np.logaddexp(prev_forward, backward)
    )
    same_label_probs[position == 0] = 0
    return sigmoid(forward + backward - emissions), same_label_probs


@dataclass
class LineCrf:
    """A line-level CRF, holding feature standardisation statistics and model weights."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, mean: np.ndarray, scale: np.ndarray) -> "LineCrf":
        """Create an initial model that assigns every line a probability of 0.5."""
        crf_weights = {
            "lines": np.zeros(3 * len(mean) + 1),
            "coupling": np.array(_DEFAULT_COUPLING),
        }
        return cls(mean, scale, crf_weights | {"curve": np.array([-8.0, 16.0])})

    def judge(self, lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the line marginals, and each document's ``good_share`` and score (both 0 if it has no lines)."""
        marginals, _ = forward_backward(
            self._inputs(lines) @ self.weights["lines"],
            self.weights["coupling"],
            lines.offsets,
        )
        good_share = np.minimum(
            row_sums(marginals * lines.shares(), lines.offsets, np.float64), 1
        )
        intercept, slope = self.weights["curve"]
        return (
            marginals,
            good_share,
            np.where(
                np.diff(lines.offsets) > 0, sigmoid(intercept + slope * good_share), 0
            ),
        )

    def gradients(self, lines: Lines, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean document-level log loss.

        The gradient of a weighted sum of marginals is the change in expected features when the emissions are
        perturbed by those weights (Domke, 2010), so training only needs forward-backward.
        """
        inputs = self._inputs(lines)
        length_weights = lines.shares()
        perturbed = (inputs @ self.weights["lines"])[:, None] + np.outer(
            length_weights, [-_EPSILON / 2, _EPSILON / 2]
        )
        marginals, same_label_probs = forward_backward(
            perturbed, self.weights["coupling"], lines.offsets
        )
        good_share = row_sums(
            marginals.mean(axis=1) * length_weights, lines.offsets, np.float64
        )
        intercept, slope = self.weights["curve"]
        error = (sigmoid(intercept + slope * good_share) - labels) / len(labels)
        grad_scale = (error * slope / _EPSILON)[offsets_to_row_indices(lines.offsets)]
        return {
            "lines": (grad_scale * np.diff(marginals)[:, 0]) @ inputs,
            "coupling": grad_scale @ np.diff(same_label_probs)[:, 0],
            "curve": np.array([error.sum(), error @ good_share]),
        }

    def _inputs(self, lines: Lines) -> np.ndarray:
        scaled = np.clip((lines.features - self.centre) / self.spread, -6, 6)
        has_previous = ~run_start_mask(offsets_to_row_indices(lines.offsets))[:, None]
        prev_features = np.roll(scaled, 1, axis=0) * has_previous
        next_features = np.roll(scaled * has_previous, -1, axis=0)
        return np.hstack(
            [scaled, prev_features, next_features, np.ones((len(scaled), 1))]
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_docs: int = 8000,
    max_bytes: int = 32 * 1024**2,
    steps: int = 400,
    seed: int = 0,
) -> LineCrf:
    """Fit the model on a labelled sample capped at ``max_docs`` documents and ``max_bytes``; label 1 means good.

    If either class is missing, return a constant model: every line is bad if only label 0 was seen, otherwise good.
    """
    sample = sample_labelled_docs(docs, labels, label, max_docs, max_bytes)
    lines = Lines.joined(
        [
            Lines.of(sample.texts[rows])
            for rows in [slice(0), *slice_bounds(sample.texts)]
        ]
    )
    if not (sample.has_both_labels() and len(lines.lengths)):
        model = LineCrf.untrained(np.zeros(_FEATURE_COUNT), np.ones(_FEATURE_COUNT))
        model.weights["lines"][-1] = 10 if sample.labels.all() else -10
        return model

    model = LineCrf.untrained(
        lines.features.mean(axis=0), lines.features.std(axis=0) + 0.05
    )
    optimiser = Adam(model.weights)
    rng = np.random.default_rng(seed)
    # The sample is class-balanced, so draw mini-batches at the true class rates to keep the scores calibrated.
    sampling_probs = np.array([1 - sample.base_rate, sample.base_rate]) / np.bincount(
        sample.labels
    )
    for step, batch_indices in enumerate(
        rng.choice(len(sample.labels), (steps, 256), p=sampling_probs[sample.labels])
    ):
        gradients = model.gradients(
            lines.of_texts(batch_indices), sample.labels[batch_indices]
        )
        # Without regularisation, the coupling would grow until every line took its document's label.
        gradients["coupling"] += 1e-2 * (model.weights["coupling"] - _DEFAULT_COUPLING)
        gradients["lines"] += _WEIGHT_DECAY * model.weights["lines"]
        optimiser.step(gradients, 0.1 * (1 - step / steps))
    return model


def score_quality(docs: DataFrame, model: LineCrf) -> DataFrame:
    """Return ``doc_id``, ``score``, ``good_share`` and ``line_scores`` (one per non-blank line) for every row.

    Requires no shuffle. Duplicate rows and null ids are scored like any other row. Null or blank text has no lines
    and scores 0; long text is scored as a single chain. Other columns are ignored.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        lines = Lines.of(batch["text"])
        marginals, good_share, score = model.judge(lines)
        line_scores = to_list_array(marginals.astype(np.float32), lines.offsets)
        return {
            "doc_id": batch["doc_id"],
            "score": score,
            "good_share": good_share,
            "line_scores": line_scores,
        }

    return map_texts(
        select_texts(docs),
        score_batch,
        "doc_id long, score double, good_share double, line_scores array<float>",
    )

"""Per-task kernel of the Jaccard join: one chunk of sets probes the inverted index of another.

Implements the index-level and answer-level skipping of Wang, Qin, Lin, Zhang and Chang (2017). A set is represented
by its ``size`` and its shared tokens in ascending frequency order. Tokens unique to a set sort before the shared ones
and are counted but not stored.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from leafstack.llm.arrays import run_start_mask, expand_counts, flatten_values


class Sets(NamedTuple):
    """A chunk of sets. ``offsets`` marks each set's boundaries in the flat ``tokens`` array."""

    set_ids: np.ndarray
    doc_ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, chunk: pa.StructArray) -> "Sets":
        """Build from an Arrow struct array with the fields ``set_id``, ``doc_id``, ``size`` and ``tokens``."""
        scalar_fields = (
            chunk.field(name).to_numpy().astype(np.int64)
            for name in ("set_id", "doc_id", "size")
        )
        return cls(*scalar_fields, *flatten_values(chunk.field("tokens")))

    def tokens_of(self, set_idx: int) -> np.ndarray:
        """Return the shared tokens of the set at ``set_idx``."""
        return self.tokens[self.offsets[set_idx] : self.offsets[set_idx + 1]]

    def prefixes(
        self, min_overlap: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return prefix-filter postings for ``min_overlap``: set index, token and suffix length including the token."""
        shared_counts = np.diff(self.offsets)
        set_idx, position = expand_counts(
            np.maximum(shared_counts - min_overlap + 1, 0)
        )
        return (
            set_idx,
            self.tokens[self.offsets[set_idx] + position],
            shared_counts[set_idx] - position,
        )


def _multiply_ceil(ratio: Fraction, sizes: np.ndarray) -> np.ndarray:
    """Return ``ceil(ratio * sizes)`` using exact integer arithmetic."""
    return -(-sizes * ratio.numerator // ratio.denominator)


def links(
    probing: Sets, indexed: Sets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices and overlaps of all similar pairs whose indexed set is the smaller, by size and then id."""
    vocab, token_ids = np.unique(
        np.concatenate([probing.tokens, indexed.tokens]), return_inverse=True
    )
    probing = probing._replace(tokens=token_ids[: len(probing.tokens)])
    indexed = indexed._replace(tokens=token_ids[len(probing.tokens) :])
    size_diff = probing.sizes[:, None] - indexed.sizes
    order_mask = (size_diff > 0) | (size_diff == 0) & (
        probing.set_ids[:, None] > indexed.set_ids
    )
    candidate_mask = _find_candidates(probing, indexed, threshold) & order_mask
    overlaps = _count_overlaps(probing, indexed, candidate_mask, len(vocab))
    min_overlap = _multiply_ceil(
        threshold / (1 + threshold), probing.sizes[:, None] + indexed.sizes
    )
    left, right = np.nonzero(candidate_mask & (overlaps >= min_overlap))
    return left, right, overlaps[left, right]


def _find_candidates(probing: Sets, indexed: Sets, threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix of candidate pairs, using index-level skipping.

    Each posting list is split into blocks by set size, and each block is sorted by token position. A probe scans only
    blocks whose size can still match. It stops at a block's first posting that fails the position filter, because all
    later postings fail it too.
    """
    overlap_ratio = threshold / (1 + threshold)
    indexed_set_idx, token, suffix_length = indexed.prefixes(
        _multiply_ceil(2 * overlap_ratio, indexed.sizes)
    )
    key_stride = max(probing.sizes.max(), indexed.sizes.max()) + 1
    block_keys = token * key_stride + indexed.sizes[indexed_set_idx]
    order = np.lexsort((-suffix_length, block_keys))
    is_block_start = run_start_mask(block_keys[order])
    blocks = block_keys[order][is_block_start]
    block_starts = np.flatnonzero(is_block_start)
    postings = indexed_set_idx[order]
    posting_keys = is_block_start.cumsum() * key_stride - suffix_length[order]

    probing_set_idx, token, suffix_length = probing.prefixes(
        _multiply_ceil(threshold, probing.sizes)
    )
    probe_size = probing.sizes[probing_set_idx]
    max_size = np.minimum(
        probe_size,
        suffix_length * overlap_ratio.denominator // overlap_ratio.numerator
        - probe_size,
    )
    first_block = np.searchsorted(
        blocks, token * key_stride + _multiply_ceil(threshold, probe_size)
    )
    probe_idx, offset = expand_counts(
        np.maximum(
            np.searchsorted(blocks, token * key_stride + max_size, "right")
            - first_block,
            0,
        )
    )
    block_idx = first_block[probe_idx] + offset
    min_overlap = _multiply_ceil(
        overlap_ratio, probe_size[probe_idx] + blocks[block_idx] % key_stride
    )
    scan_idx, offset = expand_counts(
        np.searchsorted(
            posting_keys, (block_idx + 1) * key_stride - min_overlap, "right"
        )
        - block_starts[block_idx]
    )

    candidate_mask = np.zeros((len(probing.sizes), len(indexed.sizes)), bool)
    candidate_mask[
        probing_set_idx[probe_idx][scan_idx],
        postings[block_starts[block_idx][scan_idx] + offset],
    ] = True
    return candidate_mask


def _count_overlaps(
    probing: Sets, indexed: Sets, candidate_mask: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Count the overlaps of candidate pairs, using answer-level skipping.

    A set similar to the last fully counted set reuses that set's overlaps and looks up only the tokens that differ.
    """
    membership = np.zeros((vocab_size, len(indexed.sizes)), bool)
    membership[indexed.tokens, expand_counts(np.diff(indexed.offsets))[0]] = True
    overlaps = np.zeros(candidate_mask.shape, np.int64)
    base_mask = np.zeros(vocab_size, bool)
    base_overlaps = 0
    for set_idx in np.flatnonzero(candidate_mask.any(axis=1)):
        tokens = probing.tokens_of(set_idx)
        token_mask = np.zeros(vocab_size, bool)
        token_mask[tokens] = True
        added = np.flatnonzero(token_mask & ~base_mask)
        removed = np.flatnonzero(base_mask & ~token_mask)
        if len(added) + len(removed) < len(tokens):
            overlaps[set_idx] = (
                base_overlaps
                + membership[added].sum(axis=0)
                - membership[removed].sum(axis=0)
            )
        else:
            base_mask = token_mask
            base_overlaps = membership[tokens].sum(axis=0)
            overlaps[set_idx] = base_overlaps
    return overlaps

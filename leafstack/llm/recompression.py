"""Recompression (Jeż, 2015): each round merges runs of equal symbols, then left-right pairs, into single symbols.

A symbol's name is a hash of its content, and its left/right assignment in each round is a hash of that name. All
tasks therefore produce consistent symbols without a shared dictionary, and identical passages get identical symbols
except near their boundaries. Each symbol tracks its *context*, the range of words that determines it: any text
containing those words has the same symbol at that position.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from leafstack.llm.arrays import RollingHash, run_start_mask, combine_hashes, mix64

_RANK_BITS = 10
MAX_WINDOW = 2 ** (_RANK_BITS - 1) - 1


class Symbols(NamedTuple):
    """One level of the hierarchy: each symbol's hash, first word index and context range ``[low, high)``."""

    names: np.ndarray
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def consulting(
        self, include_prev: np.ndarray, include_next: np.ndarray
    ) -> "Symbols":
        """Extend each context to cover those of the selected neighbours, or out of bounds if a neighbour is missing."""

        def extend_bounds(
            bounds: np.ndarray, combine: np.ufunc, pad_value: int
        ) -> np.ndarray:
            padded = np.pad(bounds, 1, constant_values=pad_value)
            bounds = np.where(include_prev, combine(bounds, padded[:-2]), bounds)
            return np.where(include_next, combine(bounds, padded[2:]), bounds)

        return self._replace(
            low=extend_bounds(self.low, np.minimum, -1),
            high=extend_bounds(self.high, np.maximum, self.high[-1] + 1),
        )


def recompress(word_hashes: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """Yield the word hashes as the initial level, then the symbols after each round."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    level = Symbols(word_hashes, positions, positions, positions + 1)
    yield level
    for round_number in range(rounds if len(word_hashes) else 0):
        level = _compress_pairs(_compress_runs(level, word_hashes), round_number)
        yield level


def _compress_runs(level: Symbols, word_hashes: np.ndarray) -> Symbols:
    """Merge each run of equal symbols into one symbol.

    One extra word is usually enough to detect a run boundary. The neighbour's full context is only added otherwise.
    """
    ends = np.append(level.starts[1:], np.int32(len(word_hashes)))
    first_word = word_hashes[level.starts]
    last_word = word_hashes[ends - 1]
    level = level.consulting(
        np.roll(last_word, 1) == last_word, np.roll(first_word, -1) == first_word
    )
    low = np.minimum(level.low, level.starts - 1)
    high = np.maximum(level.high, ends + 1)

    is_run_start = run_start_mask(level.names)
    run_starts = np.flatnonzero(is_run_start)
    repeat_idx = np.flatnonzero(~is_run_start)
    runs = Symbols(
        level.names[run_starts],
        level.starts[run_starts],
        low[run_starts],
        high[run_starts],
    )
    run_idx = repeat_idx - np.arange(len(repeat_idx)) - 1
    np.minimum.at(runs.low, run_idx, low[repeat_idx])
    np.maximum.at(runs.high, run_idx, high[repeat_idx])
    runs.names[run_idx] = combine_hashes(
        runs.names[run_idx], np.diff(run_starts, append=len(is_run_start))[run_idx]
    )
    return runs


def _compress_pairs(level: Symbols, round_number: int) -> Symbols:
    """Merge left-right pairs. A left symbol depends only on its successor, and a right one only on its predecessor."""
    is_left = mix64(level.names + np.uint64(round_number)) >= np.uint64(2**63)
    level = level.consulting(~is_left, is_left)
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    hashes = level.names.copy()
    keep_mask = np.ones(len(is_left), bool)
    hashes[pair_starts], keep_mask[pair_starts + 1] = (
        combine_hashes(hashes[pair_starts], hashes[pair_starts + 1]),
        False,
    )
    keep_idx = np.flatnonzero(keep_mask)
    return Symbols(
        hashes[keep_idx],
        level.starts[keep_idx],
        level.low[keep_idx],
        level.high[keep_idx],
    )


def window_anchors(
    word_hashes: np.ndarray, rolling_hash: RollingHash, window: int
) -> np.ndarray:
    """Select an anchor for each sliding window of ``window`` words: a high-level symbol whose context fits inside it.

    Identical windows get the same anchor regardless of position, and adjacent windows usually share one. The shortest
    context of at least half a window is preferred: it is unlikely to recur by chance, yet fits inside many windows.
    """
    context_sizes = []
    context_starts = []
    symbol_hashes = []
    for level in recompress(word_hashes, window.bit_length()):
        size = level.high - level.low
        valid_idx = np.flatnonzero(
            (size <= window) & (level.low >= 0) & (level.high <= len(word_hashes))
        )
        context_sizes.append(size[valid_idx].astype(np.int16))
        context_starts.append(level.low[valid_idx])
        symbol_hashes.append(level.names[valid_idx])
    context_sizes, context_starts, symbol_hashes = map(
        np.concatenate, (context_sizes, context_starts, symbol_hashes)
    )

    best = np.zeros(len(word_hashes) + 1, np.uint64)
    for size in range(1, window + 1):
        # After this iteration, ``best`` holds the top-ranked candidate for every span of ``size`` words.
        best = np.maximum(best[:-1], best[1:])
        candidate_idx = np.flatnonzero(context_sizes == size)
        low = context_starts[candidate_idx].astype(np.int64)
        rank = 2 * window - size if 2 * size >= window else size
        tiebreaker = (
            symbol_hashes[candidate_idx] + rolling_hash.of(low, low + size)
        ) >> np.uint64(_RANK_BITS)
        np.maximum.at(best, low, tiebreaker | np.uint64(rank << 64 - _RANK_BITS))
    return mix64(best)

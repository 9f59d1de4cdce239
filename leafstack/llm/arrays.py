"""NumPy views of Arrow columns, and hashing utilities shared by several operators.

A batch of variable-length rows is one flat array plus ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**64)

PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function, with its published constants, to unsigned 64-bit values."""
    mixed = values + np.uint64(_HASH_MULTIPLIER)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of an existing hash and a value."""
    return mix64(
        hashes * np.uint64(_HASH_MULTIPLIER) + values.astype(np.uint64, copy=False)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every index pair ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    offsets = lengths_to_offsets(counts)
    row_idx = offsets_to_row_indices(offsets)
    return row_idx, np.arange(len(row_idx)) - offsets[row_idx]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first row and each row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for empty rows."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    filled = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, filled.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the elements and offsets of a list column, treating nulls as empty."""
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 32) | (data - np.uint8(9) < 5)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters of either case."""
    return (data | np.uint8(32)) - np.uint8(97) < 26


def is_ascii_upper(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are uppercase ASCII letters."""
    return data - np.uint8(65) < 26


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window starting at each position as a little-endian integer."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


class Words(NamedTuple):
    """The words of a batch of texts, as byte ranges of ``data``. ``offsets`` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls,
        data: np.ndarray,
        text_offsets: np.ndarray,
        word_mask: np.ndarray | None = None,
    ) -> "Words":
        """Split each text into maximal runs of the bytes in ``word_mask``, which defaults to non-whitespace."""
        word_mask = np.concatenate(
            [[False], ~is_space(data) if word_mask is None else word_mask, [False]]
        )
        continues_word = word_mask[:-1] & word_mask[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(word_mask[1:] & ~continues_word)
        ends = np.flatnonzero(word_mask[:-1] & ~continues_word)
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        word_hashes = mix64(
            blocks[self.starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        row_idx, block_idx = expand_counts((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[row_idx]
        offset = 8 * (block_idx + 1)
        tail_blocks = (
            blocks[self.starts[word_idx] + offset]
            & PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        np.add.at(word_hashes, word_idx, combine_hashes(mix64(tail_blocks), offset))
        return combine_hashes(word_hashes, lengths)


class RollingHash:
    """Polynomial rolling hash over a sequence of hashed symbols. Any slice can be hashed in constant time."""

    def __init__(self, symbols: np.ndarray):
        powers = np.cumprod(np.full(len(symbols), _HASH_MULTIPLIER, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(symbols) + 1, _HASH_MULTIPLIER_INVERSE, np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(symbols * powers)]
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each ``symbols[start:end]``. Equal slices have equal hashes regardless of position."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def without_each(self) -> np.ndarray:
        """For each position, return the hash of the sequence with that symbol deleted, consistent with :meth:`of`."""
        inverse = np.uint64(_HASH_MULTIPLIER_INVERSE)
        return mix64(
            (self._sums[:-1] + (self._sums[-1:] - self._sums[1:]) * inverse) * inverse
        )


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and flat start offset of every sliding window of ``width`` elements within a row."""
    row_idx, offset_in_row = expand_counts(np.maximum(np.diff(offsets) - width + 1, 0))
    return row_idx, offsets[row_idx] + offset_in_row

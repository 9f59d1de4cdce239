"""Tokenizer loading, and a word-level cache that avoids most tokenizer calls within a task."""

import json
import os
import re
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from leafstack.llm.arrays import (
    Words,
    to_binary_array,
    flatten_bytes,
    is_ascii_letter,
    is_ascii_upper,
    is_space,
    to_list_array,
    lengths_to_offsets,
)
from leafstack.llm.execution import get_or_build_cached

Encoder = Callable[[pa.Array], pa.ListArray]

DEFAULT_TOKENIZER = "word_bpe_49k.json"
TOKENIZING_SLICE_BYTES = 2 * 1024**2

_SHORT_WORD_BYTES = 24
_CACHE_BYTES_PER_WORD = 32

# A tokenizer pipeline that lowercases and drops whitespace, so each word can be encoded independently.
_CACHEABLE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a tokenizer file, or set TOKENIZER_DIR.")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def narrowest_id_dtype(definition: str, end_id: int) -> np.dtype:
    """Return little-endian uint16 if every token id fits, otherwise uint32."""
    max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    return np.dtype("<u2" if max_id < 2**16 else "<u4")


def with_word_cache(encode: Encoder, definition: str) -> Encoder:
    """Wrap ``encode`` in a :class:`CachingWordEncoder` if word-level caching is known to preserve its output."""
    config = json.loads(definition)
    steps = [
        *(config["normalizer"] or {}).get("normalizers", []),
        *(config["pre_tokenizer"] or {}).get("pretokenizers", []),
    ]
    preserves_added_tokens = all(
        re.fullmatch(r"[<\[][^\s.,]*", token["content"])
        for token in config["added_tokens"]
    )
    return (
        CachingWordEncoder(encode)
        if steps == _CACHEABLE_STEPS and preserves_added_tokens
        else encode
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries: on whitespace, and between a letter and a period or comma.

    Also lowercases each word's first letter, unless a combining accent might follow. Both improve the cache hit rate.
    """
    data, text_offsets = flatten_bytes(texts)
    split_points = (
        np.flatnonzero(
            is_ascii_letter(data[:-1])
            & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
        )
        + 1
    )
    is_word_byte = ~is_space(data)
    words = Words.split(
        data, np.sort(np.concatenate([text_offsets, split_points])), is_word_byte
    )
    word_bytes = np.append(data[is_word_byte], np.uint8(0))
    offsets = lengths_to_offsets(words.ends - words.starts)
    word_starts = offsets[:-1]
    word_bytes[
        word_starts[
            is_ascii_upper(word_bytes[word_starts])
            & (word_bytes[word_starts + 1] < 128)
        ]
    ] += 32
    return to_binary_array(word_bytes, offsets).view(pa.string()), np.searchsorted(
        words.starts, text_offsets
    )


class CachingWordEncoder:
    """Encodes texts word by word, calling the wrapped encoder only for cache misses.

    The cache is bounded by bytes as well as entries: in scripts without spaces, every paragraph is a new "word".
    """

    def __init__(self, encode: Encoder, capacity: int = 600_000):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = _pretokenize(texts)
        dict_encoded = pc.dictionary_encode(words)
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def _make_room(self) -> None:
        if self._words.nbytes > self._capacity * _CACHE_BYTES_PER_WORD:
            is_short = pc.less_equal(pc.binary_length(self._words), _SHORT_WORD_BYTES)
            self._words, self._ids = self._words.filter(is_short), self._ids.filter(
                is_short
            )
        if len(self._words) > self._capacity:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._words, self._ids = (
                self._words[: self._capacity * 3 // 4],
                self._ids[: self._capacity * 3 // 4],
            )

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        self._make_room()
        match_idx = (
            pc.index_in(self._words, value_set=unique_words).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(unique_words), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        uncached_words = unique_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._ids = pa.concat_arrays([self._ids, self._encode(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_idx)


class _LibraryEncoder:
    """Encodes texts with Hugging Face ``tokenizers``, without truncating, padding or adding special tokens."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        self._word_ends = np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.fill_null("")
        is_word = pc.utf8_is_alpha(texts).to_numpy(zero_copy_only=False) & (
            len(self._word_ends) > 0
        )
        encoded = pa.concat_arrays(
            [
                self._one_by_one(texts.filter(~is_word)),
                self._joined(texts.filter(is_word)),
            ]
        )
        return encoded.take(np.argsort(np.argsort(is_word, kind="stable")))

    def _one_by_one(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            result
            for batch in batched(texts.to_pylist(), 16)
            for result in encode(batch, add_special_tokens=False)
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _joined(self, words: pa.Array) -> pa.ListArray:
        """Encode space-joined words and split on end-of-word tokens, which is twice as fast as encoding each word."""
        lines = pa.array(
            [" ".join(batch) for batch in batched(words.to_pylist(), 128)], pa.string()
        )
        ids = self._one_by_one(lines).values
        ends = np.flatnonzero(np.isin(ids.to_numpy(), self._word_ends)) + 1
        return (
            to_list_array(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._one_by_one(words)
        )


def _build_library_encoder(definition: str) -> Encoder:
    return with_word_cache(_LibraryEncoder(definition), definition)


def encode_with_end_id(
    texts: pa.Array, definition: str, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each full text with ``tokenizers``, append ``end_id``, and return the flattened token ids and offsets."""
    encoded = get_or_build_cached(_build_library_encoder, definition)(texts)
    offsets = encoded.offsets.to_numpy()
    return np.insert(
        encoded.values.to_numpy(), offsets[1:], end_id
    ), offsets + np.arange(len(offsets))

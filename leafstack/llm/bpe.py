"""Byte-pair encoding (BPE) using guaranteed token boundaries, and the matching decoder.

Every merge produces a vocabulary token. If two bytes are never adjacent inside any token, no merge can join them,
so there is always a token boundary between them. Texts are split at these boundaries into short fragments, which
are merged independently in vectorised steps, and the resulting ids are concatenated. The few fragments that need
many steps fall back to being merged individually, so that a very long word cannot stall its task.
"""

import heapq
import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from leafstack.llm.arrays import flatten_values, to_list_array, lengths_to_offsets
from leafstack.llm.corpus import select_texts
from leafstack.llm.execution import Columns, get_or_build_cached, map_batches, map_texts
from leafstack.llm.tokenizing import (
    TOKENIZING_SLICE_BYTES,
    Encoder,
    read_tokenizer,
    with_word_cache,
)

# Byte-level vocabularies map these bytes to the same code points, and all other bytes to code points from 256 up.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(_UNPRINTABLE, start=256)
)

_NO_MERGE = np.iinfo(np.int32).max
_VECTORIZED_MERGE_STEPS = 64


def _token_to_bytes(spelling: str) -> bytes:
    return spelling.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _parse_tokenizer(definition: str) -> dict:
    config = json.loads(definition)
    model = config["model"]
    unsupported_options = [
        model.get(name)
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("single_word", "lstrip", "rstrip")
        ]
        unsupported_options.append(token["normalized"] and config["normalizer"])
    is_byte_level = "ByteLevel" in json.dumps(config["pre_tokenizer"])
    decoder_type = (config["decoder"] or {}).get("type")
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or decoder_type not in (None, "ByteLevel")
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
    return config


class FragmentEncoder:
    """Byte-level BPE encoder built from a tokenizer's merge table and the byte pairs that occur in its tokens.

    Only Unicode normalisation and pre-tokenization are delegated to the tokenizers library.
    """

    def __init__(self, definition: str):
        config = _parse_tokenizer(definition)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._split_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split_words = tokenizer.pre_tokenizer.pre_tokenize_str

        byte_tokens = [
            chr(codepoint)
            for codepoint in sorted(_CODEPOINT_TO_BYTE, key=_CODEPOINT_TO_BYTE.get)
        ]
        self._byte_ids = np.array(
            [vocabulary[token] for token in byte_tokens], np.int32
        )
        self._last_byte_ids = np.array(
            [vocabulary[token + suffix] for token in byte_tokens], np.int32
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merge_table = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        left, right, self._merged = np.array(merge_table, np.int64).reshape(-1, 3).T
        order = np.argsort(left << 32 | right)
        self._pairs = np.append((left << 32 | right)[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        rank_by_token = np.full(max(vocabulary.values()) + 1, -1)
        rank_by_token[self._merged] = np.arange(len(merge_table))
        self._parts_come_first = bool(
            (
                np.maximum(rank_by_token[left], rank_by_token[right])
                < np.arange(len(merge_table))
            ).all()
        )

        self.joinable = np.zeros((256, 256), bool)
        for token in vocabulary.keys() - self._specials.keys():
            for pair in pairwise(_token_to_bytes(token.removesuffix(suffix))):
                self.joinable[pair] = True

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, special_ids, text_offsets = self._words(texts)
        data = np.frombuffer(_token_to_bytes("".join(words)), np.uint8)
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        symbols = self._byte_ids[data]
        symbols[word_offsets[1:] - 1] = self._last_byte_ids[data[word_offsets[1:] - 1]]
        symbols[word_offsets[list(special_ids)]] = list(special_ids.values())

        is_fragment_start = ~self.joinable[np.roll(data, 1), data]
        is_fragment_start[word_offsets[:-1]] = True
        ids = self._merge_fragments(symbols, is_fragment_start)
        token_starts = np.flatnonzero(ids >= 0)
        return to_list_array(
            ids[token_starts], np.searchsorted(token_starts, word_offsets[text_offsets])
        )

    def _words(self, texts: pa.Array) -> tuple[list[str], dict[int, int], list[int]]:
        """Return all words, the special token ids by placeholder index, and each text's offset into the words."""
        words, special_ids, text_offsets = [], {}, [0]
        for text in texts.fill_null("").to_pylist():
            for part in self._split_specials(text):
                if part in self._specials:
                    special_ids[len(words)] = self._specials[part]
                    words.append("?")
                else:
                    words += [
                        word for word, _ in self._split_words(self._normalise(part))
                    ]
            text_offsets.append(len(words))
        return words, special_ids, text_offsets

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        pair_idx = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[pair_idx] == pairs, self._ranks[pair_idx], _NO_MERGE
        )

    def _merge_fragments(self, symbols: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the token id starting at each byte, or -1. Each step applies the lowest-rank merge per fragment."""
        ids, positions = np.full(len(symbols), -1, np.int32), np.arange(len(symbols))
        ranks, is_stale = np.empty(len(symbols), np.int32), np.ones(len(symbols), bool)
        for _ in range(_VECTORIZED_MERGE_STEPS):
            if not len(symbols):
                break
            is_end = np.roll(is_start, -1)
            stale_idx = np.flatnonzero(is_stale & ~is_end)
            ranks[stale_idx], ranks[is_end] = (
                self._rank(symbols[stale_idx], symbols[stale_idx + 1]),
                _NO_MERGE,
            )
            fragment_ids = is_start.cumsum() - 1
            min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_start))[
                fragment_ids
            ]
            is_active = min_ranks != _NO_MERGE
            ids[positions[~is_active]] = symbols[~is_active]

            merge_idx = self._non_overlapping(
                np.flatnonzero(is_active & (ranks == min_ranks)), fragment_ids
            )
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            is_active[merge_idx + 1] = False
            symbols, is_start, positions, ranks, is_stale = (
                array[is_active]
                for array in (symbols, is_start, positions, ranks, is_stale)
            )
        for start, end in pairwise([*np.flatnonzero(is_start).tolist(), len(symbols)]):
            ids[positions[start:end]] = self._merge_alone(symbols[start:end].tolist())
        return ids

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist(), strict=True))

    def _merge_alone(self, symbols: list[int]) -> list[int]:
        """Finish merging one fragment using a heap of candidate merges. Symbols consumed by a merge become -1."""
        size = len(symbols)
        rank_by_pair = self._rank_by_pair
        next_idx = list(range(1, size + 1))
        prev_idx = list(range(-1, size))

        def get_merge_candidates(*left_indices: int) -> list[tuple[int, int]]:
            pair_starts = (
                left
                for left in left_indices
                if left >= 0 and symbols[left] >= 0 and next_idx[left] < size
            )
            candidates = (
                (rank_by_pair.get(symbols[left] << 32 | symbols[next_idx[left]]), left)
                for left in pair_starts
            )
            return [candidate for candidate in candidates if candidate[0] is not None]

        heap = sorted(get_merge_candidates(*range(size)))
        while heap:
            rank, left = heapq.heappop(heap)
            if get_merge_candidates(left) == [(rank, left)]:
                right = next_idx[left]
                symbols[left], symbols[right] = int(self._merged[rank]), -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                for candidate in get_merge_candidates(prev_idx[left], left):
                    heapq.heappush(heap, candidate)
        return symbols

    def _non_overlapping(
        self, merge_idx: np.ndarray, fragment_ids: np.ndarray
    ) -> np.ndarray:
        """Select non-overlapping merges by taking every other position in each consecutive run.

        If a merged token could enable a higher-priority merge, select only the first position in each fragment.
        """
        if not self._parts_come_first:
            return merge_idx[np.diff(fragment_ids[merge_idx], prepend=-1) > 0]
        run_start = np.maximum.accumulate(
            np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
        )
        return merge_idx[(merge_idx - run_start) % 2 == 0]


class _Decoder:
    def __init__(self, definition: str):
        config = _parse_tokenizer(definition)
        self._byte_level = config["decoder"] is not None
        special_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        to_bytes = _token_to_bytes if self._byte_level else str.encode
        tokens = {
            token_id: to_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
            if token_id not in special_tokens
        }
        tokens |= special_tokens
        self._known = np.array(list(tokens))
        self._tokens = pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 1)], pa.binary()
        )

    def __call__(self, documents: pa.ListArray) -> list[str]:
        ids, offsets = flatten_values(documents)
        is_known = np.isin(ids, self._known)
        tokens = to_list_array(
            self._tokens.take(ids[is_known].astype(np.int32)),
            lengths_to_offsets(is_known)[offsets],
        )
        joined = pc.binary_join(tokens, b"" if self._byte_level else b" ")
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def _build_encoder(definition: str) -> Encoder:
    return with_word_cache(FragmentEncoder(definition), definition)


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode documents to ``doc_id`` and ``ids``, matching the tokenizers library without adding special tokens.

    Returns one row per input row, including duplicates and null ids, without a shuffle. Null or empty texts
    produce no token ids, and long texts are not truncated. Other columns are ignored.
    """
    definition = read_tokenizer(tokenizer_path)
    _parse_tokenizer(definition)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "ids": get_or_build_cached(_build_encoder, definition)(batch["text"]),
        }

    return map_texts(
        select_texts(docs),
        encode_batch,
        "doc_id long, ids array<int>",
        TOKENIZING_SLICE_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text`` for each row, including special tokens.

    As in the tokenizers library, tokens are joined with spaces if the file defines no decoder, and unknown ids are
    skipped. Null token ids are also skipped, and a null list decodes to an empty string. Other columns are ignored.
    """
    definition = read_tokenizer(tokenizer_path)
    _parse_tokenizer(definition)

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = get_or_build_cached(_Decoder, definition)(batch["ids"])
        yield {"doc_id": batch["doc_id"], "ids": batch["ids"], "text": texts}

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return map_batches(ids_df, decode_batch, "doc_id long, ids array<int>, text string")

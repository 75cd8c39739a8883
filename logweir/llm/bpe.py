"""Byte-pair encoding with a priority queue over a linked list of symbols, and decoding by concatenation.

This module implements merging and decoding. Normalization and pre-tokenization are delegated to the components
configured in the tokenizer file, because exact ids depend on the Unicode tables those components were built with.
"""

import json
import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.batches import (
    add_text_columns,
    flatten_lists,
    list_array,
    cache_per_worker,
    slice_by_size,
)
from logweir.llm.tokens import (
    CachedWordEncoder,
    is_whitespace_invariant,
    load_tokenizer,
    read_tokenizer_json,
)

_TOMBSTONE = -1
_CACHED_PIECES = 100_000
_LONGEST_CACHED_PIECE = 32
_IDS_PER_SLICE = 1 << 20
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Bytes that a byte-level vocabulary maps to the same code point. The rest map to code points from U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(
    documents: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize the full `text` into `ids`, optionally adding the round-tripped text as `decoded`.

    Special tokens are not inserted, but any present in the text are encoded. Null or empty text produces no ids.
    All rows are kept, including duplicates, and existing output columns are replaced. Encoding a word of n
    characters takes O(n log n) time, even for very long words.
    """
    get_codec = _per_worker_codec(documents, tokenizer_path)

    def encode_batch(texts: pa.Array) -> dict:
        ids = get_codec().encode(texts)
        return {
            "ids": ids,
            "decoded": get_codec().decode(ids) if with_decoded else None,
        }

    return add_text_columns(
        documents,
        "ids ARRAY<INT>" + (", decoded STRING" if with_decoded else ""),
        encode_batch,
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids`, including special tokens, into a new or replaced `decoded` column.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    get_codec = _per_worker_codec(df, tokenizer_path)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slice_by_size(
                ids.value_lengths().to_numpy(), _IDS_PER_SLICE
            ):
                yield get_codec().decode(ids[row_slice])

    return df.withColumn(
        "decoded", decode_udf(F.coalesce(F.array_compact("ids"), F.array()))
    )


def merge_symbols(
    symbols: list[int], ranks: dict[tuple[int, int], int], merged_ids: list[int]
) -> list[int]:
    """Merge adjacent symbols until no ranked pair remains, lowest rank first and leftmost on ties.

    The heap holds `(rank, position)` entries and uses lazy deletion: stale entries are skipped when
    popped, because the pair at that position no longer has that rank.
    """
    get_rank = ranks.get
    heap = [
        (rank, pos)
        for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # The sentinel never merges and terminates the list at both ends, as positions -1 and n.
    symbols = [*symbols, _TOMBSTONE]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols)))
    while heap:
        rank, pos = heappop(heap)
        right = next_pos[pos]
        if get_rank((symbols[pos], symbols[right])) != rank:
            continue
        symbols[pos] = merged = merged_ids[rank]
        symbols[right] = _TOMBSTONE
        left, right = prev_pos[pos], next_pos[right]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := get_rank((symbols[left], merged))) is not None:
            heappush(heap, (rank, left))
        if (rank := get_rank((merged, symbols[right]))) is not None:
            heappush(heap, (rank, pos))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class Codec:
    """BPE encoder and decoder for Arrow arrays, built from a tokenizer's JSON definition."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        tokenizer = load_tokenizer(tokenizer_json)
        self._vocabulary = vocabulary = config["model"]["vocab"]
        self._word_end = config["model"].get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged_ids = [vocabulary[left + right] for left, right in merges]

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._pieces: dict[str, list[int]] = {}
        self._encode = (
            CachedWordEncoder(self._encode_each)
            if is_whitespace_invariant(tokenizer)
            else self._encode_each
        )

        self._is_byte_level = config["decoder"] is not None
        self._strings = _strings_by_id(
            {**vocabulary, **self._added}, self._is_byte_level
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encode(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode ids to text. Byte-level tokens are concatenated as bytes; with no decoder, tokens are space-joined."""
        offsets, ids = flatten_lists(id_lists)
        strings = self._strings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._strings)))
        )
        unknown_positions = np.flatnonzero(
            strings.is_null().to_numpy(zero_copy_only=False)
        )
        tokens = list_array(
            offsets - np.searchsorted(unknown_positions, offsets), strings.drop_null()
        )
        if not self._is_byte_level:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [
                data.decode(errors="replace")
                for data in pc.binary_join(tokens, b"").to_pylist()
            ]
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = [], [0]
        for text in texts.to_pylist():
            for segment in self._added_pattern.split(text):
                if segment in self._added:
                    ids.append(self._added[segment])
                    continue
                normalized = (
                    self._normalizer.normalize_str(segment)
                    if self._normalizer is not None
                    else segment
                )
                for piece, _ in self._splitter.pre_tokenize_str(normalized):
                    ids += self._pieces.get(piece) or self._encode_piece(piece)
            offsets.append(len(ids))
        return list_array(np.array(offsets), np.array(ids, np.int32))

    def _encode_piece(self, piece: str) -> list[int]:
        symbols = map(self._vocabulary.get, (*piece[:-1], piece[-1] + self._word_end))
        ids = merge_symbols(
            [symbol for symbol in symbols if symbol is not None],
            self._ranks,
            self._merged_ids,
        )
        if len(piece) <= _LONGEST_CACHED_PIECE:
            if len(self._pieces) >= _CACHED_PIECES:
                self._pieces.clear()
            self._pieces[piece] = ids
        return ids


def _per_worker_codec(df: DataFrame, tokenizer_path: str) -> Callable[[], Codec]:
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    if unsupported := _unsupported_features(json.loads(tokenizer_json)):
        raise ValueError(
            f"{tokenizer_path} needs features that are not supported: {', '.join(unsupported)}"
        )
    return cache_per_worker(df.sparkSession, lambda: Codec(tokenizer_json))


def _unsupported_features(config: dict) -> list[str]:
    model = config["model"]
    added_tokens = config["added_tokens"]
    feature_checks = {
        "a model other than BPE": model.get("type") != "BPE",
        "unsplit texts": config["pre_tokenizer"] is None,
        "a decoder other than ByteLevel": config["decoder"]
        and config["decoder"]["type"] != "ByteLevel",
        **{option: model.get(option) for option in _UNSUPPORTED_OPTIONS},
        **{
            option: any(token[option] for token in added_tokens)
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        },
    }
    return [feature for feature, is_required in feature_checks.items() if is_required]


def _strings_by_id(vocabulary: dict[str, int], as_bytes: bool) -> pa.Array:
    unprintable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }
    strings: list = [None] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        is_byte_encoded = as_bytes and all(
            character in char_to_byte for character in token
        )
        strings[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_encoded else token
        )
    return pa.array(strings, pa.binary() if as_bytes else pa.string())

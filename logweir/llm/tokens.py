"""Tokenization of full texts using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from logweir.llm.batches import (
    list_array,
    lengths_to_offsets,
    cache_per_worker,
    slice_by_size,
)
from logweir.llm.words import DictionaryEncodedWords

# Maximum number of words in each worker's token cache, at about 40 bytes each. Only affects performance.
MAX_CACHED_WORDS = 1 << 20
_BYTES_PER_CALL = 4 << 10
_WHITESPACE_PROBE = " It's  a\ttest,\n\n12 + x\r\n\x0b\x0cof e \u0301 spacing . "

Encoder = Callable[[pa.Array], pa.ListArray]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of vocabulary file `name` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(path: str) -> str:
    """Read a vocabulary file's JSON. The file is read on the submitting machine and shipped with the job."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from JSON, disabling any configured truncation and padding."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def make_encoder_factory(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Return an encoder factory for tasks. The encoder produces the tokenizer's ids without adding special tokens."""
    tokenizer_json = read_tokenizer_json(path)

    def build_encoder() -> Encoder:
        tokenizer = load_tokenizer(tokenizer_json)
        encode = partial(_encode_each, tokenizer)
        return (
            CachedWordEncoder(encode) if is_whitespace_invariant(tokenizer) else encode
        )

    return cache_per_worker(spark, build_encoder)


def is_whitespace_invariant(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace acts only as a separator, so that a text can be encoded word by word."""
    if any(
        len(token.content.split()) != 1
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return False
    encoding = tokenizer.encode(_WHITESPACE_PROBE, add_special_tokens=False)
    return (
        encoding.ids
        == tokenizer.encode(
            _WHITESPACE_PROBE.split(), is_pretokenized=True, add_special_tokens=False
        ).ids
    )


def append_end_ids(
    offsets: np.ndarray, ids: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each document and cast the ids to little-endian unsigned 32-bit integers."""
    return offsets + np.arange(len(offsets)), np.insert(
        ids.astype("<u4"), offsets[1:], end_id
    )


class CachedWordEncoder:
    """Encodes texts using a least-frequently-used (LFU) word cache, passing only cache misses to `encode`."""

    def __init__(self, encode: Encoder, capacity: int = MAX_CACHED_WORDS) -> None:
        self._encode = encode
        self._capacity = capacity
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = DictionaryEncodedWords.of(texts.cast(pa.string()))
        codes = (
            pc.index_in(self._known, value_set=words.spellings).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(codes >= 0)
        cache_indices = np.full(len(words.spellings), -1)
        cache_indices[codes[hits]] = hits
        self._uses[hits] += 1

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._remember(words.spellings.take(misses))
        ids = words.expand(self._ids.take(cache_indices))
        if (
            len(self._known) > self._capacity
            or self._known.nbytes > 16 * self._capacity
        ):
            self._forget_rare_words()
        return ids

    def _remember(self, words: pa.Array) -> None:
        self._known = pa.concat_arrays([self._known, words])
        self._ids = pa.concat_arrays([self._ids, self._encode(words)])
        self._uses = np.concatenate([self._uses, np.ones(len(words), np.int32)])

    def _forget_rare_words(self) -> None:
        by_frequency = np.argsort(-self._uses, kind="stable")[: self._capacity // 2]
        retained = np.sort(
            by_frequency[
                np.cumsum(pc.binary_length(self._known).to_numpy()[by_frequency])
                <= 6 * self._capacity
            ]
        )
        self._known, self._ids, self._uses = (
            self._known.take(retained),
            self._ids.take(retained),
            self._uses[retained],
        )


def _encode_each(tokenizer: Tokenizer, strings: pa.Array) -> pa.ListArray:
    """Encode each string independently, batching many strings per tokenizer call on the task's own thread."""
    ids = [np.zeros(0, np.int32)]
    lengths = np.zeros(len(strings), np.int64)
    for chunk in slice_by_size(pc.binary_length(strings).to_numpy(), _BYTES_PER_CALL):
        encoding = tokenizer.encode(
            strings[chunk].to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        lengths[chunk] = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=chunk.stop - chunk.start
        )
    return list_array(lengths_to_offsets(lengths), np.concatenate(ids))

"""Dictionary-encoded tokenization of text batches, so string operations run once per distinct word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from logweir.llm.batches import (
    flatten_lists,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)

# An odd 64-bit multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Tokenized texts. The words of text `i` are the `spellings` at indices `codes[offsets[i]:offsets[i + 1]]`."""

    spellings: pa.Array
    offsets: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> DictionaryEncodedWords:
        """Tokenize on ASCII whitespace: space and the characters from tab to carriage return."""
        tokens = pc.ascii_split_whitespace(texts)
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            offsets - np.searchsorted(empty_indices, offsets),
            np.delete(codes, empty_indices),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def expand(self, lists: pa.ListArray) -> pa.ListArray:
        """Given one list per dictionary entry, concatenate the lists for the words of each text."""
        word_lists = lists.take(self.codes)
        return list_array(
            word_lists.offsets.to_numpy()[self.offsets], word_lists.values
        )

    def normalized(self) -> DictionaryEncodedWords:
        """Return the texts retokenized into lowercase alphanumeric words."""
        lowercased = pc.utf8_lower(self.spellings)
        has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
        cleaned = pc.replace_substring_regex(
            lowercased.filter(has_non_alnum), r"[^\pL\pM\pN]+", " "
        )
        tokens = self.of(pc.replace_with_mask(lowercased, has_non_alnum, cleaned))
        return DictionaryEncodedWords(
            tokens.spellings,
            *flatten_lists(self.expand(list_array(tokens.offsets, tokens.codes))),
        )

    def ngram_hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and case-insensitive 64-bit hashes of each text's word n-grams.

        A text with fewer than `n` words, even an empty one, is padded to produce a single n-gram.
        """
        padded_offsets = lengths_to_offsets(np.maximum(self.lengths, n))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], self.lengths)] = hash_strings(
            pc.utf8_lower(self.spellings)
        )[self.codes]
        counts = np.diff(padded_offsets) - n + 1
        return (
            lengths_to_offsets(counts),
            window_hashes(padded, n)[concat_ranges(padded_offsets[:-1], counts)],
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def window_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `n` unsigned `values`."""
    hashes = np.zeros(max(len(values) - n + 1, 0), np.uint64)
    for offset in range(n):
        hashes += values[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes

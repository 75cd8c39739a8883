"""Surface-level text statistics (counts and ratios) used by quality rules and labellers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.batches import (
    add_text_columns,
    count_pairs,
    lengths_to_offsets,
    reduce_segments,
)
from logweir.llm.words import DictionaryEncodedWords, window_hashes

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Maps each count column to the predicate applied to the characters of a word.
_CHARACTER_COUNTS = {
    "n_symbols": lambda character: character in SYMBOLS,
    "n_letters": str.isalpha,
    "n_capitals": str.isupper,
    "n_digits": str.isdigit,
    "n_exclamations": lambda character: character in "!?",
}
COUNTS = (
    "n_words",
    "word_chars",
    *_CHARACTER_COUNTS,
    "n_plain_words",
    "n_distinct_words",
    "n_top_word",
    "n_echo_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
# Maps each ratio column to its (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "plain_word_share": ("n_plain_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def add_text_stats(documents: DataFrame) -> DataFrame:
    """Add or replace the `COUNTS` and `RATIOS` columns, computed over the full `text`.

    Words are split on ASCII whitespace, and characters are code points within words. `n_plain_words` counts
    alphabetic words, allowing one trailing non-letter. `n_echo_words` counts words equal to the previous word, and
    `n_top_word` is the frequency of the most common word. `n_repeat_words` counts words in a repeated 8-gram,
    including its first occurrence. Blank lines are ignored, and a line is a duplicate if it equals an earlier one.

    All statistics are 0 for a null or blank text, as is any ratio with a zero denominator. No rows are dropped.
    """
    counts_df = add_text_columns(
        documents, ", ".join(f"{name} BIGINT" for name in COUNTS), count_texts
    )
    return counts_df.withColumns(
        {
            name: F.col(num) / F.greatest(denom, F.lit(1))
            for name, (num, denom) in RATIOS.items()
        }
    )


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = DictionaryEncodedWords.of(texts)
    codes = words.codes.astype(np.intp)
    doc_indices = words.owners
    doc_totals = {
        name: reduce_segments(np.add, counts.take(codes), words.offsets)
        for name, counts in _count_spellings(words.spellings).items()
    }
    distinct_offsets, _, frequencies = count_pairs(doc_indices, codes, len(texts))
    equals_previous = (codes[1:] == codes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    return {
        "n_words": words.lengths,
        **doc_totals,
        "n_distinct_words": np.diff(distinct_offsets),
        "n_top_word": reduce_segments(np.maximum, frequencies, distinct_offsets),
        "n_echo_words": np.bincount(
            doc_indices[1:][equals_previous], minlength=len(texts)
        ),
        "n_repeat_words": np.bincount(
            doc_indices[_in_repeated_window(codes, doc_indices)], minlength=len(texts)
        ),
        **_count_lines(texts),
    }


def _count_spellings(spellings: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts contributed by a single occurrence of each distinct word."""
    lengths = pc.utf8_length(spellings).to_numpy()
    offsets = lengths_to_offsets(lengths)
    code_points = np.frombuffer(
        "".join(spellings.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    encoded = pa.array(code_points).dictionary_encode()
    alphabet = list(map(chr, encoded.dictionary.to_pylist()))
    char_indices = encoded.indices.to_numpy()
    char_flags = np.array(
        [
            [predicate(char) for predicate in _CHARACTER_COUNTS.values()]
            for char in [*alphabet, " "]
        ],
        np.int32,
    )
    totals = np.diff(
        np.cumsum(
            char_flags.take(np.append(-1, char_indices), axis=0), axis=0, dtype=np.int32
        )[offsets],
        axis=0,
    )
    counts = dict(zip(_CHARACTER_COUNTS, np.ascontiguousarray(totals.T), strict=True))
    has_alpha_prefix = pc.utf8_is_alpha(pc.utf8_slice_codeunits(spellings, 0, -1))
    is_plain = pc.or_(has_alpha_prefix, pc.utf8_is_alpha(spellings)).to_numpy(
        zero_copy_only=False
    )
    return {"word_chars": lengths, **counts, "n_plain_words": is_plain}


def _in_repeated_window(codes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any window that repeats within its text.

    Candidates are found by hash, then compared exactly to rule out collisions.
    """
    word_keys = (doc_indices << 32 | codes).view(np.uint64)
    hashes = window_hashes(word_keys, REPEAT_WINDOW)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    candidates = np.flatnonzero(
        pc.is_in(hashes, value_set=duplicate_hashes).to_numpy(zero_copy_only=False)
    )
    positions = candidates[:, None] + np.arange(REPEAT_WINDOW)
    # Keys include the document index, so a window spanning two texts never matches another window.
    window_type = pa.binary(word_keys.itemsize * REPEAT_WINDOW)
    windows = pa.Array.from_buffers(
        window_type, len(candidates), [None, pa.py_buffer(word_keys[positions].ravel())]
    )
    window_codes = windows.dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[positions[np.bincount(window_codes)[window_codes] > 1]] = True
    return is_repeated


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines_by_text.flatten()), "")
    doc_indices = lines_by_text.value_parent_indices().filter(has_word).to_numpy()
    line_codes = (
        lines_by_text.flatten().dictionary_encode().indices.filter(has_word).to_numpy()
    )
    n_lines = np.bincount(doc_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.diff(count_pairs(doc_indices, line_codes, len(texts))[0]),
    }

"""Tests that vectorized word splitting and text statistics match pure-Python reference implementations."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from logweir.llm.batches import slice_by_size
from logweir.llm.text_stats import COUNTS, count_texts
from logweir.llm.words import DictionaryEncodedWords
from tests.llm.corpus import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [
    "a ",
    "a b ",
    "a b c ",
    "B",
    "é,",
    "7",
    "#",
    "!",
    "😀",
    "\xa0",
    "\x1c",
    " ",
    "\n",
    "\r",
    "\t",
    "a\n",
]
batches = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join),
    min_size=1,
    max_size=6,
)
no_deadline = settings(deadline=None, database=None)


def as_lists(words: DictionaryEncodedWords) -> list[list[str]]:
    decoded_words = words.spellings.take(words.codes).to_pylist()
    return [decoded_words[start:stop] for start, stop in pairwise(words.offsets)]


def counts_by_hand(text: str) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    characters = "".join(words)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": len(characters),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_letters": sum(map(str.isalpha, characters)),
        "n_capitals": sum(map(str.isupper, characters)),
        "n_digits": sum(map(str.isdigit, characters)),
        "n_exclamations": text.count("!") + text.count("?"),
        "n_plain_words": sum(word.isalpha() or word[:-1].isalpha() for word in words),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_echo_words": sum(prev_word == word for prev_word, word in pairwise(words)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
    }


def test_slices_cover_all_items_and_isolate_oversized_item():
    bounds = [
        (span.start, span.stop)
        for span in slice_by_size(np.array([0, 3, 2, 9, 0, 5, 1]), 5)
    ]
    assert bounds == [(0, 3), (3, 4), (4, 6), (6, 7)]


@no_deadline
@given(batches)
@example([text or "" for text in EDGE_CASE_TEXTS])
@example(["a b c d", "e f g h"] * 3)
@example([""])
def test_statistics_match_reference_implementation(texts):
    counts = count_texts(pa.array(["cut off", *texts])[1:])
    assert [
        {name: counts[name][row] for name in COUNTS} for row in range(len(texts))
    ] == [*map(counts_by_hand, texts)]


@no_deadline
@given(batches)
def test_normalized_words_are_lowercase_alphanumeric_runs(texts):
    assert as_lists(DictionaryEncodedWords.of(pa.array(texts)).normalized()) == [
        re.findall(r"\w+", text.lower()) for text in texts
    ]


@no_deadline
@given(batches)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts):
    pairs = set()
    for batch in (texts, texts[::-1]):
        offsets, hashes = DictionaryEncodedWords.of(pa.array(batch)).ngram_hashes(3)
        for text, text_hashes in zip(
            batch, np.split(hashes, offsets[1:-1]), strict=True
        ):
            words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
            ngrams = [
                tuple(words[start : start + 3])
                for start in range(max(len(words) - 2, 1))
            ]
            pairs |= set(zip(ngrams, text_hashes.tolist(), strict=True))
    assert (
        len(pairs) == len(dict(pairs)) == len({ngram_hash for _, ngram_hash in pairs})
    )

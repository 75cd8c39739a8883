"""Discriminative term selection and TF-IDF vectorization.

Toxicity depends on a few words in a text, whereas cosine similarity over all words reflects topic and language. Only
words and stems associated with the label are therefore used as features (Yang and Pedersen, 1997). Each term has two
extra features, for clustered and isolated occurrences, to distinguish a term-dense passage from a chance match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.batches import (
    count_pairs,
    reduce_segments,
    split_batches,
    sanitize_text,
)
from logweir.llm.words import DictionaryEncodedWords

# A stem has a trailing `*` and matches any word with that prefix.
STEM_LENGTHS = range(3, 9)
# An occurrence is clustered if another match is within this many words. Otherwise it is isolated, provided
# the text is longer than the window.
CONTEXT_WINDOW = 100
COORDINATES_PER_TERM = 3


class TermCounts(NamedTuple):
    """Sparse term counts in CSR layout: text `i` spans `offsets[i]:offsets[i + 1]` of `coordinates` and `counts`.

    Vocabulary term `t` uses coordinate `3t` for all occurrences, `3t + 1` for clustered and `3t + 2` for isolated ones.
    """

    offsets: np.ndarray
    coordinates: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> TermCounts:
        """Count each word under the first vocabulary term it matches, if any."""
        words = DictionaryEncodedWords.of(texts).normalized()
        matches = (
            pc.index_in(form, value_set=vocabulary)
            for form in _iter_words_and_stems(words.spellings)
        )
        term_ids = pc.min_element_wise(*matches).fill_null(-1).to_numpy()[words.codes]
        positions = np.flatnonzero(term_ids >= 0)
        term_ids = term_ids[positions]
        doc_indices = np.searchsorted(words.offsets, positions, side="right") - 1
        is_short_gap = (
            np.diff(
                positions + CONTEXT_WINDOW * doc_indices, prepend=-np.inf, append=np.inf
            )
            <= CONTEXT_WINDOW
        )
        is_clustered = is_short_gap[:-1] | is_short_gap[1:]
        occurrences, feature_offsets = np.nonzero(
            np.column_stack(
                [
                    term_ids >= 0,
                    is_clustered,
                    ~is_clustered & (words.lengths[doc_indices] > CONTEXT_WINDOW),
                ]
            )
        )
        return cls(
            *count_pairs(
                doc_indices[occurrences],
                COORDINATES_PER_TERM * term_ids[occurrences] + feature_offsets,
                len(texts),
            )
        )

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        """Return the TF-IDF weights `(1 + ln(count)) * idf`, L2-normalized per text."""
        weights = (1 + np.log(self.counts)) * idf[self.coordinates]
        norms = np.sqrt(reduce_segments(np.add, weights**2, self.offsets))
        return weights / np.repeat(np.where(norms > 0, norms, 1), np.diff(self.offsets))


def select_discriminative_terms(
    examples: DataFrame, n_positive: int, n_negative: int, min_lift: float
) -> pa.Array:
    """Return the terms associated with `examples` whose `label` is true, in descending order of G statistic.

    A term must be at least `min_lift` times as likely in positive examples as in negative ones, and pass a G-test.
    More examples mean more terms to test, so the threshold tightens with sample size: p is about 1 / (40 * examples).
    A qualifying term is dropped only if a higher-ranked stem matches all its words, as it would never be counted.
    """
    doc_freqs = _document_frequencies_by_label(examples)
    total = n_positive + n_negative
    positives = F.least("marked", F.lit(n_positive))
    negatives = F.least("others", F.lit(n_negative))
    cells = _sum_n_log_n(
        positives,
        negatives,
        n_positive - positives,
        n_negative - negatives,
        F.lit(total),
    )
    marginals = _sum_n_log_n(
        positives + negatives,
        total - positives - negatives,
        F.lit(n_positive),
        F.lit(n_negative),
    )
    high_lift_df = doc_freqs.filter(
        positives * n_negative >= min_lift * negatives * n_positive
    )
    significant_df = high_lift_df.withColumn(
        "g", F.round(2 * (cells - marginals), 6)
    ).filter(F.col("g") >= 2 * math.log1p(total) + 4)
    terms = significant_df.select(
        "g", F.length("term").alias("length"), "term"
    ).toArrow()
    ranked = terms.sort_by(
        [("g", "descending"), ("length", "descending"), ("term", "ascending")]
    )
    return _drop_redundant_terms(ranked["term"].combine_chunks())


def inverse_document_frequencies(
    documents: DataFrame, vocabulary: pa.Array
) -> np.ndarray:
    """Compute the smoothed IDF of each coordinate: 1 + ln((1 + document count) / (1 + document frequency))."""
    n_features = COORDINATES_PER_TERM * len(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra coordinate stores the total document count.
        doc_freqs = np.zeros(n_features + 1, np.int64)
        for batch in split_batches(batches):
            doc_freqs += np.bincount(
                TermCounts.of(batch["text"], vocabulary).coordinates,
                minlength=n_features + 1,
            )
            doc_freqs[n_features] += len(batch)
        yield pa.record_batch(
            {
                "coordinate": np.flatnonzero(doc_freqs),
                "holders": doc_freqs[doc_freqs > 0],
            }
        )

    partial_counts = documents.select(sanitize_text().alias("text")).mapInArrow(
        count_doc_freqs, "coordinate LONG, holders LONG"
    )
    totals = np.zeros(n_features + 1)
    for coordinate, doc_freq in (
        partial_counts.groupBy("coordinate").sum("holders").collect()
    ):
        totals[coordinate] = doc_freq
    return 1 + np.log((1 + totals[n_features]) / (1 + totals[:n_features]))


def _iter_words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems for each stem length. The stem is null if the word is too short."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        eligible_words = pc.if_else(pc.greater_equal(lengths, length), words, None)
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(eligible_words, 0, length), "*", ""
        )


def _drop_redundant_terms(terms: pa.Array) -> pa.Array:
    """Drop terms that start with an earlier stem, preserving order."""
    _, *stems = _iter_words_and_stems(pc.utf8_rtrim(terms, "*"))
    first_stem_indices = pc.min_element_wise(
        *(pc.index_in(stem, value_set=terms) for stem in stems)
    )
    return terms.filter(
        first_stem_indices.fill_null(len(terms)).to_numpy() >= np.arange(len(terms))
    )


def _document_frequencies_by_label(examples: DataFrame) -> DataFrame:
    """Count the positive (`marked`) and negative (`others`) examples that contain each word or stem (`term`)."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = DictionaryEncodedWords.of(batch["text"]).normalized()
            labels = batch["label"].to_numpy(zero_copy_only=False)
            words = DictionaryEncodedWords(
                words.spellings, *count_pairs(words.owners, words.codes, len(batch))[:2]
            )
            for form in _iter_words_and_stems(words.spellings):
                terms = form.dictionary_encode(null_encoding="encode")
                offsets, codes, _ = count_pairs(
                    words.owners, terms.indices.to_numpy()[words.codes], len(batch)
                )
                by_label = np.bincount(
                    2 * codes + labels.repeat(np.diff(offsets)),
                    minlength=2 * len(terms.dictionary),
                )
                yield pa.record_batch(
                    {
                        "term": terms.dictionary,
                        "marked": by_label[1::2],
                        "others": by_label[::2],
                    }
                )

    texts = examples.select("label", sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(
        count_doc_freqs, "term STRING, marked LONG, others LONG"
    ).filter(F.col("term").isNotNull())
    return partial_counts.groupBy("term").agg(
        F.sum("marked").alias("marked"), F.sum("others").alias("others")
    )


def _sum_n_log_n(*counts: Column) -> Column:
    return sum(count * F.log(F.greatest(count, F.lit(1))) for count in counts)

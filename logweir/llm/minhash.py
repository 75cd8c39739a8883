"""NumPy kernels for the n-gram Jaccard join: MinHash LSH band hashes and exact similarities within a tile of texts."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from logweir.llm.batches import count_pairs, slice_by_size, concat_ranges
from logweir.llm.words import window_hashes

_HASHES_PER_STEP = 1 << 16
# N-grams above this document frequency are counted with a matrix product instead of pair by pair.
_RARE_NGRAM_DOC_FREQ = 8
_CELLS_PER_PRODUCT = 1 << 22
# Guards bounds on n-gram counts against floating-point rounding errors.
ROUNDING_MARGIN = 1e-6


class Banding(NamedTuple):
    """LSH parameters. Two texts are a candidate pair if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that achieves `recall` for pairs with a similarity of `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "threshold must be above 0 and at most 1, and recall between 0 and 1"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def hashes(self, offsets: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Compute one row of band hashes per text. Each text must be a non-empty slice of n-gram hashes."""
        multipliers = (
            window_hashes(
                np.arange(self.bands * self.rows + 1, dtype=np.uint64), 2
            ).astype(np.uint32)
            | 1
        )
        signatures = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
        for chunk in slice_by_size(np.diff(offsets), _HASHES_PER_STEP):
            values = (
                ngrams[offsets[chunk.start] : offsets[chunk.stop]] >> np.uint64(32)
            ).astype(np.uint32)
            starts = offsets[chunk] - offsets[chunk.start]
            permuted = np.empty_like(values)
            for multiplier, row in zip(multipliers, signatures, strict=True):
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted),
                    starts,
                    out=row[chunk],
                )
        band_hashes = window_hashes(signatures.T.ravel(), self.rows)[
            :: self.rows
        ].reshape(-1, self.bands)
        return band_hashes.view(np.int64)


def jaccard_matrix(offsets: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity of the texts' n-gram sets. The diagonal is not meaningful."""
    n_texts = len(offsets) - 1
    _, posting_offsets, postings = _build_inverted_index(offsets, ngrams)
    starts = posting_offsets[:-1]
    doc_freqs = np.diff(posting_offsets)
    cutoff = _RARE_NGRAM_DOC_FREQ if n_texts > 8 * _RARE_NGRAM_DOC_FREQ else 1

    intersections = np.zeros((n_texts, n_texts))
    for doc_freq in range(2, cutoff + 1):
        groups = postings[starts[doc_freqs == doc_freq, None] + np.arange(doc_freq)]
        for i in range(1, doc_freq):
            np.add.at(
                intersections.ravel(),
                (groups[:, :i] * n_texts + groups[:, i, None]).ravel(),
                1.0,
            )
    intersections = intersections + intersections.T
    starts = starts[doc_freqs > cutoff]
    doc_freqs = doc_freqs[doc_freqs > cutoff]
    step = _CELLS_PER_PRODUCT // n_texts
    for i in range(0, len(starts), step):
        freqs = doc_freqs[i : i + step]
        incidence = np.zeros((len(freqs), n_texts), np.float32)
        incidence[
            np.repeat(np.arange(len(freqs)), freqs),
            postings[concat_ranges(starts[i : i + step], freqs)],
        ] = 1
        intersections += incidence.T @ incidence
    sizes = np.bincount(postings, minlength=n_texts)
    return np.divide(
        intersections, np.add.outer(sizes, sizes) - intersections, out=intersections
    )


def majority_ngrams(offsets: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    """Return the n-grams that occur in more than half of the texts."""
    distinct, posting_offsets, _ = _build_inverted_index(offsets, ngrams)
    return distinct[2 * np.diff(posting_offsets) > len(offsets) - 1]


def guaranteed_similar_mask(
    offsets: np.ndarray, ngrams: np.ndarray, centroid: np.ndarray, threshold: float
) -> np.ndarray:
    """Flag texts close enough to the n-gram set `centroid` that their pairwise similarity must exceed `threshold`.

    If two texts are missing m and m' of its c n-grams and have e and e' extra ones, their intersection is at least
    c - m - m' and their union at most c + e + e'. It suffices that each has m + threshold * e < (1 - threshold) * c / 2.
    """
    distinct, posting_offsets, postings = _build_inverted_index(offsets, ngrams)
    overlaps = np.bincount(
        postings, np.repeat(np.isin(distinct, centroid), np.diff(posting_offsets))
    )
    missing = len(centroid) - overlaps
    extra = np.bincount(postings) - overlaps
    return (
        missing + threshold * extra + ROUNDING_MARGIN
        < (1 - threshold) * len(centroid) / 2
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = np.flatnonzero(unvisited)[:1]
        root = frontier[0]
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(unvisited & adjacency[frontier].any(axis=0))
    return labels


def _build_inverted_index(
    offsets: np.ndarray, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, their posting list offsets and the concatenated postings (text indices)."""
    distinct, codes = np.unique(ngrams, return_inverse=True)
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return distinct, *count_pairs(codes, text_indices, len(distinct))[:2]

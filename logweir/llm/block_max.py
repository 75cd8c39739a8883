"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from logweir.llm.batches import reduce_segments, concat_ranges

# Round scores to this many decimals so that ties do not depend on floating-point summation order.
_DECIMALS = 12


class BlockMaxIndex:
    """Inverted index for top-k inner product search. All weights must be non-negative.

    Vectors get sequential ids and are split into blocks. Each term's postings are grouped by block, and each group
    stores its maximum weight. This gives an upper bound on the scores in a block, so blocks are scored in descending
    bound order until none can reach the top k. Giving similar vectors consecutive ids tightens the bounds.
    """

    def __init__(
        self,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 32,
    ) -> None:
        """Build the index from CSR arrays: vector `i` has the `terms` and `weights` in `offsets[i]:offsets[i + 1]`."""
        term_order = np.argsort(terms, kind="stable")
        self._vectors = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
        )[term_order]
        self._weights = weights[term_order]
        keys, starts = np.unique(
            terms[term_order].astype(np.int64) << 32 | self._vectors // block_size,
            return_index=True,
        )
        self._group_offsets = np.append(starts, len(terms))
        self._group_blocks = keys & 0xFFFFFFFF
        self._group_maxima = reduce_segments(
            np.maximum, self._weights, self._group_offsets
        )
        self._term_offsets = np.searchsorted(keys, np.arange(n_terms + 1) << 32)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` vectors that share a term with the query. Ties go to lower ids."""
        starts = self._term_offsets[terms]
        sizes = self._term_offsets[terms + 1] - starts
        groups = concat_ranges(starts, sizes)
        query_weights = np.repeat(weights, sizes)
        blocks = self._group_blocks[groups]
        bounds = np.bincount(blocks, query_weights * self._group_maxima[groups]).round(
            _DECIMALS
        )
        pending = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]

        ids = np.zeros(0, np.int32)
        scores = np.zeros(0)
        batch_size = 4
        while len(pending):
            in_batch = np.zeros(len(bounds), bool)
            in_batch[pending[:batch_size]] = True
            batch_ids, batch_scores = self._score(
                groups[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            ids = np.concatenate([ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(ids) == k:
                pending = pending[bounds[pending] >= scores[-1]]
        return ids, scores

    def _score(
        self, groups: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self._group_offsets[groups]
        sizes = self._group_offsets[groups + 1] - starts
        postings = concat_ranges(starts, sizes)
        ids, inverse = np.unique(self._vectors[postings], return_inverse=True)
        return ids, np.bincount(
            inverse, self._weights[postings] * np.repeat(query_weights, sizes)
        ).round(_DECIMALS)

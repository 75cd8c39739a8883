"""Candidate verification for the Jaccard join, with bounded task size regardless of anchor skew.

Each anchor's texts are hash-partitioned into blocks, and a pair of blocks forms a *tile*. A pair of texts is assigned
to the anchor of the first band in which it collides, so it is counted exactly once and never materialized as a row.

An anchor with more than two blocks is *skewed*: its tile count would grow quadratically with its size. To avoid this,
the largest group of texts that need no pairwise comparison is found first, and only the *outliers* outside that group
are compared against all blocks. When computing components, the group comes from comparing adjacent blocks. When
counting links, it is the *clique* of texts so similar to the anchor's consensus that any two must be linked.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.minhash import (
    majority_ngrams,
    jaccard_matrix,
    label_components,
    guaranteed_similar_mask,
)
from logweir.llm.words import DictionaryEncodedWords
from logweir.operators.graphs import connected_components
from logweir.scratch import materialize, materialize_counting

# Broadcast threshold, in 64-bit values, for tables of ids and hashes of known size. Larger tables are shuffled.
BROADCAST_VALUES = 2 << 20
_BYTES_PER_BLOCK = 2 << 20


def digest(text: Column) -> Column:
    """Return the SHA-256 hash of `text`, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("digest")


def broadcast_if_small(df: DataFrame, n_values: int) -> DataFrame:
    """Add a broadcast hint to `df` if `n_values`, an upper bound on its size, is within `BROADCAST_VALUES`."""
    return F.broadcast(df) if n_values <= BROADCAST_VALUES else df


def join_texts(df: DataFrame, n_values: int, texts: DataFrame) -> DataFrame:
    """Join `df` to the `text` matching its `doc_id` and `digest`, and deduplicate by `doc_id`.

    `n_values` is an upper bound on the number of values in `df`, used to decide whether to broadcast it.
    """
    joined = texts.join(broadcast_if_small(df, n_values), "doc_id")
    return joined.filter(digest(F.col("text")) == F.col("digest")).dropDuplicates(
        ["doc_id"]
    )


def blocks_needed(block_texts: int) -> Column:
    """Return an aggregate for the number of blocks a group needs, based on its row count and total `size` in bytes."""
    fractional_blocks = F.greatest(
        F.count("*") / block_texts, F.sum("size") / _BYTES_PER_BLOCK
    )
    return F.least(F.ceil(fractional_blocks), F.count("*"))


class Tiling:
    """Compares the `texts` (`doc_id, text`) of `candidates` (`doc_id, digest, size, copies, anchors`).

    Links are represented as `doc_id, n_links, leader`: a text's partial link count and a text in the same component.
    """

    def __init__(
        self,
        texts: DataFrame,
        candidates: DataFrame,
        n_bands: int,
        n: int,
        threshold: float,
        block_texts: int,
    ) -> None:
        self._texts = texts
        self._n = n
        self._threshold = threshold
        self._candidates, n_candidates = materialize_counting(
            candidates.withColumn("clique", F.col("doc_id"))
        )
        self._candidate_values = (n_bands + 6) * n_candidates
        self._blocks_needed = blocks_needed(block_texts)

        memberships = self._candidates.select("doc_id", "size", _explode_anchors())
        sizes = memberships.groupBy("anchor").agg(
            self._blocks_needed.alias("blocks"), F.count("*").alias("population")
        )
        split_anchors, self._n_split = materialize_counting(sizes.filter("blocks > 1"))
        self._split = broadcast_if_small(split_anchors, 3 * self._n_split)
        self._has_crowds = (
            self._n_split > 0 and not split_anchors.filter("blocks > 2").isEmpty()
        )
        self._crowd_seats = memberships.join(self._split.filter("blocks > 2"), "anchor")

    def classes(self) -> DataFrame:
        """Return the connected component of every linked text as `node, component`."""
        links = self._links(_adjacent_tiles(self._members(self._candidates)))
        components = _components(links)
        if (
            self._has_crowds
            and (
                tiles := self._stray_tiles(self._members(self._candidates), components)
            )
            is not None
        ):
            components = _components(links.union(self._links(tiles)))
        return components

    def classes_with_counts(self) -> DataFrame:
        """Return `node, component, n_near` for every linked text, weighting each link by the other text's `copies`."""
        if self._has_crowds:
            links = self._links_around_cliques()
        else:
            links = self._links(_adjacent_tiles(self._members(self._candidates)))
        counts = links.groupBy(F.col("doc_id").alias("node")).agg(
            F.sum("n_links").alias("n_near")
        )
        return _components(links).join(counts, "node")

    def _links_around_cliques(self) -> DataFrame:
        """Derive links within cliques from the clique sizes, and compute all other links by pairwise comparison."""
        cliques = self._cliques()
        totals = cliques.groupBy("anchor").agg(
            F.sum("copies").alias("total"), F.min("doc_id").alias("leader")
        )
        with_totals = cliques.join(
            broadcast_if_small(totals, 3 * self._n_split), "anchor"
        )
        clique_links = materialize(
            with_totals.selectExpr("doc_id", "total - copies AS n_links", "leader")
        )

        with_leaders = self._candidates.join(
            clique_links.drop("n_links"), "doc_id", "left"
        )
        members = self._members(
            with_leaders.withColumn("clique", F.coalesce("leader", "doc_id")).drop(
                "leader"
            )
        )
        tiles = _adjacent_tiles(members.filter("blocks <= 2"))
        outlier_tiles = self._stray_tiles(
            members, clique_links.selectExpr("doc_id AS node", "leader AS component")
        )
        return clique_links.union(
            self._links(tiles if outlier_tiles is None else tiles.union(outlier_tiles))
        )

    def _cliques(self) -> DataFrame:
        """Return `anchor, doc_id, copies` for texts similar to the consensus of their largest skewed anchor.

        The consensus is the set of majority n-grams in the anchor's first block.
        """
        n, threshold = self._n, self._threshold

        def compute_consensus(block: pa.Table) -> pa.Table:
            ngrams = pa.array(
                [majority_ngrams(*_hash_ngrams(block, n)).view(np.int64)],
                pa.list_(pa.int64()),
            )
            return block.select(["anchor", "blocks"])[:1].append_column(
                "ngrams", ngrams
            )

        def filter_clique_members(block: pa.Table, consensus: pa.Table) -> pa.Table:
            is_similar = np.zeros(len(block), bool)
            if len(block) and len(consensus):
                ngrams = pc.list_flatten(consensus["ngrams"]).to_numpy().view(np.uint64)
                is_similar = guaranteed_similar_mask(
                    *_hash_ngrams(block, n), ngrams, threshold
                )
            return block.select(["anchor", "doc_id", "copies"]).filter(is_similar)

        largest_anchor = F.array(
            F.max(F.struct("population", "anchor"))["anchor"]
        ).alias("anchors")
        primary_anchors = self._crowd_seats.groupBy("doc_id").agg(largest_anchor)
        members = materialize(
            self._members(
                self._candidates.drop("anchors").join(primary_anchors, "doc_id")
            )
        )
        first_blocks = members.filter("block = 0").groupBy("anchor")
        consensus_df = materialize(
            first_blocks.applyInArrow(
                compute_consensus, "anchor LONG, blocks LONG, ngrams ARRAY<LONG>"
            )
        )
        consensus_per_block = consensus_df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        cogrouped = members.groupBy("anchor", "block").cogroup(
            consensus_per_block.groupBy("anchor", "block")
        )
        return materialize(
            cogrouped.applyInArrow(
                filter_clique_members, "anchor LONG, doc_id LONG, copies LONG"
            )
        )

    def _members(self, candidates: DataFrame) -> DataFrame:
        """Return one row per candidate and `anchor`, with its text, assigned `block` and the anchor's block count."""
        with_texts = join_texts(candidates, self._candidate_values, self._texts)
        members = with_texts.select(
            "doc_id", "copies", "clique", "anchors", "text", _explode_anchors()
        )
        return (
            members.join(self._split, "anchor", "left")
            .fillna({"blocks": 1})
            .withColumn("block", _hash_to_block("blocks"))
        )

    def _stray_tiles(self, members: DataFrame, groups: DataFrame) -> DataFrame | None:
        """Build tiles pairing each skewed anchor's texts with its outliers, or return None if there are no outliers.

        Outliers are the texts outside the anchor's largest group in `groups`.
        """
        memberships = self._crowd_seats.join(
            groups.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        memberships = materialize(
            memberships.select(
                "anchor",
                "doc_id",
                "size",
                F.coalesce("component", "doc_id").alias("group"),
            )
        )
        group_sizes = memberships.groupBy("anchor", "group").count()
        largest_groups = group_sizes.groupBy("anchor").agg(
            F.max(F.struct("count", "group"))["group"].alias("group")
        )
        unmatched_df = memberships.join(
            broadcast_if_small(largest_groups, 2 * self._n_split),
            ["anchor", "group"],
            "anti",
        )
        outliers, n_outliers = materialize_counting(unmatched_df.drop("group"))
        if not n_outliers:
            return None

        # Assign outliers to separate blocks, numbered before the regular blocks.
        block_counts = outliers.groupBy("anchor").agg(
            self._blocks_needed.alias("stray_blocks")
        )
        outlier_flags = outliers.select(
            "anchor", "doc_id", F.lit(True).alias("is_stray")
        )
        members = members.join(
            broadcast_if_small(block_counts, 2 * self._n_split), "anchor"
        )
        members = members.join(
            broadcast_if_small(outlier_flags, 3 * n_outliers),
            ["anchor", "doc_id"],
            "left",
        )
        block = F.when(F.col("is_stray"), _hash_to_block("stray_blocks")).otherwise(
            F.col("stray_blocks") + F.col("block")
        )
        n_paired_blocks = F.col("stray_blocks") + F.when(
            F.col("is_stray"), F.col("blocks")
        ).otherwise(0)
        return _paired(
            members.withColumn("block", block), F.lit(0), n_paired_blocks - 1
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        verify = partial(_verify_candidate_pairs, n=self._n, threshold=self._threshold)
        grouped = tiles.groupBy("anchor", "low", "high")
        return materialize(
            grouped.applyInArrow(
                lambda tile: verify(tile), "doc_id LONG, n_links LONG, leader LONG"
            )
        )


def _explode_anchors() -> Column:
    return F.explode(F.array_distinct(F.array_compact("anchors"))).alias("anchor")


def _hash_to_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), blocks)


def _adjacent_tiles(members: DataFrame) -> DataFrame:
    """Pair each block with itself and the next block. This covers all tiles for anchors with at most two blocks."""
    block = F.col("block")
    return _paired(
        members,
        F.greatest(block - 1, F.lit(0)),
        F.least(block + 1, F.col("blocks") - 1),
    )


def _paired(members: DataFrame, first: Column, last: Column) -> DataFrame:
    """Replicate each member to the tiles (`anchor, low, high`) pairing its block with blocks `first` through `last`."""
    paired = members.withColumn("other", F.explode(F.sequence(first, last)))
    tile_keys = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    return paired.select(
        "anchor", *tile_keys, "block", "doc_id", "copies", "clique", "anchors", "text"
    )


def _components(links: DataFrame) -> DataFrame:
    edges = links.selectExpr("doc_id AS src", "leader AS dst").filter("src != dst")
    return connected_components(edges).select("node", "component")


def _hash_ngrams(table: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    return DictionaryEncodedWords.of(table["text"].combine_chunks()).ngram_hashes(n)


def _verify_candidate_pairs(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    """Link the pairs assigned to this tile whose Jaccard similarity is at least `threshold`.

    Return `doc_id, n_links, leader` for each linked text, weighting each link by the other text's `copies`.
    """
    tile = tile.sort_by("doc_id")
    is_owned = _owned_pair_mask(tile)
    paired_indices = np.flatnonzero(is_owned.any(axis=1))
    tile = tile.take(paired_indices)
    is_linked = is_owned[np.ix_(paired_indices, paired_indices)]
    if len(tile):
        is_linked &= jaccard_matrix(*_hash_ngrams(tile, n)) >= threshold
    doc_ids = tile["doc_id"].to_numpy()
    n_links = is_linked @ tile["copies"].to_numpy()
    columns = {
        "doc_id": doc_ids,
        "n_links": n_links,
        "leader": doc_ids[label_components(is_linked)],
    }
    return pa.table({name: values[n_links > 0] for name, values in columns.items()})


def _owned_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of cross-clique pairs that span the tile's blocks and first collide in a bucket of its anchor."""
    anchor, low, high = (tile[name][0].as_py() for name in ("anchor", "low", "high"))
    anchors = pc.list_flatten(tile["anchors"])
    # A text in a singleton bucket uses its own id as the anchor, so it cannot collide with another text.
    singleton_anchors = np.repeat(tile["doc_id"].to_numpy(), len(anchors) // len(tile))
    by_band = (
        pc.coalesce(anchors, singleton_anchors).to_numpy().reshape(len(tile), -1).T
    )
    blocks = tile["block"].to_numpy()
    cliques = tile["clique"].to_numpy()
    is_unassigned = (cliques[:, None] != cliques) & (
        (blocks[:, None] != blocks) | (low == high)
    )
    is_owned = np.zeros_like(is_unassigned)
    for band in by_band:
        collides = band[:, None] == band
        is_owned |= is_unassigned & collides & (band == anchor)
        is_unassigned &= ~collides
        if not is_unassigned.any():
            break
    return is_owned

"""Approximate nearest neighbour search by query-aware LSH with collision counting (Huang et al., 2015).

Each hash function is a single random projection, stored as a sorted array. A vector collides with a query if it falls
in a window centred on the query's projection, and is scored exactly once it reaches a collision threshold. Widening the
windows replaces rehashing at a larger radius (virtual rehashing), so one index supports every search radius.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.scratch import materialize_counting

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Window half-width as a multiple of the radius. Collision counts separate similar distances best near this value.
_HALF_WIDTH = 1.15
_RADIUS_GROWTH = 1.5
_RADIUS_PROBES, _THRESHOLD_PROBES = 32, 2048
_PROJECTIONS_PER_STEP = 16
_MAX_TASKS = 100_000
# Smaller query blocks do not justify the cost of indexing a shard again.
_MIN_BLOCK_ROWS = 256


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    n_projections: int = 128,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top `k` `vectors` by inner product as `query_id, rank, vec_id, score`, ranked nearest first.

    Both inputs need `vec_id` and `embedding`. `recall` is an approximate lower bound on the probability of finding a
    true neighbour, for any data distribution. Scores are exact, in double precision, and ties go to the smaller id.
    Self-matches are excluded, and a query returns all other vectors if there are fewer than `k`.

    All vectors are indexed in shards of about `shard_rows`, and every block of up to about `block_rows` queries is
    run against every shard. Both are hash-partitioned by id, so duplicate vectors do not cause skew. Query blocking
    does not affect the result.

    Rows are dropped if their id is null, or their vector is null, zero or has a null or non-finite component.
    Rows are deduplicated by id, keeping the greatest vector. Vectors of different dimensions never match,
    other columns are ignored, and an empty input produces no rows.
    """
    if k < 1 or not 0 < recall < 1 or not 0 < n_projections < 256:
        raise ValueError(
            "k must be positive, recall between 0 and 1, and n_projections from 1 to 255"
        )
    (vectors, n_vectors), (queries, n_queries) = (
        materialize_counting(_clean_embeddings(df)) for df in (vectors, queries)
    )
    n_shards = -(-n_vectors // shard_rows) or 1
    n_blocks = choose_block_count(
        n_queries,
        block_rows,
        n_shards,
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    n_cells = n_shards * n_blocks
    shard_id, block_id = (
        F.pmod(F.xxhash64("vec_id"), F.lit(count)) for count in (n_shards, n_blocks)
    )
    shard_cells = F.sequence(shard_id * n_blocks, shard_id * n_blocks + n_blocks - 1)
    block_cells = F.sequence(
        block_id, F.lit(n_cells - 1).cast("long"), F.lit(n_blocks).cast("long")
    )
    cells = vectors.withColumn("cell", F.explode(shard_cells)).withColumn(
        "is_query", F.lit(False)
    )
    cells = cells.union(
        queries.withColumn("cell", F.explode(block_cells)).withColumn(
            "is_query", F.lit(True)
        )
    )

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, k, recall, n_projections)

    partitioned = cells.repartition(min(4 * n_cells, _MAX_TASKS), "cell")
    candidates = partitioned.groupBy("cell").applyInArrow(
        search, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def choose_block_count(
    n_queries: int, block_rows: int, n_shards: int, n_cores: int
) -> int:
    """Choose the fewest query blocks that keep the cores busy, since each one reshuffles and reindexes all vectors."""
    return max(
        -(-n_queries // block_rows),
        min(-(-2 * n_cores // n_shards), n_queries // _MIN_BLOCK_ROWS),
        1,
    )


class CollisionIndex:
    """Maximum inner product search index over non-zero `vectors`, one per row.

    An extra coordinate maps the vectors onto the unit sphere, where maximizing the inner product with a query is
    equivalent to minimizing the distance to the normalized query (Neyshabur and Srebro, 2015).
    """

    def __init__(
        self, vectors: np.ndarray, k: int, recall: float, n_projections: int
    ) -> None:
        self._vectors, self._k = vectors, k
        self._scale = np.abs(vectors).max()
        scaled = vectors / self._scale
        squared_norms = np.einsum("ij,ij->i", scaled, scaled)
        self._longest = np.sqrt(squared_norms.max())
        points = (
            np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
            / self._longest
        )

        rng = np.random.default_rng(0)
        self._directions = _random_directions(rng, n_projections, points.shape[1])
        self._threshold = self._collision_threshold(rng, recall)
        projected = self._directions @ points.T
        order = np.argsort(projected, axis=1)
        # Shift the sorted arrays into disjoint ranges and concatenate them, so one binary search covers all windows.
        self._reach = 2 * np.sqrt(points.shape[1])
        self._shifts = 4 * self._reach * np.arange(n_projections)
        self._sorted = (
            np.take_along_axis(projected, order, axis=1) + self._shifts[:, None]
        ).ravel()
        self._ranks = np.empty(order.shape, np.min_scalar_type(len(points)))
        np.put_along_axis(self._ranks, order, np.arange(len(points)), axis=1)
        self._first_radius = self._typical_radius(scaled)

    def search(
        self, query: np.ndarray, skip: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` row indices and inner products, excluding the mask `skip`; ties go to the lower row."""
        unit_query = _l2_normalize(query)
        centres = self._directions[:, :-1] @ unit_query
        radius = self._first_radius
        unverified = ~skip
        rows = np.zeros(0, np.intp)
        scores = np.zeros(0)
        while unverified.any():
            candidates = np.flatnonzero(
                unverified & (self.collisions(centres, radius) >= self._threshold)
            )
            unverified[candidates] = False
            rows = np.concatenate([rows, candidates])
            scores = np.concatenate(
                [scores, (self._vectors[candidates] * query).sum(axis=1)]
            )
            top_k = np.lexsort((rows, -scores))[: self._k]
            rows, scores = rows[top_k], scores[top_k]
            kth_distance = np.inf
            if len(rows) == self._k:
                kth_distance = self._distance(
                    self._vectors[rows[-1]] / self._scale @ unit_query
                )
            if kth_distance <= radius:
                break
            radius = min(_RADIUS_GROWTH * radius, kth_distance)
        return rows, scores

    def collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Count, for each vector, the projections in which it falls within the window around the query's centre."""
        half_width = min(_HALF_WIDTH * radius, self._reach)
        n_vectors = len(self._vectors)
        starts = np.searchsorted(self._sorted, self._shifts + centres - half_width)
        widths = (
            np.searchsorted(
                self._sorted, self._shifts + centres + half_width, side="right"
            )
            - starts
        )
        starts -= n_vectors * np.arange(len(starts))
        starts, widths = (
            column.astype(self._ranks.dtype)[:, None] for column in (starts, widths)
        )
        counts = np.zeros(n_vectors, np.uint8)
        for chunk_start in range(0, len(starts), _PROJECTIONS_PER_STEP):
            chunk = slice(chunk_start, chunk_start + _PROJECTIONS_PER_STEP)
            # Ranks before a window wrap around to large unsigned values, so one comparison checks both bounds.
            counts += (
                (self._ranks[chunk] - starts[chunk] < widths[chunk])
                .view(np.uint8)
                .sum(axis=0, dtype=np.uint8)
            )
        return counts

    def _collision_threshold(self, rng: np.random.Generator, recall: float) -> int:
        """Estimate the collision count reached by a fraction `recall` of the points exactly one radius away."""
        offsets = _l2_normalize(
            rng.standard_normal((_THRESHOLD_PROBES, self._directions.shape[1]))
        )
        counts = (np.abs(offsets @ self._directions.T) <= _HALF_WIDTH).sum(axis=1)
        return int(np.quantile(counts, 1 - recall, method="lower"))

    def _typical_radius(self, scaled: np.ndarray) -> float:
        """Estimate the initial search radius as the median k-th neighbour distance over a sample of vectors."""
        probes = _l2_normalize(scaled[:: -(-len(scaled) // _RADIUS_PROBES)])
        products = np.sort(probes @ scaled.T, axis=1)[:, -min(self._k + 1, len(scaled))]
        return max(float(np.median(self._distance(products))), 0.01)

    def _distance(self, scaled_products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * scaled_products / self._longest, 0))


def _random_directions(rng: np.random.Generator, count: int, dim: int) -> np.ndarray:
    """Sample rows of random rotations, scaled to Gaussian norm. Orthogonality reduces collision count variance."""
    bases = [
        np.linalg.qr(rng.standard_normal((dim, min(dim, count))))[0].T
        for _ in range(0, count, dim)
    ]
    return np.concatenate(bases)[:count] * np.sqrt(dim)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _clean_embeddings(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    valid_df = df.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _search_cell(cell: pa.Table, k: int, recall: float, n_projections: int) -> pa.Table:
    cell = cell.sort_by("vec_id")
    dims = pc.list_value_length(cell["embedding"])
    results = []
    for dim in dims.unique():
        rows = cell.filter(pc.equal(dims, dim))
        matrix = (
            pc.list_flatten(rows["embedding"])
            .to_numpy()
            .astype(np.float64)
            .reshape(len(rows), -1)
        )
        ids = rows["vec_id"].to_numpy()
        is_query = rows["is_query"].to_numpy()
        if is_query.all() or not is_query.any():
            continue
        vec_ids = ids[~is_query]
        index = CollisionIndex(matrix[~is_query], k, recall, n_projections)
        for query_id, query in zip(ids[is_query], matrix[is_query], strict=True):
            top_k, scores = index.search(query, skip=vec_ids == query_id)
            results.append((np.full(len(top_k), query_id), vec_ids[top_k], scores))
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return (
        pa.table(columns, schema=_RESULT_SCHEMA)
        if results
        else _RESULT_SCHEMA.empty_table()
    )

"""Tests that collision-counting nearest neighbour search has high recall relative to brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from logweir.llm import neighbours, plans
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import add_conflicting_columns

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def find_exact_neighbours(matrix, query_idx, k):
    scores = (matrix * matrix[query_idx]).sum(axis=1)
    scores[query_idx] = -np.inf
    return np.argsort(-scores, kind="stable")[:k]


def generate_vectors(kind, rng, count):
    noise = rng.standard_normal((count, 32))
    return {
        "on a sphere": noise / np.linalg.norm(noise, axis=1, keepdims=True),
        "of any length": noise * rng.lognormal(size=(count, 1)),
        "in tight clusters": rng.standard_normal((9, 32))[rng.integers(9, size=count)]
        + noise / 100,
        "far from the origin": 1e30 * (5 + noise),
    }[kind]


@pytest.mark.parametrize(
    "kind", ["on a sphere", "of any length", "in tight clusters", "far from the origin"]
)
def test_recall_holds_across_vector_distributions(kind):
    matrix = generate_vectors(kind, np.random.default_rng(1), 4000)
    index = neighbours.CollisionIndex(matrix, 20, 0.95, 128)
    hits = 0
    for query_idx in range(60):
        neighbour_indices, _ = index.search(
            matrix[query_idx], skip=np.arange(4000) == query_idx
        )
        hits += len(
            set(neighbour_indices) & set(find_exact_neighbours(matrix, query_idx, 20))
        )
    assert hits >= 0.93 * 60 * 20


def test_few_vectors_reach_collision_threshold():
    matrix = generate_vectors("on a sphere", np.random.default_rng(2), 8000)
    index = neighbours.CollisionIndex(matrix, 20, 0.95, 128)
    directions = index._directions[:, :-1]
    radius = math.dist(matrix[0], matrix[find_exact_neighbours(matrix, 0, 20)[-1]])
    counts = index.collisions(directions @ matrix[0], radius)
    assert (
        np.mean(
            counts
            == (np.abs((matrix - matrix[0]) @ directions.T) <= 1.15 * radius).sum(
                axis=1
            )
        )
        > 0.999
    )
    assert np.mean(counts >= index._threshold) < 0.03


def test_merges_shards_and_blocks_and_breaks_ties_by_lowest_id(spark):
    matrix = generate_vectors("on a sphere", np.random.default_rng(3), 900)
    matrix[::3] = matrix[0]
    vectors_df = spark.createDataFrame(enumerate(matrix.tolist()), VECTORS_SCHEMA)
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.where("vec_id < 60"), 5, shard_rows=200, block_rows=25
    )
    ids_by_query = (
        result_df.toPandas().sort_values("rank").groupby("query_id").vec_id.agg(list)
    )
    is_exact = np.array(
        [
            ids_by_query[query_idx]
            == find_exact_neighbours(matrix, query_idx, 5).tolist()
            for query_idx in range(60)
        ]
    )
    assert is_exact[::3].all() and is_exact.mean() >= 0.9
    assert_rows_equal(
        neighbours.nearest_neighbours(
            vectors_df, vectors_df.where("vec_id < 60"), 5, shard_rows=200
        ),
        collect_rows(result_df),
    )


@pytest.mark.parametrize(
    "n_queries, n_shards, n_blocks",
    [(0, 1, 1), (100, 1, 1), (2_500, 4, 4), (150_000, 184, 10)],
)
def test_block_count_is_minimal_unless_cores_would_be_idle(
    n_queries, n_shards, n_blocks
):
    assert (
        neighbours.choose_block_count(n_queries, 16_384, n_shards, n_cores=8)
        == n_blocks
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-3.0, 0.0]),
        (2, [-3.0, 0.0]),
        (3, [0.0, 1e-200]),
        (4, [1.0, 1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "cell", "score", "rank", "is_query"
    )
    expected = [
        (1, 1, 3, 0.0),
        (1, 2, 2, -3.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -3.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert_rows_equal(neighbours.nearest_neighbours(vectors_df, vectors_df), expected)
    assert (
        neighbours.nearest_neighbours(vectors_df.limit(0), vectors_df).collect() == []
    )


def test_sample_embedding_neighbours_have_exact_scores_and_high_recall(
    spark, large_dir
):
    embedding_rows = sorted(
        collect_rows(
            plans.read_corpus_table(spark, large_dir, "embeddings").select(
                "vec_id", "embedding"
            )
        )
    )
    ids, matrix = (np.array(column) for column in zip(*embedding_rows, strict=True))
    result_pdf = (
        plans.nearest_embeddings(spark, large_dir)
        .toPandas()
        .sort_values(["query_id", "rank"])
    )
    assert result_pdf.query_id.tolist() == np.repeat(ids[ids % 20 == 0], 20).tolist()
    query_indices, neighbour_indices = (
        np.searchsorted(ids, column)
        for column in (result_pdf.query_id, result_pdf.vec_id)
    )
    np.testing.assert_allclose(
        result_pdf.score,
        (matrix[query_indices] * matrix[neighbour_indices]).sum(axis=1),
        rtol=1e-12,
    )
    ground_truth = {
        query_idx: find_exact_neighbours(matrix, query_idx, 20)
        for query_idx in set(query_indices)
    }
    assert (
        np.mean(
            [
                neighbour_idx in ground_truth[query_idx]
                for query_idx, neighbour_idx in zip(
                    query_indices, neighbour_indices, strict=True
                )
            ]
        )
        >= 0.95
    )

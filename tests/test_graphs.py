"""Tests for graph algorithms on pathological topologies."""

from __future__ import annotations

import math
import random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.operators import graphs
from tests.compare import assert_rows_equal

EDGES_SCHEMA = "src BIGINT, dst BIGINT"


def compute_arrival_seconds(spark, entries, edges):
    """Run `earliest_arrivals` with input and output times in epoch seconds."""
    dfs = spark.createDataFrame(entries, "node BIGINT, at INT"), spark.createDataFrame(
        edges, f"{EDGES_SCHEMA}, at INT"
    )
    arrivals_df = graphs.earliest_arrivals(
        *(df.withColumn("at", F.timestamp_seconds("at")) for df in dfs)
    )
    return arrivals_df.select("node", F.unix_seconds("reached_at"))


def test_connected_components_on_long_path_star_and_self_loop(spark):
    path = [(node, node + 1) for node in range(600)]
    star = [(1300, leaf) for leaf in range(1000, 1300)] * 2
    components_df = graphs.connected_components(
        spark.createDataFrame(path + star + [(2000, 2000)], EDGES_SCHEMA)
    )
    expected = [(node, 0, 601) for node in range(601)] + [
        (node, 1000, 301) for node in range(1000, 1301)
    ]
    assert_rows_equal(components_df, expected + [(2000, 2000, 1)])


def test_arrivals_respect_time_order_and_prefer_earlier_paths_over_shorter_ones(spark):
    direct = [(0, 4, 90)]
    indirect = [(0, 1, 10), (1, 2, 10), (2, 3, 20), (3, 4, 30)]
    downstream = [(4, 5, 40)]
    too_early = [(0, 6, 9), (4, 7, 29)]
    cycles = [(5, 0, 50), (2, 1, 10)]
    arrivals_df = compute_arrival_seconds(
        spark,
        [(0, 10), (0, 70), (3, 25)],
        direct + indirect + downstream + too_early + cycles,
    )
    assert_rows_equal(
        arrivals_df, [(0, 10), (1, 10), (2, 10), (3, 20), (4, 30), (5, 40)]
    )


def test_long_chain_with_branches_converges_in_few_iterations(spark):
    chain = [(node, node + 1, 100 * (node // 3)) for node in range(1000)]
    leaves = [(node, -node - 1, ts) for node, _, ts in chain]
    with patch.object(
        graphs, "materialize_counting", wraps=graphs.materialize_counting
    ) as materialize_spy:
        arrivals_df = compute_arrival_seconds(spark, [(0, 0)], chain + leaves)
    assert_rows_equal(
        arrivals_df, [(0, 0)] + [(node, ts) for _, node, ts in chain + leaves]
    )
    assert materialize_spy.call_count < 40


@pytest.mark.parametrize("seed", range(3))
def test_multi_hop_traversal_matches_single_hop_reference(spark, monkeypatch, seed):
    monkeypatch.setattr(graphs, "SINGLE_STEPS", 0)
    rng = random.Random(seed)
    sources = rng.choices(range(80), k=400)
    edges = [
        (node, node + rng.randint(-3, 4), 200 * (node + rng.randint(0, 12)))
        for node in sources
    ]
    expected = {0: 0, 30: 7000}
    for _ in edges:
        for source, target, ts in edges:
            if expected.get(source, math.inf) <= ts < expected.get(target, math.inf):
                expected[target] = ts
    assert len(expected) > 10
    assert_rows_equal(
        compute_arrival_seconds(spark, [(0, 0), (30, 7000)], edges), expected.items()
    )


def test_page_rank_matches_dense_power_iteration(spark):
    rng = random.Random(6)
    num_nodes = 12
    iterations = 7
    edges = [(0, node) for node in range(num_nodes)] + [
        (rng.randrange(8), rng.randrange(1, num_nodes)) for _ in range(40)
    ]
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for source, target in edges:
        transition_matrix[source, target] += 1
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = 0.15 / num_nodes + 0.85 * scores @ transition_matrix
    assert_rows_equal(
        graphs.page_rank(spark.createDataFrame(edges, EDGES_SCHEMA), iterations),
        enumerate(scores.tolist()),
    )

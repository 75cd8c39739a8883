"""Graph algorithms over an edge table with columns `src, dst`.

Every iteration is a partial aggregate and an equi-join, so a node's neighbours are never collected into one row,
and adaptive execution splits join partitions skewed by high-degree nodes. Intermediate results are materialized
in the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.ordered import add_running_aggregate, time_block
from logweir.scratch import (
    keeps_only_its_result,
    materialize,
    materialize_counting,
    materialize_with_sum,
)

# Most searches converge within this many single-hop iterations, avoiding the cost of path doubling.
SINGLE_STEPS = 10


@keeps_only_its_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component, component_size` for every node in `edges`. A component's id is its smallest node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the lowest
    hash among itself and its neighbours. The graph shrinks by a constant factor per iteration, so even a long path
    takes O(log n) iterations.
    """
    contractions: list[DataFrame] = []
    remaining_edges, edge_count = materialize_counting(_to_undirected_edges(edges))
    while edge_count or not contractions:
        contractions.append(
            materialize(_choose_leaders(remaining_edges, seed=len(contractions)))
        )
        for endpoint in ("src", "dst"):
            remaining_edges = (
                remaining_edges.join(
                    contractions[-1].toDF(endpoint, "leader"), endpoint
                )
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        remaining_edges, edge_count = materialize_counting(
            _to_undirected_edges(remaining_edges.filter(F.col("src") != F.col("dst")))
        )

    # Compose the contractions in reverse, smallest first, so that the full node set is joined only once.
    leaders = contractions.pop()
    for contraction in reversed(contractions):
        composed = contraction.join(leaders.toDF("leader", "final"), "leader", "left")
        leaders = composed.select("node", F.coalesce("final", "leader").alias("leader"))
    leaders = materialize(leaders)
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return leaders.join(materialize(components), "leader").drop("leader")


@keeps_only_its_result
def earliest_arrivals(entries: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `node, reached_at`: the earliest arrival at each node reachable from `entries` (`node, at`).

    An edge can be traversed at its time `at` if its `src` was reached by then. Each iteration relaxes only the
    outgoing edges of nodes whose arrival time just improved, until convergence. After `SINGLE_STEPS` iterations,
    path doubling also follows journeys (time-respecting paths) of 2, 4, 8 and more edges, so a long chain takes
    O(log n) iterations.
    """
    hops = materialize(
        edges.selectExpr("src", "dst", "at AS departs", "at AS arrives").distinct()
    )
    initial_arrivals = entries.groupBy("node").agg(
        F.min("at").alias("reached_at"), F.lit(True).alias("improved")
    )
    reached, improved_count = materialize_counting(initial_arrivals)
    iteration, journeys, journey_count = 0, hops, 0
    while improved_count:
        iteration += 1
        candidates = _find_candidate_arrivals(reached.filter("improved"), hops)
        if iteration > SINGLE_STEPS:
            journeys, journey_count = materialize_counting(
                _double_journeys(journeys if journey_count else hops)
            )
            candidates = candidates.union(_find_candidate_arrivals(reached, journeys))
        current_arrival = F.min("reached_at")
        candidate_arrival = F.min("arrives")
        by_node = reached.unionByName(candidates, allowMissingColumns=True).groupBy(
            "node"
        )
        is_improved = current_arrival.isNull() | (candidate_arrival < current_arrival)
        earliest = by_node.agg(
            F.least(current_arrival, candidate_arrival).alias("reached_at"),
            is_improved.alias("improved"),
        )
        reached, improved_count = materialize_counting(earliest, F.col("improved"))
    return reached.drop("improved")


@keeps_only_its_result
def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return `node, score` after exactly `iterations` PageRank iterations from a uniform distribution.

    Duplicate edges add weight. Dangling nodes distribute their score over all nodes, so scores always sum to 1.
    """
    weights = materialize(edges.groupBy("src", "dst").agg(F.count("*").alias("weight")))
    out_degrees = materialize(
        weights.groupBy("src").agg(F.sum("weight").alias("total"))
    )
    transition_weight = (damping * F.col("weight") / F.col("total")).alias("share")
    transitions = weights.join(out_degrees, "src").select(
        "src", "dst", transition_weight
    )
    nodes = weights.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    incoming_scores, node_count = materialize_counting(
        nodes.withColumn("received", F.lit(0.0))
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = incoming_scores.select(
        F.col("node").alias("src"),
        F.col("node").alias("dst"),
        F.lit(0.0).alias("share"),
    )
    transitions = materialize(transitions.unionByName(self_loops))

    # Score not propagated along edges is distributed uniformly, so one scalar per iteration represents it.
    base_score = 1 / max(node_count, 1)
    for _ in range(iterations if node_count else 0):
        contribution = (F.col("received") + base_score) * F.col("share")
        by_dst = transitions.join(
            incoming_scores.toDF("src", "received"), "src"
        ).groupBy(F.col("dst").alias("node"))
        incoming_scores, propagated_total = materialize_with_sum(
            by_dst.agg(F.sum(contribution).alias("received")), F.col("received")
        )
        base_score = (1 - propagated_total) / node_count
    return incoming_scores.select(
        "node", (F.col("received") + base_score).alias("score")
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return `node, leader`, where the leader has the lowest hash among the node and its neighbours."""
    ranked = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"), F.col(endpoint).alias("id")
        )
        for endpoint in ("src", "dst")
    )
    endpoints = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), F.least(*ranked).alias("lower")
    )
    return endpoints.groupBy("node").agg(F.min("lower")["id"].alias("leader"))


def _find_candidate_arrivals(reached: DataFrame, journeys: DataFrame) -> DataFrame:
    """Return `node, arrives` for journeys that depart at or after the time their `src` was reached."""
    origins = reached.select(F.col("node").alias("src"), "reached_at")
    feasible = journeys.join(origins, "src").filter(
        F.col("reached_at") <= F.col("departs")
    )
    return feasible.select(F.col("dst").alias("node"), "arrives")


def _double_journeys(journeys: DataFrame) -> DataFrame:
    """Prepend to each journey only its latest-departing connecting journey, so the row count never grows."""
    arrivals = journeys.selectExpr(
        "dst AS node", "arrives AS at", "struct(departs, src) AS leg"
    )
    departures = journeys.selectExpr("src AS node", "departs AS at", "dst", "arrives")
    timeline = arrivals.unionByName(departures, allowMissingColumns=True)
    connected = add_running_aggregate(
        timeline, ["node"], F.col("at"), time_block("at"), "leg", F.max, "first_leg"
    )
    extended = connected.filter(
        F.col("dst").isNotNull() & F.col("first_leg").isNotNull()
    )
    return extended.select("first_leg.src", "dst", "first_leg.departs", "arrives")

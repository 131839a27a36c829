"""Graph algorithms on edge lists `(src, dst)` with integer node ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilltrace.operators.joins import attach
from tilltrace.runtime.scratch import materialize

# Number of hops planned as one Spark query before lineage is truncated.
HOPS_PER_STAGE = 4

# Out-degree above which a node has too many edges for one task and needs a skew-tolerant join.
HUB_DEGREE = 1_000_000

# Number of edges a task contracts at a time, using roughly 100 MB of memory.
EDGES_PER_TASK = 1_000_000


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return `n_in`, `n_out` and the PageRank `score` of each `node` after exactly `iterations` iterations.

    Edges are deduplicated first. Dangling nodes redistribute their score to all nodes, which naively needs
    a global sum between iterations. But each iteration only propagates scores one hop and adds a constant,
    so the result is a weighted sum of the masses after 0, 1, 2... hops from a uniform start. Propagation
    needs no global sum, and the weights are derived from one total per hop.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    endpoints = edges.select(
        F.posexplode(F.array("src", "dst")).alias("incoming", "node")
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.sum("incoming").alias("n_in"), F.sum(1 - F.col("incoming")).alias("n_out")
        )
    )
    out_degrees = nodes.filter(F.col("n_out") > 0).select(
        F.col("node").alias("src"), "n_out"
    )
    weighted_edges = materialize(
        edges.join(out_degrees, "src").select(
            "src", "dst", (damping / F.col("n_out")).alias("share")
        )
    )
    masses = _propagate_mass(nodes, weighted_edges, iterations)

    totals = dict(masses.groupBy("hops").agg(F.sum("mass")).collect())
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * totals.get(hops, 0.0)
            for hops, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated_mass) / totals.get(0, 1.0))

    score = F.sum(F.col("mass") * F.get(F.lit(weights), F.col("hops")))
    return nodes.join(masses.groupBy("node").agg(score.alias("score")), "node")


def _propagate_mass(
    nodes: DataFrame, weighted_edges: DataFrame, n_hops: int
) -> DataFrame:
    """Compute each node's `mass` after 0 to `n_hops` hops, starting from a mass of 1 per node."""
    join = (
        DataFrame.join
        if nodes.filter(F.col("n_out") > HUB_DEGREE).isEmpty()
        else attach
    )
    stages = [nodes.select("node", F.lit(1.0).alias("mass"), F.lit(0).alias("hops"))]
    for completed_hops in range(0, n_hops, HOPS_PER_STAGE):
        frontier = stages[-1].filter(F.col("hops") == completed_hops)
        stage = []
        for hops in range(
            completed_hops + 1, min(completed_hops + HOPS_PER_STAGE, n_hops) + 1
        ):
            # The next join implies the null filter. Making it explicit lets that hop and the output reuse one shuffle.
            frontier = (
                join(weighted_edges, frontier.withColumnRenamed("node", "src"), ["src"])
                .groupBy(F.col("dst").alias("node"))
                .agg(
                    F.sum(F.col("mass") * F.col("share")).alias("mass"),
                    F.lit(hops).alias("hops"),
                )
                .filter(F.col("node").isNotNull())
            )
            stage.append(frontier)
        stages.append(materialize(reduce(DataFrame.unionByName, stage)))
    return reduce(DataFrame.unionByName, stages)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` that has a neighbour with the minimum id in its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which need a polylogarithmic number of iterations even on long chains and never add
    edges. Before each iteration, every task also applies path compression to its local edges.
    """
    edges = edges.filter(F.col("src") != F.col("dst")).select("src", "dst")
    while True:
        edges = materialize(
            _contract_local_components(materialize(edges), edges_per_task).distinct()
        )
        if _is_star_forest(edges):
            break
        edges = _small_star(materialize(_large_star(edges)))
    members = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), F.col("dst").alias("component")
    )
    return members.distinct()


def _contract_local_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Run union-find on bounded chunks of materialized edges, linking nodes to their local component's minimum id."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for first_batch in batches:
            chunk = [first_batch]
            while (
                sum(map(len, chunk)) < edges_per_task
                and (batch := next(batches, None)) is not None
            ):
                chunk.append(batch)
            yield pa.Table.from_batches(chunk)

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            ids, endpoints = np.unique(
                [chunk["src"].to_numpy(), chunk["dst"].to_numpy()], return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            parent = np.arange(len(ids))
            while ((roots := parent[endpoints])[0] != roots[1]).any():
                np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            is_child = ids != ids[parent]
            yield pa.record_batch({"src": ids[is_child], "dst": ids[parent][is_child]})

    return edges.coalesce(edges.count() // edges_per_task + 1).mapInArrow(
        compress_paths, edges.schema
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf whose only edge points to its root."""
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "node"))
    is_root_or_leaf = (F.min("end") == 1) | (F.count("*") == 1)
    return (
        endpoints.groupBy("node")
        .agg(is_root_or_leaf.alias("settled"))
        .filter(~F.col("settled"))
        .isEmpty()
    )


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    """Find the minimum neighbour (`least`) of each node that has a lower one. Edges always point to the lower id."""
    return edges.groupBy(F.col("src").alias(node_col)).agg(F.min("dst").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's higher-id neighbours to the minimum id in its neighbourhood."""
    joined = attach(edges, _find_min_neighbours(edges, "dst"), ["dst"], "left")
    return joined.select("src", F.coalesce("least", "dst").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower-id neighbours to its minimum neighbour."""
    joined = attach(edges, _find_min_neighbours(edges, "src"), ["src"])
    new_src = F.when(F.col("dst") == F.col("least"), F.col("src")).otherwise(
        F.col("dst")
    )
    return joined.select(new_src.alias("src"), F.col("least").alias("dst"))

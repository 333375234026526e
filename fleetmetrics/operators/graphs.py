"""Graph algorithms that converge in a logarithmic number of iterations, even on long chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmetrics.storage.scratch import materialize


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``leader``: the lowest-hashing node among itself and its neighbours."""

    def hash_rank(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("rank"),
            F.col(node_col).alias("node"),
        )

    min_endpoint = F.least(hash_rank("source"), hash_rank("target"))
    return (
        edges.select(
            F.explode(F.array("source", "target")).alias("node"),
            min_endpoint.alias("lower"),
        )
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("leader"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a member node.

    Edges between ``source`` and ``target`` are undirected. Each iteration contracts every node
    into a neighbour chosen by a reseeded hash, removing a constant fraction of the nodes on average
    (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """

    def normalize_edges(df: DataFrame) -> DataFrame:
        endpoints = df.select(
            F.least("source", "target"), F.greatest("source", "target")
        )
        return materialize(
            endpoints.toDF("source", "target").filter("source != target").distinct()
        )

    contractions = []
    remaining_edges = normalize_edges(edges)
    while not remaining_edges.isEmpty():
        representatives = materialize(
            _choose_representatives(remaining_edges, seed=len(contractions))
        )
        contractions.append(representatives)
        remaining_edges = normalize_edges(
            remaining_edges.join(
                representatives.toDF("source", "source_leader"), "source"
            )
            .join(representatives.toDF("target", "target_leader"), "target")
            .selectExpr("source_leader AS source", "target_leader AS target")
        )
    components = remaining_edges.toDF("node", "component").limit(0)
    for representatives in reversed(contractions):
        component_lookup = components.toDF("leader", "component")
        components = representatives.join(
            component_lookup, "leader", "left"
        ).selectExpr("node", "coalesce(component, leader) AS component")
    return components


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target``.

    Uses path doubling: once all paths of up to n hops are known, any longer path of up to 2n hops
    is an n-hop path followed by a known one, so each iteration doubles the search depth.
    """
    distinct_edges = (
        edges.select("source", "target").filter("source != target").distinct()
    )
    paths = materialize(distinct_edges.withColumn("hops", F.lit(1)))
    depth = 1
    while not (frontier := paths.filter(F.col("hops") == depth)).isEmpty():
        extensions = paths.selectExpr(
            "source AS via", "target", f"hops + {depth} AS hops"
        )
        new_paths = (
            frontier.selectExpr("source", "target AS via")
            .join(extensions, "via")
            .drop("via")
        )
        paths = materialize(
            paths.unionByName(new_paths.filter("source != target"))
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        depth *= 2
    return paths

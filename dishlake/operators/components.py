"""Connected components by randomised contraction.

In each iteration, every node merges into the lowest-hash node among itself and its neighbours.
This removes a constant fraction of the nodes regardless of graph shape, so even a very long chain
needs only O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). The algorithm stops when no edges remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from dishlake.operators.joins import skew_join
from dishlake.sources.scratch import materialize, materialize_job_result


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that an edge (``a``, ``b``) connects to another.

    The component id is the id of one of its nodes, not necessarily the lowest.
    """
    return materialize_job_result(
        edges.sparkSession, lambda: _contract_graph(edges), "components"
    )


def _contract_graph(edges: DataFrame) -> DataFrame:
    edges = _deduplicate_edges(edges)
    leader_mappings = []
    while not edges.isEmpty():
        leaders = materialize(
            _assign_leaders(edges, seed=len(leader_mappings)), "leaders"
        )
        leader_mappings.append(leaders)
        edges = _deduplicate_edges(_relabel_edges(edges, leaders))

    components = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        leader_components = components.withColumnRenamed("node", "leader")
        joined = skew_join(
            leaders, leader_components, "leader", "left", spread_by="node"
        )
        component = coalesce("component", "leader").alias("component")
        components = joined.select("node", component)
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, materializing to truncate lineage between iterations."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(edges.where("a <> b").select(*endpoints).distinct(), "edges")


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", hash_node("leader")).alias("leader")
    )


def _relabel_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint in ("a", "b"):
        endpoint_leaders = leaders.selectExpr(
            f"node AS {endpoint}", f"leader AS leader_{endpoint}"
        )
        relabelled = skew_join(
            relabelled,
            endpoint_leaders,
            endpoint,
            spread_by=("a", "b"),
            key_source=edges,
        )
    return relabelled.selectExpr("leader_a AS a", "leader_b AS b")

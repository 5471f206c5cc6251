"""Near-duplicate detection for embeddings using NN-descent.

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour (Dong, Charikar and
Li, "Efficient k-nearest neighbor graph construction for generic similarity measures", WWW 2011).
Each pass compares the forward and reverse neighbours of every node with each other and keeps the
best candidates per node. Leaves of new random-projection trees initialise the graph and prevent
premature convergence. The search stops when a pass adds few links and an audit confirms the recall.

A link is a pair whose cosine similarity meets the threshold. A neighbour list that contains only
links is saturated, and its capacity is doubled. A node that saturates the maximum capacity belongs
to a dense cluster, which has too many links to store, so they are counted exactly, tile by tile.
The audit includes these links, so the search continues if linked clusters remain disconnected.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    forall,
    greatest,
    least,
    lit,
    log2,
    row_number,
    size,
    when,
    xxhash64,
)

from dishlake.llm.corpus import join_results, limit_arrow_batch_size, stage
from dishlake.llm.cosines import (
    local_joins,
    probe_link_counts,
    random_leaves,
    tile_link_counts,
)
from dishlake.llm.groups import (
    cluster_by_keys,
    replicate_into_tiles,
    with_connected_components,
)
from dishlake.operators.joins import skew_join
from dishlake.sources.literals import create_literal_df
from dishlake.sources.scratch import materialize_job_result

_CANDIDATE_SCHEMA = "node bigint, other bigint, cosine double"
# Each pass builds enough trees for this fraction of the pairs at the threshold to share a leaf.
_TARGET_SEED_RECALL = 0.95
_MAX_TREES = 32

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NNDescentConfig:
    """Similarity threshold and search parameters for NN-descent.

    Vectors are linked if their cosine similarity is at least ``threshold``. Neighbour lists start
    with ``neighbours`` entries and grow to ``max_neighbours``. The audit compares a hash-based
    sample of ``audit_size`` vectors with all others. The search stops once the audited recall
    reaches ``min_recall`` and the fraction of links added by a pass is at most ``min_gain``.
    """

    threshold: float = 0.98
    neighbours: int = 4
    max_neighbours: int = 32
    leaf_size: int = 128
    tile_size: int = 512
    audit_size: int = 2048
    min_recall: float = 0.99
    min_gain: float = 0.01
    max_passes: int = 12
    seed: int = 0


def find_near_duplicate_vectors(
    vectors_df: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity meets the threshold.

    Every input row is returned, with these columns added:

    - ``n_links``: the number of other rows directly linked to it. No link is below the threshold.
    - ``component_id``: the minimum ``vec_id`` in its connected component, including its own.
    - ``kept``: whether ``component_id`` equals its own ``vec_id``.
    - ``audited_recall``: the fraction of the audit sample's links that the search found, with
      identical vectors counted once.

    A row has no links if its label is null, or its vector is null, empty or zero or has a null or
    non-finite element. Vectors of different lengths are never linked. Exact duplicates are linked
    to each other. Null ids are ignored, so a component with only null ids has a null
    ``component_id``. Other columns pass through, unless their names collide with those above.
    """
    spark = vectors_df.sparkSession
    vector = col("embedding")
    limit_arrow_batch_size(spark)
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    space = xxhash64("label", size(vector))
    join_keys = {"space": when(is_valid, space), "node": xxhash64(space, vector)}

    def link_distinct_vectors() -> DataFrame:
        grouped = vectors_df.where(is_valid).groupBy(
            space.alias("space"), vector.alias("vector")
        )
        nodes_df = grouped.agg(
            F.min("vec_id").alias("first_id"), count("*").alias("copies")
        )
        nodes_df = nodes_df.withColumn("node", xxhash64("space", "vector"))
        return _link_nodes(stage(nodes_df, "nodes"), config)

    nodes_df = materialize_job_result(spark, link_distinct_vectors, "linked")
    recall = nodes_df.agg(coalesce(F.min("recall"), lit(1.0))).scalar()

    def build_output_columns(match: Column) -> dict[str, Column]:
        component_id = coalesce(match["component_id"], col("vec_id")).cast("bigint")
        return {
            "n_links": coalesce(match["n_links"], lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("vec_id")),
            "audited_recall": recall,
        }

    return join_results(vectors_df, nodes_df, build_output_columns, on=join_keys)


def _link_nodes(nodes_df: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Return each distinct vector's ``n_links`` and ``component_id``, and the audited ``recall``."""
    ground_truth_df = _compute_ground_truth(nodes_df, config)
    for graph_df, edges_df in _run_nn_descent(nodes_df, ground_truth_df, config):
        linked_df = stage(_count_links(nodes_df, graph_df, edges_df, config), "counted")
        audited_df = linked_df.join(ground_truth_df, "node")
        found, expected = audited_df.agg(
            F.sum(least("others", "due")), F.sum("due")
        ).first()
        recall = found / expected if expected else 1.0
        if recall >= config.min_recall:
            break
    else:
        log.warning(
            "stopped after %d passes at a recall of %.4f", config.max_passes, recall
        )
    return linked_df.drop("others").withColumn("recall", lit(recall))


def _count_links(
    nodes_df: DataFrame,
    graph_df: DataFrame,
    edges_df: DataFrame,
    config: NNDescentConfig,
) -> DataFrame:
    """Add ``component_id`` and count each node's linked rows (``n_links``) and nodes (``others``)."""
    links_df = graph_df.where(col("cosine") >= config.threshold).select("node", "other")
    pairs_df = edges_df.toDF("a", "b")
    is_dense = coalesce(col("listed") >= config.max_neighbours, lit(False))
    members_df = with_connected_components(nodes_df, pairs_df).join(
        _summarise_neighbour_lists(graph_df, config), "node", "left"
    )
    members_df = stage(members_df.withColumn("crowded", is_dense), "members")
    counts_df = _count_listed_links(members_df, links_df).unionByName(
        _count_dense_cluster_links(members_df, config)
    )
    totals_df = counts_df.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("links", "others"))
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    n_linked_nodes = coalesce("others", lit(0))
    return members_df.join(totals_df, "node", "left").select(
        "space",
        "node",
        "component_id",
        n_links.alias("n_links"),
        n_linked_nodes.alias("others"),
    )


def _run_nn_descent(
    nodes_df: DataFrame, ground_truth_df: DataFrame, config: NNDescentConfig
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the neighbour graph and all edges so far, on each convergence and after the last pass."""
    graph_df = create_literal_df(nodes_df.sparkSession, [], _CANDIDATE_SCHEMA)
    edges_df = graph_df.drop("cosine")
    depth = greatest(ceil(log2(count("*") / config.leaf_size)), lit(0))
    depths_df = stage(nodes_df.groupBy("space").agg(depth.alias("depth")), "depths")
    max_depth = depths_df.agg(F.max("depth")).first()[0]
    if max_depth is None:
        yield graph_df, edges_df
        return
    nodes_with_depth_df = skew_join(nodes_df, depths_df, "space", spread_by="node")
    n_trees = _choose_tree_count(max_depth, config.threshold)

    n_links = 0
    for pass_index in range(config.max_passes):
        assign_leaves = partial(
            random_leaves, seed=(config.seed, pass_index), trees=n_trees
        )
        leaves_df = nodes_with_depth_df.mapInArrow(
            assign_leaves, "group bigint, node bigint"
        )
        groups_df = stage(
            leaves_df.unionByName(_build_neighbourhoods(graph_df, config)), "groups"
        )
        candidates_df = stage(
            _generate_candidates(nodes_df, graph_df, groups_df, config), "offers"
        )
        is_edge = col("cosine").isNull() | (col("cosine") >= config.threshold)
        edges_df = edges_df.unionByName(candidates_df.where(is_edge).drop("cosine"))
        graph_df = stage(
            _select_nearest_neighbours(
                graph_df.unionByName(candidates_df.dropna()), config
            ),
            "graph",
        )
        prev_n_links, (n_links, list_recall) = n_links, _measure_list_recall(
            graph_df, ground_truth_df, config
        )
        log.info(
            "pass %d: %d listed links, audited lists %.4f full",
            pass_index + 1,
            n_links,
            list_recall,
        )
        converged = (
            list_recall >= config.min_recall
            and n_links - prev_n_links <= config.min_gain * n_links
        )
        if converged and 0 < pass_index < config.max_passes - 1:
            yield graph_df, edges_df
    yield graph_df, edges_df


def _choose_tree_count(depth: int, threshold: float) -> int:
    same_leaf_prob = (1 - math.acos(threshold) / math.pi) ** depth
    sufficient_counts = (
        n
        for n in range(1, _MAX_TREES)
        if 1 - (1 - same_leaf_prob) ** n >= _TARGET_SEED_RECALL
    )
    return next(sufficient_counts, _MAX_TREES)


def _similarity_rank() -> Column:
    return row_number().over(
        Window.partitionBy("node").orderBy(desc("cosine"), "other")
    )


def _summarise_neighbour_lists(
    graph_df: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return each node's ``listed`` link count and, for full lists, the cosine ``floor`` to beat."""
    min_cosine = when(count("*") >= config.neighbours, F.min("cosine"))
    n_listed = count_if(col("cosine") >= config.threshold)
    return graph_df.groupBy("node").agg(
        n_listed.alias("listed"), min_cosine.alias("floor")
    )


def _build_neighbourhoods(graph_df: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Build one ``group`` per node from its forward neighbours and reverse nearest neighbours."""
    forward_df = graph_df.selectExpr("node AS group", "other AS node")
    nearest_df = graph_df.withColumn("place", _similarity_rank()).where(
        col("place") <= config.neighbours
    )
    return forward_df.unionByName(
        nearest_df.selectExpr("other AS group", "node")
    ).distinct()


def _generate_candidates(
    nodes_df: DataFrame,
    graph_df: DataFrame,
    groups_df: DataFrame,
    config: NNDescentConfig,
) -> DataFrame:
    """Generate candidate neighbours by pairwise comparison within each group."""
    node_state_df = nodes_df.join(
        _summarise_neighbour_lists(graph_df, config), "node", "left"
    ).select(
        "node", "space", "vector", coalesce("floor", lit(-math.inf)).alias("floor")
    )
    tiles_df = replicate_into_tiles(
        groups_df, "group", "node", config.tile_size
    ).select("tile", "node")
    tile_vectors_df = skew_join(
        tiles_df, node_state_df, "node", spread_by="tile", key_source=groups_df
    )
    join_within_tiles = partial(
        local_joins,
        threshold=config.threshold,
        neighbours=config.neighbours,
        max_links=config.max_neighbours,
    )
    return cluster_by_keys(tile_vectors_df, "tile").mapInArrow(
        join_within_tiles, _CANDIDATE_SCHEMA
    )


def _select_nearest_neighbours(
    candidates_df: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Keep each node's nearest neighbours, doubling list capacity until it exceeds the link count."""
    ranked_df = (
        candidates_df.groupBy("node", "other")
        .agg(F.max("cosine").alias("cosine"))
        .withColumn("place", _similarity_rank())
        .where(col("place") <= config.max_neighbours)
    )
    n_links = count_if(col("cosine") >= config.threshold).over(
        Window.partitionBy("node")
    )
    n_doublings = greatest(ceil(log2((n_links + 1) / config.neighbours)), lit(0))
    with_capacity_df = ranked_df.withColumn(
        "room", config.neighbours * F.pow(2, n_doublings)
    )
    return with_capacity_df.where("place <= room").select("node", "other", "cosine")


def _compute_ground_truth(nodes_df: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Return the exact number of linked nodes (``due``) for each node in the audit sample."""
    sample_df = nodes_df.select("node").orderBy("node").limit(config.audit_size)
    max_sampled_node = sample_df.agg(F.max("node")).first()[0]
    if max_sampled_node is None:
        return create_literal_df(nodes_df.sparkSession, [], "node bigint, due bigint")
    probes = (
        nodes_df.where(col("node") <= max_sampled_node)
        .select("node", "space", "vector")
        .toArrow()
    )
    count_probe_links = partial(
        probe_link_counts,
        probes=pa.concat_batches(probes.to_batches()),
        threshold=config.threshold,
    )
    counts_df = nodes_df.select(*probes.column_names).mapInArrow(
        count_probe_links, "node bigint, links bigint"
    )
    return stage(counts_df.groupBy("node").agg(F.sum("links").alias("due")), "audit")


def _measure_list_recall(
    graph_df: DataFrame, ground_truth_df: DataFrame, config: NNDescentConfig
) -> tuple[int, float]:
    """Return the number of listed links and the recall of the audited neighbour lists.

    Expected counts are capped at the maximum list capacity. Listed links are never false
    positives, so comparing counts is sufficient.
    """
    capped_df = ground_truth_df.withColumn(
        "due", least("due", lit(config.max_neighbours))
    )
    summary_df = (
        _summarise_neighbour_lists(graph_df, config)
        .join(capped_df, "node", "full")
        .na.fill(0, ["listed", "due"])
    )
    n_links, found, expected = summary_df.agg(
        F.sum("listed"), F.sum(least("listed", "due")), F.sum("due")
    ).first()
    return n_links, found / expected if expected else 1.0


def _count_listed_links(members_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Count the linked rows for each link with at least one endpoint outside the dense clusters.

    That endpoint's neighbour list is not saturated, so it contains the link.
    """
    symmetric_df = links_df.union(links_df.select("other", "node")).distinct()
    endpoints_df = members_df.select("node", "crowded", "copies")
    other_endpoints_df = endpoints_df.toDF("other", "other_crowded", "links")
    join_keys_df = links_df.selectExpr("other", "other AS node")
    with_other_df = skew_join(
        symmetric_df,
        other_endpoints_df,
        "other",
        spread_by="node",
        key_source=join_keys_df,
    )
    pairs_df = skew_join(
        with_other_df, endpoints_df, "node", spread_by="other", key_source=join_keys_df
    )
    return pairs_df.where("NOT (crowded AND other_crowded)").selectExpr(
        "node", "links", "1L others"
    )


def _count_dense_cluster_links(
    members_df: DataFrame, config: NNDescentConfig
) -> DataFrame:
    dense_df = members_df.where("crowded").select(
        "component", "node", "space", "vector", "copies"
    )
    tiles_df = cluster_by_keys(
        replicate_into_tiles(dense_df, "component", "node", config.tile_size), "tile"
    )
    count_tile_links = partial(tile_link_counts, threshold=config.threshold)
    return tiles_df.mapInArrow(
        count_tile_links, "node bigint, links bigint, others bigint"
    )

"""Salting and tiling for groups that are too large for one task, preserving all rows and pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from dishlake.llm.corpus import stage
from dishlake.operators.components import connected_components
from dishlake.operators.joins import skew_join


def salt_groups(
    df: DataFrame,
    group_col: str,
    member_cols: Sequence[str],
    limit: int,
    weight: Column | None = None,
) -> DataFrame:
    """Salt each group into ``parts`` buckets, so that each ``part`` is about ``limit`` or smaller.

    Group sizes are exact: the row count, or the sum of ``weight``. Within a group, the salt
    depends only on ``member_cols``, so it is deterministic across task retries.
    """
    group_size = count("*") if weight is None else F.sum(weight)
    part_counts_df = df.groupBy(group_col).agg(ceil(group_size / limit).alias("parts"))
    large_groups_df = stage(part_counts_df.where("parts > 1"), "large-groups")
    return (
        skew_join(df, large_groups_df, group_col, "left", spread_by=member_cols)
        .withColumn("parts", coalesce("parts", lit(1)))
        .withColumn("part", pmod(xxhash64(*member_cols), col("parts")))
    )


def replicate_into_tiles(
    df: DataFrame, group_col: str, member_col: str, limit: int
) -> DataFrame:
    """Replicate rows into bounded-size tiles, so that any two rows of a group share a ``tile``.

    A small group is a single tile. A large group has one tile per salt bucket, where ``side`` is
    0, and one per pair of buckets, where ``side`` is -1 or 1.
    """
    part = col("part")
    other_part = col("other_part")
    return (
        salt_groups(df, group_col, [member_col], limit)
        .withColumn("other_part", explode(sequence(lit(0), col("parts") - 1)))
        .withColumn(
            "tile",
            xxhash64(group_col, least(part, other_part), greatest(part, other_part)),
        )
        .withColumn("side", signum(part - other_part).cast("tinyint"))
        .drop("parts", "part", "other_part")
    )


def cluster_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort so that equal keys are adjacent, as ``arrays.rebatch_by_key`` requires."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def with_connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add each node's ``component`` and, as ``component_id``, the minimum ``first_id`` in it.

    Each row of ``edges_df`` connects nodes ``a`` and ``b``. An isolated node is its own component.
    """
    joined_df = nodes_df.join(connected_components(edges_df), "node", "left")
    members_df = stage(
        joined_df.withColumn("component", coalesce("component", "node")), "members"
    )
    component_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(members_df, component_ids_df, "component", spread_by="node")

"""Exact Apriori-style mining of frequent pairs and triples.

An itemset can only be frequent if all its subsets are, so infrequent items are pruned before
counting pairs, and infrequent pairs before counting triples. Narrow baskets, up to a fixed size,
enumerate their remaining itemsets. A wide basket would produce far too many, so it is never
collected into an array: it stays one row per item and is only probed for candidate itemsets that
can still reach the minimum support.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    col,
    collect_list,
    count,
    countDistinct,
    explode,
    expr,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
)

from dishlake.operators.joins import skew_join, get_shuffle_partitions
from dishlake.sources.scratch import materialize

# Baskets with more frequent items than this are treated as wide.
MAX_BASKET_ARRAY_SIZE = 256
_PAIR, _TRIPLE = ["a", "b"], ["a", "b", "c"]


def find_frequent_itemsets(
    memberships: DataFrame,
    min_support: int,
    max_array_size: int = MAX_BASKET_ARRAY_SIZE,
) -> DataFrame:
    """Return the itemsets of size two or three that occur in at least ``min_support`` baskets.

    ``memberships`` has the columns ``basket`` and ``item``; duplicate rows count once. The result
    has the ``items`` in ascending order, their ``support``, and their ``lift``: the ratio of
    observed co-occurrence to that expected if the items were independent.
    """
    basket_items = materialize(memberships.distinct(), "members")
    is_frequent = col("support") >= min_support
    items = materialize(
        _count_support(basket_items, ["item"]).where(is_frequent), "items"
    )
    narrow_baskets, wide_baskets = _split_by_basket_size(
        basket_items, items, max_array_size
    )

    basket_pairs = _generate_pairs(narrow_baskets)
    pairs = _count_support(basket_pairs, _PAIR)
    if wide_baskets is not None:
        wide_candidates = _get_wide_basket_candidate_pairs(wide_baskets, min_support)
        pairs = _add_wide_basket_support(
            pairs, wide_candidates, wide_baskets, min_support
        )
    pairs = materialize(pairs.where(is_frequent), "pairs")

    frequent_basket_pairs = skew_join(
        basket_pairs, pairs, _PAIR, "left_semi", spread_by="basket"
    )
    adjacency_lists = frequent_basket_pairs.groupBy("basket", "a").agg(
        collect_list("b").alias("later")
    )
    triples = _count_support(_generate_triples(adjacency_lists), _TRIPLE)
    if wide_baskets is not None:
        wide_candidates = _find_triangles(
            pairs.where(col("wide_support") >= min_support)
        )
        triples = _add_wide_basket_support(
            triples, wide_candidates, wide_baskets, min_support
        )
    triples = materialize(triples.where(is_frequent), "triples")

    basket_count = basket_items.agg(countDistinct("basket")).scalar()
    return _add_lift(
        pairs.unionByName(triples, allowMissingColumns=True), items, basket_count
    )


def _count_support(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("support"))


def _split_by_basket_size(
    basket_items: DataFrame, items: DataFrame, max_array_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the frequent items of narrow baskets as arrays, and of wide baskets (if any) as rows.

    Items are sorted by ascending support, so a very common item comes last and is never an itemset
    prefix.
    """
    pruned = skew_join(basket_items, items, "item", spread_by="basket")
    sizes = pruned.groupBy("basket").count()
    wide_ids = materialize(sizes.where(col("count") > max_array_size), "sizes")

    def join_wide_ids(how: str) -> DataFrame:
        return skew_join(
            pruned, wide_ids, "basket", how, spread_by="item", key_source=basket_items
        )

    narrow_baskets = materialize(
        _collect_basket_items(join_wide_ids("left_anti")), "baskets"
    )
    return narrow_baskets, (
        None if wide_ids.isEmpty() else materialize(join_wide_ids("left_semi"), "wide")
    )


def _collect_basket_items(df: DataFrame) -> DataFrame:
    """Collect the sorted ``items`` of each multi-item basket. The input has no wide baskets."""
    items = sort_array(collect_list(struct("support", "item")))["item"].alias("items")
    return df.groupBy("basket").agg(items).where(size("items") > 1)


def _generate_pairs(baskets: DataFrame) -> DataFrame:
    """Pair each item ``a`` in a basket with every subsequent item ``b``."""
    later_items = F.slice("items", col("index") + 2, size("items"))
    exploded = baskets.select("*", posexplode("items").alias("index", "a"))
    return exploded.select("basket", "a", explode(later_items).alias("b"))


def _generate_triples(adjacency_lists: DataFrame) -> DataFrame:
    """Generate, per basket, only the triples whose three pairs are all frequent.

    ``adjacency_lists`` has the ``later`` items of a basket that form a frequent pair with item ``a``.
    """
    adjacency_map = map_from_entries(collect_list(struct("a", "later"))).alias("fans")
    exploded = (
        adjacency_lists.groupBy("basket")
        .agg(adjacency_map)
        .select("*", explode("fans").alias("a", "later"))
    )
    pairs = exploded.withColumn("b", explode("later"))
    common_neighbours = array_intersect("later", try_element_at("fans", "b"))
    return pairs.select(*_PAIR, explode(common_neighbours).alias("c"))


def _add_wide_basket_support(
    narrow_counts: DataFrame,
    wide_candidates: DataFrame,
    wide_baskets: DataFrame,
    min_support: int,
) -> DataFrame:
    """Add wide-basket support to the itemsets in ``narrow_counts`` and ``wide_candidates``."""
    keys = wide_candidates.columns
    narrow_counts = materialize(narrow_counts, "listed")

    def select_items_as(item_col: str) -> DataFrame:
        return wide_baskets.select("basket", col("item").alias(item_col))

    # Upper bound: an itemset's support grows by at most one per wide basket with its rarest item.
    with_bounds = skew_join(
        narrow_counts, select_items_as("a").groupBy("a").count(), "a", spread_by=keys
    )
    candidates = with_bounds.where(col("support") + col("count") >= min_support).select(
        *keys
    )
    matches = _fragment_replicate_join(
        candidates.union(wide_candidates).distinct(), select_items_as("a"), "a"
    )
    matches = probes = materialize(matches, "probes")
    for item_col in keys[1:]:
        join_keys = ["basket", item_col]
        matches = skew_join(
            matches,
            select_items_as(item_col),
            join_keys,
            "left_semi",
            spread_by=keys,
            key_source=probes,
        )

    increments = matches.select(
        *keys, lit(1).alias("support"), lit(1).alias("wide_support")
    )
    return (
        narrow_counts.unionByName(increments, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.sum("support").alias("support"),
            F.sum("wide_support").alias("wide_support"),
        )
    )


def _get_wide_basket_candidate_pairs(
    wide_baskets: DataFrame, min_support: int
) -> DataFrame:
    """Return co-occurring pairs whose items each reach ``min_support`` in wide baskets alone."""
    frequent_items = (
        wide_baskets.groupBy("item").count().where(col("count") >= min_support)
    )
    pruned = skew_join(
        wide_baskets, frequent_items, "item", "left_semi", spread_by="basket"
    )
    left, right = (
        pruned.select("basket", struct("support", "item").alias(name)) for name in _PAIR
    )
    pairs = _fragment_replicate_join(left, right, "basket").where("a < b")
    return pairs.selectExpr("a.item AS a", "b.item AS b")


def _find_triangles(pairs: DataFrame) -> DataFrame:
    """Return the triples whose three pairs are all in ``pairs``."""
    wedges = _fragment_replicate_join(
        pairs.select(*_PAIR), pairs.selectExpr("a", "b AS c"), "a"
    )
    closing_edges = pairs.selectExpr("a AS b", "b AS c")
    return skew_join(
        wedges, closing_edges, ["b", "c"], "left_semi", spread_by="a"
    ).select(*_TRIPLE)


def _fragment_replicate_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a many-to-many join, salting both sides to spread each key across all tasks.

    The tasks form a square grid. Each left row is replicated across one grid row, and each right
    row across one grid column.
    """
    grid_size = math.ceil(math.sqrt(get_shuffle_partitions(left)))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.withColumn(
            salt_col, pmod(xxhash64(*df.columns), lit(grid_size)).cast("int")
        )
        return salted.withColumn(
            replica_col, explode(sequence(lit(0), lit(grid_size - 1)))
        )

    return (
        salt_and_replicate(left, "y", "x")
        .join(salt_and_replicate(right, "x", "y"), [key, "x", "y"])
        .drop("x", "y")
    )


def _add_lift(itemsets: DataFrame, items: DataFrame, basket_count: Column) -> DataFrame:
    result = itemsets.withColumn("product", lit(1.0))
    for item_col in _TRIPLE:
        item_support = items.select(
            col("item").alias(item_col), col("support").alias("own")
        )
        result = skew_join(
            result,
            item_support,
            item_col,
            "left",
            spread_by=_TRIPLE,
            key_source=itemsets,
        )
        result = result.withColumn("product", expr("product * coalesce(own, 1)")).drop(
            "own"
        )
    sorted_items = sort_array(array_compact(array(*_TRIPLE)))
    lift = col("support") * F.pow(basket_count, size(sorted_items) - 1) / col("product")
    return result.select(sorted_items.alias("items"), "support", lift.alias("lift"))

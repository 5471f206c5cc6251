"""Recommend dishes that a customer has not ordered before.

Customers mostly return to suppliers they know and order the popular dishes there. The model is a
mixture: a customer picks a supplier in proportion to their past orders there, or falls back to the
whole market, and then picks a dish in proportion to its number of buyers.

The ranking of dishes within a supplier, and across the market, is the same for every customer. For
a customer who has ordered ``n`` dishes of a ranking, only its top ``k + n`` entries are therefore
candidates. This gives the exact top ``k`` without a cross join of customers and dishes.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    countDistinct,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
)

from dishlake.defaults import TRAINING_END
from dishlake.functions.calendar import timestamp_literal
from dishlake.operators.joins import skew_join
from dishlake.operators.partitions import bounded_tasks, estimate_task_count
from dishlake.operators.serial_ids import assign_serial_ids
from dishlake.plans import sales
from dishlake.sources.scratch import materialize, materialize_job_result
from dishlake.sources.tables import Source, Tables, open_tables

# Weight of global popularity, expressed as an equivalent number of the customer's own orders.
POPULARITY_WEIGHT = 8.0
POSITIONS_PER_CHUNK = 10_000


def dish_recommendations(
    spark: SparkSession, source: Source, before: date = TRAINING_END, k: int = 10
) -> DataFrame:
    """Return the top ``k`` new dishes for each user with dish orders earlier than ``before``."""
    tables = open_tables(spark, source)
    with bounded_tasks(
        spark, sales.lines(tables).count() + sales.orders(tables).count()
    ):
        history = materialize(_build_order_history(tables, before), "history")
    # Each history row yields at most k + 1 positions in each of the supplier and global rankings.
    history_count = history.count()
    max_positions = history_count * (k + 1)
    with bounded_tasks(spark, history_count + 2 * max_positions):
        recommend = partial(
            _recommend_top_k_dishes, history, k, estimate_task_count(max_positions)
        )
        return materialize_job_result(spark, recommend, "recommendations")


def _recommend_top_k_dishes(history: DataFrame, k: int, tasks: int) -> DataFrame:
    dishes = materialize(
        history.groupBy("supplier_id", "dish_id").count(), "popularity"
    )
    market_share = col("count") / dishes.agg(F.sum("count")).scalar()
    dishes = dishes.withColumn("market_score", POPULARITY_WEIGHT * market_share)

    # Previously ordered dishes get a null score, so they can be excluded without an extra shuffle.
    already_ordered = history.select("user_id", "dish_id", lit(None).alias("score"))
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "dish_id")
    return (
        _known_supplier_candidates(history, dishes, k, tasks)
        .unionByName(_popular_dish_candidates(history, dishes, k, tasks))
        .unionByName(already_ordered)
        # Pairs are unique within each input, so map-side aggregation would only waste memory.
        .repartition("user_id", "dish_id")
        .groupBy("user_id", "dish_id")
        .agg(
            F.max("score").alias("score"),
            bool_and(col("score").isNotNull()).alias("is_new"),
        )
        .where("is_new")
        .select(
            "user_id", row_number().over(rank_window).alias("place"), "dish_id", "score"
        )
        .where(col("place") <= k)
    )


def _build_order_history(tables: Tables, before: date) -> DataFrame:
    """Return one row per known user and dish, with the number of ``orders`` containing it."""
    past_orders = sales.orders(tables).where(
        col("ordered_at") < timestamp_literal(before)
    )
    users = tables["users"].selectExpr("id AS user_id")
    user_orders = skew_join(
        past_orders.select("order_id", "user_id"),
        users,
        "user_id",
        spread_by="order_id",
    )
    return (
        sales.join_orders(tables, sales.dish_lines(tables, "supplier_id"), user_orders)
        .groupBy("user_id", "supplier_id", "dish_id")
        .agg(countDistinct("order_id").alias("orders"))
    )


def _known_supplier_candidates(
    history: DataFrame, dishes: DataFrame, k: int, tasks: int
) -> DataFrame:
    sort_cols = ["supplier_id", desc("count"), "dish_id"]
    ranked = assign_serial_ids(dishes, sort_cols, name="position").rows
    menus = ranked.groupBy("supplier_id").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum("count").alias("menu_count"),
    )
    user_suppliers = history.groupBy("user_id", "supplier_id").agg(
        count("*").alias("had"), F.sum("orders").alias("orders")
    )
    user_ranges = skew_join(
        user_suppliers, menus, "supplier_id", spread_by="user_id", key_source=history
    )
    positions = _explode_candidate_positions(
        user_ranges.withColumn("weight", expr("orders / menu_count")), k, tasks
    )
    score = col("weight") * col("count") + col("market_score")
    candidates = skew_join(
        positions, ranked.drop("supplier_id"), "position", spread_by="user_id"
    )
    return candidates.select("user_id", "dish_id", score.alias("score"))


def _popular_dish_candidates(
    history: DataFrame, dishes: DataFrame, k: int, tasks: int
) -> DataFrame:
    ranked, num_dishes = assign_serial_ids(
        dishes, [desc("count"), "dish_id"], name="position"
    )
    users = history.groupBy("user_id").agg(count("*").alias("had"))
    user_ranges = users.withColumns({"first": lit(1), "last": lit(num_dishes)})
    positions = _explode_candidate_positions(user_ranges, k, tasks)
    candidates = skew_join(
        positions, ranked.drop("supplier_id", "count"), "position", spread_by="user_id"
    )
    return candidates.selectExpr("user_id", "dish_id", "market_score AS score")


def _explode_candidate_positions(
    user_ranges: DataFrame, k: int, tasks: int
) -> DataFrame:
    """Return one row per ranking ``position`` that could hold one of a user's top ``k`` new dishes.

    The ranking spans ``first`` to ``last``, and ``had`` counts the dishes in it that the user has
    ordered. A heavy user can need almost the whole ranking, so positions are split into chunks
    that different tasks explode. ``tasks`` is explicit because Spark would size the partitions by
    the chunk rows rather than by the exploded output.
    """
    return (
        user_ranges.withColumn(
            "deepest", least("last", col("first") + col("had") + k - 1)
        )
        .withColumn(
            "chunk", explode(sequence("first", "deepest", lit(POSITIONS_PER_CHUNK)))
        )
        .repartition(tasks, "user_id", "chunk")
        .withColumn("end", least("deepest", col("chunk") + POSITIONS_PER_CHUNK - 1))
        .withColumn("position", explode(sequence("chunk", "end")))
    )

"""Order lines joined to their items and orders, and aggregated by order and by customer.

A line is one unit of an item. It has no quantity or price of its own: repeated lines all count,
each at its item's current cost. Lines are by far the largest table and can be heavily skewed
towards a single dish or order, so every join here either follows an aggregation to one row per
key or uses ``skew_join``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from dishlake.operators.joins import skew_join, prefilter_by_keys
from dishlake.plans.items import union_items
from dishlake.plans.sharing import shareable
from dishlake.sources.tables import Tables


def orders(t: Tables) -> DataFrame:
    return t["delivery_orders"].withColumnRenamed("id", "order_id")


def dishes(t: Tables) -> DataFrame:
    return t["dishes"].withColumnRenamed("id", "dish_id")


def lines(t: Tables) -> DataFrame:
    return t["orders_composition"].withColumnRenamed("id", "line_id")


def get_dish_lines(t: Tables) -> DataFrame:
    return lines(t).where(col("dish_id").isNotNull())


def join_orders(
    t: Tables,
    df: DataFrame,
    orders_df: DataFrame,
    how: str = "inner",
    spread_by: str = "line_id",
) -> DataFrame:
    """Join rows derived from lines to ``orders_df``. ``spread_by`` should vary within an order."""
    return skew_join(
        df, orders_df, "order_id", how, spread_by=spread_by, key_source=lines(t)
    )


def join_filtered_orders(
    t: Tables,
    df: DataFrame,
    orders_df: DataFrame,
    how: str = "inner",
    spread_by: str = "line_id",
) -> DataFrame:
    """Prefilter ``df`` and join it to a subset of orders, such as one month's (inner or semi only)."""
    return join_orders(
        t, prefilter_by_keys(df, orders_df, "order_id"), orders_df, how, spread_by
    )


def join_dishes(
    t: Tables, df: DataFrame, dishes_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows derived from dish lines to ``dishes_df`` on ``dish_id``."""
    key_source = get_dish_lines(t)
    return skew_join(
        df, dishes_df, "dish_id", how, spread_by="line_id", key_source=key_source
    )


def dish_lines(t: Tables, *dish_columns: str) -> DataFrame:
    """Return the lines that reference an existing dish, with the given dish columns."""
    return join_dishes(t, get_dish_lines(t), dishes(t).select("dish_id", *dish_columns))


@shareable
def units_per_dish(t: Tables) -> DataFrame:
    """Count the lines for each referenced ``dish_id``, as ``units``."""
    return get_dish_lines(t).groupBy("dish_id").agg(count("*").alias("units"))


def get_order_supplier_bounds(t: Tables) -> DataFrame:
    """Return the ``lowest`` and ``highest`` supplier id per ``order_id``, over existing dishes."""
    return (
        dish_lines(t, "supplier_id")
        .groupBy("order_id")
        .agg(
            F.min("supplier_id").alias("lowest"), F.max("supplier_id").alias("highest")
        )
    )


@shareable
def dish_buyers(t: Tables) -> DataFrame:
    """Return the ``lowest`` and ``highest`` supplier id per ``user_id``, over existing dishes."""
    return (
        orders(t)
        .join(get_order_supplier_bounds(t), "order_id")
        .groupBy("user_id")
        .agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    )


@shareable
def delivery_addresses(t: Tables) -> DataFrame:
    """Return the distinct (``user_id``, ``target_address``) pairs across all orders."""
    return orders(t).select("user_id", "target_address").distinct()


def join_lines_to_items(t: Tables, items: DataFrame, how: str = "inner") -> DataFrame:
    """Return one row per line and referenced item, with the columns of ``items``.

    Each item type is joined only to the lines that reference it, because joining both types to all
    lines in sequence would shuffle the lines twice. A left join also keeps lines that reference no
    item, and ``is_first`` is then true on exactly one row per line.
    """
    has_dish = col("dish_id").isNotNull()
    has_commodity = col("commodity_id").isNotNull()

    def join_item_type(
        is_dish: bool, key: str, line_filter: Column, is_first: Column
    ) -> DataFrame:
        columns = (
            "line_id",
            "order_id",
            col(key).alias("item_id"),
            is_first.alias("is_first"),
        )
        lines_df = (
            lines(t).where(line_filter).select(*columns, lit(is_dish).alias("is_dish"))
        )
        items_of_type = items.where(col("is_dish") == is_dish).drop("is_dish")
        return skew_join(lines_df, items_of_type, "item_id", how, spread_by="line_id")

    return join_item_type(True, "dish_id", has_dish, has_dish).unionByName(
        join_item_type(False, "commodity_id", has_commodity | ~has_dish, ~has_dish)
    )


def aggregate_supplier_orders(t: Tables, orders_df: DataFrame) -> DataFrame:
    """Return one row per order in ``orders_df`` and item supplier, with the order's columns.

    ``units``, ``dish_units`` and ``worth`` total the order's sales for that supplier. Most orders
    have several lines and a single supplier, so aggregating first leaves few rows to join.
    """
    supplier_totals = (
        join_lines_to_items(t, union_items(t, "supplier_id", "cost"))
        .groupBy("order_id", "supplier_id")
        .agg(
            count("*").alias("units"),
            count_if("is_dish").alias("dish_units"),
            F.sum("cost").alias("worth"),
        )
    )
    return join_orders(t, supplier_totals, orders_df, spread_by="supplier_id")


def compute_order_totals(t: Tables) -> DataFrame:
    """Compute ``line_count`` and ``total`` per ``order_id`` with lines. Unknown items cost 0."""
    return (
        join_lines_to_items(t, union_items(t, "cost"), "left")
        .groupBy("order_id")
        .agg(
            count_if("is_first").alias("line_count"),
            F.sum(zeroifnull("cost")).alias("total"),
        )
    )


def get_orders_with_totals(t: Tables) -> DataFrame:
    """Return every order with its ``line_count`` and ``total``, both 0 if it has no lines."""
    return (
        orders(t)
        .join(compute_order_totals(t), "order_id", "left")
        .fillna(0, ["line_count", "total"])
    )


@shareable
def customer_totals(t: Tables) -> DataFrame:
    """Compute ``order_count``, ``line_count`` and ``total_spent`` per user, including empty orders."""
    return _aggregate_by_user(get_orders_with_totals(t))


def compute_user_spend(t: Tables) -> DataFrame:
    """Compute ``order_count``, ``line_count`` and ``total_spent`` per user, excluding empty orders."""
    return _aggregate_by_user(orders(t).join(compute_order_totals(t), "order_id"))


def _aggregate_by_user(orders_with_totals: DataFrame) -> DataFrame:
    return orders_with_totals.groupBy("user_id").agg(
        count("*").alias("order_count"),
        F.sum("line_count").alias("line_count"),
        F.sum("total").alias("total_spent"),
    )

"""Product marts: monthly sales by category and dishes frequently ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get

from dishlake.functions.calendar import month_start
from dishlake.operators.itemsets import find_frequent_itemsets
from dishlake.plans import sales
from dishlake.plans.items import ITEM_KEY, union_items, get_item_links
from dishlake.sources.scratch import materialize
from dishlake.sources.tables import Source, open_tables


def category_monthly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate ``units``, ``sales`` and distinct orders by category and month, for both item types.

    A sale counts once in each distinct category of its item. Uncategorised items are grouped under
    a null category id, and undated orders under a null month.
    """
    t = open_tables(spark, source)
    links = get_item_links(t["categories_to_targets"], "category_id")
    # Materializing gives the items a known size, so a broadcast join may avoid shuffling the lines.
    items = materialize(
        union_items(t, "cost").join(links, list(ITEM_KEY), "left"), "items"
    )
    order_category_sales = (
        sales.join_lines_to_items(t, items)
        .groupBy("order_id", "category_id")
        .agg(count("*").alias("units"), F.sum("cost").alias("sales"))
    )
    order_months = sales.orders(t).select(
        "order_id", month_start("ordered_at").alias("month")
    )
    return (
        sales.join_orders(
            t, order_category_sales, order_months, spread_by="category_id"
        )
        .groupBy("category_id", "month")
        .agg(
            F.sum("units").alias("units"),
            F.sum("sales").alias("sales"),
            count("*").alias("order_count"),
        )
        .join(
            t["categories"].withColumnRenamed("id", "category_id"),
            "category_id",
            "left",
        )
        .select("category_id", "name", "month", "units", "sales", "order_count")
    )


def frequent_dish_sets(
    spark: SparkSession, source: Source, min_orders: int = 10
) -> DataFrame:
    """Return the dish pairs and triples found in at least ``min_orders`` orders, with their lift.

    ``dish_a``, ``dish_b`` and ``dish_c`` are in ascending order, and ``dish_c`` is null for a pair.
    """
    lines = sales.get_dish_lines(open_tables(spark, source))
    itemsets = find_frequent_itemsets(
        lines.selectExpr("order_id AS basket", "dish_id AS item"), min_orders
    )
    dish_cols = (
        get("items", index).alias(f"dish_{letter}")
        for index, letter in enumerate("abc")
    )
    return itemsets.select(*dish_cols, col("support").alias("order_count"), "lift")

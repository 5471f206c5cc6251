"""Ranking reports: customers by spend, suppliers by sales and rating, and dishes by demand.

Spend and sales use list prices and ignore order status and discounts. Reports limited to ``k``
rows break ties by lowest id, so results are deterministic.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_if, desc, lit, zeroifnull

from dishlake.defaults import AS_OF
from dishlake.functions import calendar, means
from dishlake.operators.joins import skew_join
from dishlake.plans import sales
from dishlake.plans.entities import count_by, join_metrics
from dishlake.plans.items import union_items, dish_links
from dishlake.sources.tables import Source, Tables, open_tables


def top_spender(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customer with the highest all-time ``total_spent``.

    Orders without a known user are also ranked. If they rank first, the result is empty.
    """
    tables = open_tables(spark, source)
    spend_df = sales.customer_totals(tables).select("user_id", "total_spent")
    top_spender_df = spend_df.orderBy(
        desc("total_spent"), asc_nulls_last("user_id")
    ).limit(1)
    return join_metrics(tables, "users", top_spender_df)


def top_users_by_spend(spark: SparkSession, source: Source, k: int = 3) -> DataFrame:
    """Return the top ``k`` known users by ``total_spent``, among those with an order line."""
    tables = open_tables(spark, source)
    spend_df = (
        sales.customer_totals(tables)
        .where("line_count > 0")
        .select("user_id", "total_spent")
    )
    return (
        join_metrics(tables, "users", spend_df)
        .orderBy(desc("total_spent"), "id")
        .limit(k)
    )


def least_ordered_dishes(spark: SparkSession, source: Source) -> DataFrame:
    """Return all dishes tied for the fewest order lines (``order_count``, often 0)."""
    tables = open_tables(spark, source)
    counts_df = (
        sales.dishes(tables)
        .join(sales.units_per_dish(tables), "dish_id", "left")
        .select("dish_id", zeroifnull("units").alias("order_count"))
    )
    min_count = counts_df.agg(F.min("order_count")).scalar()
    return join_metrics(
        tables, "dishes", counts_df.where(col("order_count") == min_count)
    )


def top_supplier_by_dishes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the supplier whose dishes appear on the most order lines."""
    tables = open_tables(spark, source)
    supplier_units_df = (
        sales.dishes(tables)
        .join(sales.units_per_dish(tables), "dish_id")
        .groupBy("supplier_id")
        .agg(F.sum("units").alias("total_dishes_ordered"))
    )
    suppliers_df = join_metrics(tables, "suppliers", supplier_units_df)
    return suppliers_df.orderBy(desc("total_dishes_ordered"), "id").limit(1)


def top_category_by_dishes(
    spark: SparkSession, source: Source, k: int = 1
) -> DataFrame:
    """Return the top ``k`` categories by dish lines, counting each line once per category link."""
    tables = open_tables(spark, source)
    return (
        skew_join(
            dish_links(tables),
            sales.units_per_dish(tables),
            "dish_id",
            spread_by="link_id",
        )
        .groupBy(col("category_id").alias("id"), "name")
        .agg(F.sum("units").alias("dishes_ordered"))
        .orderBy(desc("dishes_ordered"), "id")
        .limit(k)
    )


def top_suppliers_by_item_rating(
    spark: SparkSession, source: Source, k: int = 3
) -> DataFrame:
    """Return the top ``k`` suppliers by mean rating across their dishes and commodities."""
    tables = open_tables(spark, source)
    grouped_ratings = union_items(tables, "supplier_id", "rating").groupBy(
        "supplier_id"
    )
    mean = col("mean")
    return (
        join_metrics(
            tables, "suppliers", grouped_ratings.agg(means.mean_rating().alias("mean"))
        )
        .orderBy(means.rating_sort_key(mean).desc(), "id")
        .limit(k)
        .withColumns(
            {"avg_rating": means.mean_as_double(mean), "total_items": mean["size"]}
        )
        .drop("mean")
    )


def lowest_sales_suppliers(
    spark: SparkSession, source: Source, as_of: date = AS_OF, k: int = 5
) -> DataFrame:
    """Return the bottom ``k`` suppliers by dish sales, excluding orders dated over a month ago.

    Lines of undated or unknown orders count as sales, and each dish that was never ordered counts
    as one unit sold. A supplier is excluded if all its dishes sold, but only before the cutoff.
    ``lowest_sales_suppliers_intent`` ranks by actual sales instead.
    """
    tables = open_tables(spark, source)
    old_orders_df = (
        sales.orders(tables)
        .where(col("ordered_at") < calendar.months_before(as_of, 1))
        .select("order_id", lit(True).alias("is_old"))
    )
    units_df = (
        sales.join_orders(tables, sales.get_dish_lines(tables), old_orders_df, "left")
        .groupBy("dish_id")
        .agg(count_if(col("is_old").isNull()).alias("units"))
    )
    dish_units_df = (
        sales.dishes(tables).join(units_df, "dish_id", "left").fillna(1, "units")
    )
    return _get_lowest_sales_suppliers(tables, dish_units_df, k)


def lowest_sales_suppliers_intent(
    spark: SparkSession, source: Source, as_of: date = AS_OF, k: int = 5
) -> DataFrame:
    """Return the bottom ``k`` suppliers by dish sales since a month before ``as_of``, even if 0."""
    tables = open_tables(spark, source)
    recent_df = sales.orders(tables).where(
        col("ordered_at") >= calendar.months_before(as_of, 1)
    )
    lines_df = sales.join_filtered_orders(
        tables, sales.get_dish_lines(tables), recent_df[["order_id"]], "left_semi"
    )
    return _get_lowest_sales_suppliers(
        tables,
        sales.dishes(tables).join(count_by(lines_df, "dish_id", "units"), "dish_id"),
        k,
    )


def _get_lowest_sales_suppliers(
    tables: Tables, dish_units_df: DataFrame, k: int
) -> DataFrame:
    """Return the bottom ``k`` suppliers by total sales.

    Suppliers missing from ``dish_units_df`` get sales of 0; those whose units sum to 0 are dropped.
    """
    totals_df = dish_units_df.groupBy("supplier_id").agg(
        F.sum(col("units") * col("cost")).alias("total_sales"),
        F.sum("units").alias("units"),
    )
    return (
        join_metrics(tables, "suppliers", totals_df, "left")
        .where(~col("units").eqNullSafe(0))
        .drop("units")
        .fillna(0, "total_sales")
        .orderBy("total_sales", "id")
        .limit(k)
    )

"""Segmentation reports for customers, suppliers and orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, when, zeroifnull

from dishlake.defaults import AS_OF
from dishlake.functions import calendar, means
from dishlake.operators.joins import skew_join
from dishlake.plans import sales
from dishlake.plans.entities import count_by, join_metrics
from dishlake.sources.tables import Source, Tables, open_tables


def classify_activity(order_count: Column) -> Column:
    """Classify last month's order count as ``active`` (over 5), ``average`` (2-5) or ``rare``."""
    return (
        when(order_count > 5, "active")
        .when(order_count >= 2, "average")
        .otherwise("rare")
    )


def user_activity_segments(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return every user with their ``orders_last_month`` and the resulting activity segment."""
    tables = open_tables(spark, source)
    recent_df = tables["delivery_orders"].where(
        col("ordered_at") >= calendar.months_before(as_of, 1)
    )
    return (
        join_metrics(
            tables, "users", count_by(recent_df, "user_id", "orders_last_month"), "left"
        )
        .fillna(0, "orders_last_month")
        .withColumn("user_category", classify_activity(col("orders_last_month")))
    )


def supplier_size_classes(
    spark: SparkSession, source: Source, low: int = 5, high: int = 15
) -> DataFrame:
    """Return every supplier with its size category, sorted by ascending dish count.

    The category is "low" below ``low`` dishes, "high" above ``high``, and "medium" otherwise.
    """
    tables = open_tables(spark, source)
    dish_count = col("dish_count")
    size_category = (
        when(dish_count < low, "low")
        .when(dish_count > high, "high")
        .otherwise("medium")
    )
    return (
        join_metrics(
            tables,
            "suppliers",
            count_by(tables["dishes"], "supplier_id", "dish_count"),
            "left",
        )
        .fillna(0, "dish_count")
        .withColumn("size_category", size_category)
        .orderBy("dish_count", "id")
    )


def order_dayparts(spark: SparkSession, source: Source) -> DataFrame:
    """Return every order with its daypart, sorted by ``ordered_at`` ascending with nulls last."""
    orders_df = open_tables(spark, source)["delivery_orders"]
    # Sorting by id too lets range partitioning split many equal or null timestamps across tasks.
    sorted_df = orders_df.orderBy(asc_nulls_last("ordered_at"), "id")
    return sorted_df.withColumn(
        "delivery_time_category", calendar.daypart("ordered_at")
    )


def frequent_high_value_users(
    spark: SparkSession, source: Source, orders: int = 3, amount: int = 1000
) -> DataFrame:
    """Return users with over ``orders`` non-empty orders and a mean line price above ``amount``.

    A line's price is the cost of its dish plus any commodity on the same line; lines without a dish
    are excluded from the mean. ``frequent_high_value_users_intent`` averages order totals instead.
    """
    tables = open_tables(spark, source)
    dish_lines_df = sales.get_dish_lines(tables)
    has_commodity = col("commodity_id").isNotNull()
    # Few lines reference both a dish and a commodity, and only those need the commodities join.
    commodity_costs_df = tables["commodities"].selectExpr(
        "id AS commodity_id", "cost AS extra_cost"
    )
    mixed_lines_df = skew_join(
        dish_lines_df.where(has_commodity),
        commodity_costs_df,
        "commodity_id",
        "left",
        spread_by="line_id",
    )
    dish_lines_df = dish_lines_df.where(~has_commodity).unionByName(
        mixed_lines_df, allowMissingColumns=True
    )
    line_price = col("cost") + zeroifnull("extra_cost")
    order_totals_df = (
        sales.join_dishes(
            tables,
            dish_lines_df,
            sales.dishes(tables).select("dish_id", "cost"),
            "left",
        )
        .unionByName(
            sales.lines(tables).where("dish_id IS NULL"), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(F.sum(line_price).alias("total"), count(line_price).alias("weight"))
    )
    return _filter_frequent_high_value_users(tables, order_totals_df, orders, amount)


def frequent_high_value_users_intent(
    spark: SparkSession, source: Source, orders: int = 3, amount: int = 1000
) -> DataFrame:
    """Return users with over ``orders`` non-empty orders and a mean total above ``amount``."""
    tables = open_tables(spark, source)
    order_totals_df = sales.compute_order_totals(tables).withColumn("weight", lit(1))
    return _filter_frequent_high_value_users(tables, order_totals_df, orders, amount)


def _filter_frequent_high_value_users(
    tables: Tables, order_totals_df: DataFrame, orders: int, amount: int
) -> DataFrame:
    """Filter users by order count and by mean value, computed as ``sum(total) / sum(weight)``."""
    mean = col("mean")
    user_metrics_df = (
        sales.orders(tables)
        .join(order_totals_df, "order_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("order_count"),
            means.exact_mean(F.sum("total"), F.sum("weight")).alias("mean"),
        )
        .where(
            (col("order_count") > orders)
            & means.mean_exceeds(mean, means.literal_mean(amount))
        )
        .select(
            "user_id", "order_count", means.mean_as_double(mean).alias("avg_order_sum")
        )
    )
    return join_metrics(tables, "users", user_metrics_df)

"""Supplier marts: scorecards and orders placed outside opening hours."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, count_if, when

from dishlake.defaults import AS_OF
from dishlake.functions import calendar, means
from dishlake.operators.joins import skew_join
from dishlake.operators.serial_ids import rank_descending
from dishlake.plans import sales
from dishlake.plans.items import union_items
from dishlake.sources.scratch import materialize
from dishlake.sources.tables import Source, open_tables


def supplier_scorecard(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute each supplier's menu size, mean item rating, sales, distinct customers and sales rank.

    A sale is a line of an existing order joined to an existing item, valued at the item's cost.
    """
    t = open_tables(spark, source)
    menu_metrics = (
        union_items(t, "supplier_id", "rating")
        .groupBy("supplier_id")
        .agg(
            count_if("is_dish").alias("dish_count"),
            count_if(~col("is_dish")).alias("commodity_count"),
            means.mean_as_double(means.mean_rating()).alias("avg_item_rating"),
        )
    )
    is_recent = col("ordered_at") >= calendar.months_before(as_of, 1)
    orders = sales.orders(t).select("order_id", "user_id", is_recent.alias("is_recent"))
    sales_metrics = (
        sales.aggregate_supplier_orders(t, orders)
        .groupBy("supplier_id")
        .agg(
            F.sum("units").alias("units_sold"),
            F.sum("worth").alias("total_sales"),
            F.sum(when(col("is_recent"), col("worth"))).alias("sales_last_month"),
            countDistinct("user_id").alias("customers"),
        )
    )
    scorecards = (
        t["suppliers"]
        .selectExpr("id AS supplier_id", "name")
        .join(menu_metrics, "supplier_id", "left")
        .join(sales_metrics, "supplier_id", "left")
        .fillna(0, ["dish_count", "commodity_count", *sales_metrics.columns[1:]])
    )
    return rank_descending(scorecards, "total_sales", "supplier_id", "sales_rank")


def orders_outside_opening_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Count each supplier's dated orders (``order_count``) and those placed while it was closed.

    An order counts for every supplier of its items. Opening hours that end before they start span
    midnight, and equal start and end times mean always open.
    """
    t = open_tables(spark, source)
    hours = t["suppliers"].selectExpr(
        "id AS supplier_id", "work_time_start", "work_time_end"
    )
    # Join the opening hours to the items, since there are far fewer items than orders.
    items = skew_join(
        union_items(t, "supplier_id"), hours, "supplier_id", spread_by="item_id"
    )
    order_suppliers = sales.join_lines_to_items(t, materialize(items, "items")).select(
        "order_id", *hours.columns
    )
    dated_orders = sales.orders(t).where(col("ordered_at").isNotNull())
    order_times = dated_orders.select(
        "order_id", calendar.second_of_day("ordered_at").alias("second")
    )

    opens_at = col("work_time_start")
    closes_at = col("work_time_end")
    order_time = col("second")
    before_open = order_time < opens_at
    after_close = order_time >= closes_at
    is_closed = when(opens_at < closes_at, before_open | after_close).otherwise(
        before_open & after_close
    )
    counts = (
        sales.join_orders(
            t, order_suppliers.distinct(), order_times, spread_by="supplier_id"
        )
        .groupBy("supplier_id")
        .agg(
            count("*").alias("order_count"), count_if(is_closed).alias("closed_orders")
        )
    )
    return hours.select("supplier_id").join(counts, "supplier_id", "left").fillna(0)

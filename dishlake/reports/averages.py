"""Reports on averages: orders per month, lines per order and dishes per supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, zeroifnull

from dishlake.functions.calendar import month_start
from dishlake.plans import sales
from dishlake.plans.entities import count_by
from dishlake.sources.tables import Source, open_tables


def avg_monthly_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean monthly order count per ``user_id``, over months with at least one order.

    Orders with a null user form one group. Within a group, orders with a null ``ordered_at``
    count as one additional month.
    """
    orders = open_tables(spark, source)["delivery_orders"]
    monthly_counts = orders.groupBy("user_id", month_start("ordered_at")).count()
    return monthly_counts.groupBy("user_id").agg(
        avg("count").alias("avg_monthly_orders")
    )


def avg_lines_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean number of lines per order, including empty orders, as a single row."""
    t = open_tables(spark, source)
    line_counts = sales.orders(t).join(
        count_by(sales.lines(t), "order_id", "lines"), "order_id", "left"
    )
    return line_counts.agg(avg(zeroifnull("lines")).alias("avg_positions_per_order"))


def avg_dishes_per_supplier(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean dish count among suppliers that have dishes, as a single row."""
    dish_counts = count_by(
        open_tables(spark, source)["dishes"], "supplier_id", "dishes"
    )
    return dish_counts.agg(avg("dishes").alias("avg_dishes_per_supplier"))

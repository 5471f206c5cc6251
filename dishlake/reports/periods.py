"""Order reports by time period: the last month, a date range, a calendar month or a year.

Orders of any status are included. Orders with a null ``ordered_at`` are excluded from all periods.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, desc, expr

from dishlake.defaults import AS_OF, YEAR
from dishlake.functions import calendar
from dishlake.operators.joins import skew_join, prefilter_by_keys
from dishlake.plans import sales
from dishlake.plans.entities import count_by, format_table, join_metrics
from dishlake.plans.payments import get_payment_outcomes
from dishlake.sources.tables import Source, Tables, open_tables

MARCH_FIRST = date(YEAR, 3, 1)
MARCH_LAST = date(YEAR, 3, 31)


def recent_orders(
    spark: SparkSession, source: Source, as_of: date = AS_OF, months: int = 1
) -> DataFrame:
    """Return orders since ``months`` before ``as_of`` with payment and courier, newest first."""
    t = open_tables(spark, source)
    orders = t["delivery_orders"]
    recent_df = orders.where(col("ordered_at") >= calendar.months_before(as_of, months))
    couriers = format_table(t, "couriers").selectExpr(
        "id AS courier_id", "name AS courier_name", "rating AS courier_rating"
    )
    payments = prefilter_by_keys(get_payment_outcomes(t), recent_df, "payment_id")
    orders_with_payment = skew_join(
        recent_df, payments, "payment_id", "left", spread_by="id"
    )
    detail_cols = ("payment_method", "payment_status", "courier_name", "courier_rating")
    return (
        skew_join(
            orders_with_payment,
            couriers,
            "courier_id",
            "left",
            spread_by="id",
            key_source=recent_df,
        )
        .select(*orders.columns, *detail_cols)
        .orderBy(desc("ordered_at"), "id")
    )


def courier_orders_in_month(
    spark: SparkSession, source: Source, year: int = YEAR, month: int = 3
) -> DataFrame:
    """Return couriers who had orders in a calendar month, with their ``total_orders``."""
    t = open_tables(spark, source)
    orders = t["delivery_orders"].where(calendar.in_month("ordered_at", year, month))
    return join_metrics(t, "couriers", count_by(orders, "courier_id", "total_orders"))


def dishes_ordered_between(
    spark: SparkSession,
    source: Source,
    start: date = MARCH_FIRST,
    end: date = MARCH_LAST,
) -> DataFrame:
    """Return one row per dish line ordered from 00:00 on ``start`` to 00:00 on ``end``, inclusive.

    This excludes nearly all of the ``end`` date; ``dishes_ordered_between_intent`` includes it.
    """
    period_filter = col("ordered_at").between(
        calendar.timestamp_literal(start), calendar.timestamp_literal(end)
    )
    return _get_dishes_ordered_in_period(open_tables(spark, source), period_filter)


def dishes_ordered_between_intent(
    spark: SparkSession,
    source: Source,
    start: date = MARCH_FIRST,
    end: date = MARCH_LAST,
) -> DataFrame:
    """Return one row per dish line ordered from ``start`` to ``end``, including both full days."""
    period_filter = calendar.in_range(
        "ordered_at", calendar.timestamp_literal(start), calendar.days_before(end, -1)
    )
    return _get_dishes_ordered_in_period(open_tables(spark, source), period_filter)


def _get_dishes_ordered_in_period(t: Tables, period_filter: Column) -> DataFrame:
    detail_cols = ("order_time", "order_status", "source_address", "target_address")
    orders = (
        sales.orders(t)
        .where(period_filter)
        .withColumnsRenamed({"ordered_at": "order_time", "status": "order_status"})
        .select("order_id", *detail_cols)
    )
    dishes = format_table(t, "dishes")
    period_lines = sales.join_filtered_orders(t, sales.get_dish_lines(t), orders)
    enriched_lines = sales.join_dishes(
        t, period_lines, dishes.withColumn("dish_id", col("id"))
    )
    return enriched_lines.select(*dishes.columns, *detail_cols)


def user_orders_by_month(
    spark: SparkSession, source: Source, year: int = YEAR
) -> DataFrame:
    """Return each user's ``orders_count`` for every month of the year in which they ordered."""
    t = open_tables(spark, source)
    monthly_counts = (
        _get_orders_with_month(t, year)
        .groupBy(col("user_id").alias("id"), "month")
        .agg(count("*").alias("orders_count"))
    )
    return (
        t["users"]
        .select("id", "name", "surname")
        .join(monthly_counts, "id")
        .orderBy("id", "month")
    )


def users_active_every_month(
    spark: SparkSession, source: Source, year: int = YEAR
) -> DataFrame:
    """Return users who ordered in all twelve months of the year."""
    t = open_tables(spark, source)
    # A bitmask of months needs one shuffle, whereas a distinct count needs two.
    month_count = bit_count(bit_or(expr("shiftleft(1, month(ordered_at))"))).alias(
        "months"
    )
    active_months = _get_orders_with_month(t, year).groupBy("user_id").agg(month_count)
    return join_metrics(
        t, "users", active_months.where(col("months") == 12), "left_semi"
    )


def supplier_peak_month(
    spark: SparkSession, source: Source, year: int = YEAR
) -> DataFrame:
    """Return each supplier's month with the most dish lines (``order_count``), keeping ties."""
    return _get_peak_months(open_tables(spark, source), year, F.sum("units"))


def supplier_peak_month_intent(
    spark: SparkSession, source: Source, year: int = YEAR
) -> DataFrame:
    """Return each supplier's month with the most distinct orders for its dishes, keeping ties."""
    return _get_peak_months(open_tables(spark, source), year, count("*"))


def _get_orders_with_month(t: Tables, year: int) -> DataFrame:
    orders = sales.orders(t).where(calendar.in_year("ordered_at", year))
    return orders.withColumn("month", calendar.month_start("ordered_at"))


def _get_peak_months(t: Tables, year: int, agg_expr: Column) -> DataFrame:
    """Return each supplier's peak months by ``agg_expr``.

    ``agg_expr`` aggregates over one row per order and supplier, each with a ``units`` column.
    """
    supplier_orders = (
        sales.dish_lines(t, "supplier_id")
        .groupBy("order_id", "supplier_id")
        .agg(count("*").alias("units"))
    )
    order_months = _get_orders_with_month(t, year).select("order_id", "month")
    monthly_counts = (
        sales.join_filtered_orders(
            t, supplier_orders, order_months, spread_by="supplier_id"
        )
        .groupBy("supplier_id", "month")
        .agg(agg_expr.alias("order_count"))
    )
    # Each supplier has at most twelve rows here regardless of sales, so the window cannot be skewed.
    max_count = F.max("order_count").over(Window.partitionBy("supplier_id"))
    peak_months = (
        monthly_counts.withColumn("highest", max_count)
        .where("order_count = highest")
        .drop("highest")
    )
    return join_metrics(t, "suppliers", peak_months)

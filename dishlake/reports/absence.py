"""Anti-join reports: dishes with no orders, and customers who never bought a dish or used a card.

Each report can be computed with an anti join, a set difference or a count (``method``).
All three return the same rows, so one can be used to cross-check another.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from dishlake.defaults import AS_OF
from dishlake.functions.calendar import days_before
from dishlake.operators.absence import AntiJoinMethod, exclude_matches
from dishlake.operators.joins import skew_join, prefilter_by_keys
from dishlake.plans import sales
from dishlake.plans.entities import format_table
from dishlake.sources.tables import Source, Tables, open_tables


def unordered_dishes(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    supplier_id: int = 1,
    days: int = 7,
) -> DataFrame:
    """Return a supplier's dishes not ordered in the last ``days``, with an ``as_written`` flag.

    The equivalent SQL ``NOT IN`` query returns no rows if any recent line has a null ``dish_id``.
    The flag is false on all rows in that case, so filtering on it reproduces the SQL result.
    """
    t = open_tables(spark, source)
    null_dish_lines = sales.lines(t).where(col("dish_id").isNull())
    null_dish_count = (
        _filter_recent_lines(t, null_dish_lines, as_of, days).agg(count("*")).scalar()
    )
    dishes = unordered_dishes_intent(spark, t, as_of, supplier_id, days)
    return dishes.withColumn("as_written", null_dish_count == 0)


def unordered_dishes_intent(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    supplier_id: int = 1,
    days: int = 7,
    method: AntiJoinMethod = "anti",
) -> DataFrame:
    """Return a supplier's dishes not ordered since ``days`` before ``as_of``."""
    t = open_tables(spark, source)
    menu = format_table(t, "dishes").where(col("supplier_id") == supplier_id)
    lines = prefilter_by_keys(
        sales.get_dish_lines(t), menu.selectExpr("id AS dish_id"), "dish_id"
    )
    return exclude_matches(
        menu, _filter_recent_lines(t, lines, as_of, days).select("dish_id"), method
    )


def unordered_dishes_except(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    supplier_id: int = 1,
    days: int = 7,
) -> DataFrame:
    """Return a supplier's dishes with no recent orders, using a set difference."""
    return unordered_dishes_intent(spark, source, as_of, supplier_id, days, "except")


def unordered_dishes_count(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    supplier_id: int = 1,
    days: int = 7,
) -> DataFrame:
    """Return a supplier's dishes whose count of recent order lines is 0."""
    return unordered_dishes_intent(spark, source, as_of, supplier_id, days, "count")


def _filter_recent_lines(
    t: Tables, lines: DataFrame, as_of: date, days: int
) -> DataFrame:
    orders = sales.orders(t).where(col("ordered_at") >= days_before(as_of, days))
    return sales.join_filtered_orders(t, lines, orders.select("order_id"), "left_semi")


def users_without_dish_orders(
    spark: SparkSession, source: Source, method: AntiJoinMethod = "anti"
) -> DataFrame:
    """Return users who never ordered an existing dish, including users with no orders."""
    t = open_tables(spark, source)
    buyers = sales.dish_buyers(t).select("user_id")
    return exclude_matches(t["users"], buyers, method)


def users_without_dish_orders_except(spark: SparkSession, source: Source) -> DataFrame:
    """Return users who never ordered a dish, using a set difference."""
    return users_without_dish_orders(spark, source, "except")


def users_without_dish_orders_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return users whose count of orders containing a dish is 0."""
    return users_without_dish_orders(spark, source, "count")


def users_never_paid_by_card(
    spark: SparkSession, source: Source, method: AntiJoinMethod = "anti"
) -> DataFrame:
    """Return users with no order whose payment, failed or not, references a saved card."""
    return _get_users_without_payment_type(
        open_tables(spark, source), col("card_id").isNotNull(), method
    )


def users_never_paid_by_card_intent(
    spark: SparkSession, source: Source, method: AntiJoinMethod = "anti"
) -> DataFrame:
    """Return users who never paid online with a saved card or by card on delivery."""
    is_card_payment = col("card_id").isNotNull() | (col("payment_method") == "card")
    return _get_users_without_payment_type(
        open_tables(spark, source), is_card_payment, method
    )


def users_never_paid_by_card_except(spark: SparkSession, source: Source) -> DataFrame:
    """Return users who never paid with a saved card, using a set difference."""
    return users_never_paid_by_card(spark, source, "except")


def users_never_paid_by_card_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return users whose count of orders paid with a saved card is 0."""
    return users_never_paid_by_card(spark, source, "count")


def _get_users_without_payment_type(
    t: Tables, payment_filter: Column, method: AntiJoinMethod
) -> DataFrame:
    payments = t["payments"].where(payment_filter).select(col("id").alias("payment_id"))
    matched_orders = skew_join(
        sales.orders(t), payments, "payment_id", "left_semi", spread_by="order_id"
    )
    return exclude_matches(t["users"], matched_orders.select("user_id"), method)

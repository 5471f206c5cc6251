"""Reports on customers' saved addresses and cards. Counts include duplicate saved values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, lit

from dishlake.plans import sales
from dishlake.plans.entities import count_by, join_metrics
from dishlake.sources.tables import Source, Tables, open_tables


def users_with_addresses_and_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Return users who saved an address and a card, with ``address_count`` and ``card_count``."""
    tables = open_tables(spark, source)
    address_counts_df = count_by(tables["user_addresses"], "user_id", "address_count")
    card_counts_df = count_by(tables["user_cards"], "user_id", "card_count")
    return join_metrics(
        tables, "users", address_counts_df.join(card_counts_df, "user_id")
    )


def users_many_addresses_no_cards(
    spark: SparkSession, source: Source, more_than: int = 3
) -> DataFrame:
    """Return users with no saved card and an ``address_count`` above ``more_than``."""
    tables = open_tables(spark, source)
    users_without_cards_df = (
        count_by(tables["user_addresses"], "user_id", "address_count")
        .where(col("address_count") > more_than)
        .join(tables["user_cards"].select("user_id").distinct(), "user_id", "left_anti")
    )
    return join_metrics(tables, "users", users_without_cards_df)


def users_with_unused_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return users with at least one saved address that they never used as a delivery address."""
    tables = open_tables(spark, source)
    return join_metrics(
        tables,
        "users",
        _summarize_address_usage(tables).where(~col("all_used")),
        "left_semi",
    )


def users_with_unused_addresses_intent(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return users who have saved addresses but never used any of them as a delivery address."""
    tables = open_tables(spark, source)
    return join_metrics(
        tables,
        "users",
        _summarize_address_usage(tables).where(~col("any_used")),
        "left_semi",
    )


def _summarize_address_usage(tables: Tables) -> DataFrame:
    """For each user with saved addresses, flag whether their orders used all or any of them.

    Aggregating the union of saved and delivery addresses avoids a join, and map-side aggregation
    collapses duplicates no matter how often a customer orders to the same address.
    """
    saved_df = tables["user_addresses"].select(
        "user_id", "address", lit(True).alias("is_saved")
    )
    delivery_df = sales.delivery_addresses(tables).select(
        "user_id", "target_address", lit(False)
    )
    return (
        saved_df.union(delivery_df)
        .groupBy("user_id", "address")
        .agg(
            bool_or("is_saved").alias("saved"), bool_or(~col("is_saved")).alias("used")
        )
        .where("saved")
        .groupBy("user_id")
        .agg(bool_and("used").alias("all_used"), bool_or("used").alias("any_used"))
    )

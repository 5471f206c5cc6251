"""Customer marts: user profiles, cohort retention and linked accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from dishlake.defaults import AS_OF
from dishlake.functions import calendar
from dishlake.operators.components import connected_components
from dishlake.operators.joins import skew_join
from dishlake.operators.unions import union_with_label
from dishlake.plans import sales
from dishlake.plans.entities import count_by
from dishlake.reports.segments import classify_activity
from dishlake.sources.scratch import materialize
from dishlake.sources.table_set import overwrite_table
from dishlake.sources.tables import Source, Tables, open_tables


def user_profiles(
    spark: SparkSession, source: Source, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write each user's address and card counts, activity, spend, favourite supplier and segment.

    The favourite supplier has the most dish lines in the user's orders; ties go to the lowest id.
    All inputs are pre-aggregated by user, so the joins need no additional shuffle.
    """
    t = open_tables(spark, source)
    activity = (
        t["delivery_orders"]
        .groupBy("user_id")
        .agg(
            count("*").alias("order_count"),
            F.min("ordered_at").alias("first_order_at"),
            F.max("ordered_at").alias("last_order_at"),
            countDistinct(calendar.month_start("ordered_at")).alias("active_months"),
            countDistinct("target_address").alias("delivery_addresses"),
            count_if(col("ordered_at") >= calendar.months_before(as_of, 1)).alias(
                "recent_orders"
            ),
        )
    )
    profiles = _get_user_ids(t)
    for user_metrics in (
        count_by(t["user_addresses"], "user_id", "address_count"),
        count_by(t["user_cards"], "user_id", "card_count"),
        activity,
        _aggregate_purchases(t),
    ):
        profiles = profiles.join(user_metrics, "user_id", "left")

    def fill_zero(*names: str):
        return (zeroifnull(name).alias(name) for name in names)

    profiles = profiles.select(
        "user_id",
        *fill_zero("address_count", "card_count", "order_count", "total_spent"),
        *("first_order_at", "last_order_at"),
        *fill_zero("active_months", "delivery_addresses"),
        "favourite_supplier_id",
        classify_activity(zeroifnull("recent_orders")).alias("user_category"),
    )
    return overwrite_table(profiles, output, "user_profiles")


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and sales for each customer cohort.

    A user's cohort is the month of their first dated order. Every cohort has a row for each month
    up to the latest month with any order, including inactive months. ``retention`` is
    ``active_users / cohort_users``, and ``cumulative_sales`` includes the row's own month.
    """
    t = open_tables(spark, source)
    # Aggregate to one row per user and month so window partitions stay small even for heavy users.
    user_months = (
        sales.get_orders_with_totals(t)
        .where(col("ordered_at").isNotNull())
        .groupBy("user_id", calendar.first_of_month("ordered_at").alias("month"))
        .agg(count("*").alias("order_count"), F.sum("total").alias("sales"))
        .join(_get_user_ids(t), "user_id", "left_semi")
        .withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    )
    sums = (F.sum(name).alias(name) for name in ("order_count", "sales"))
    activity = user_months.groupBy("cohort", "month").agg(
        count("*").alias("active_users"), *sums
    )
    activity = materialize(activity, "cohorts")

    cohorts = activity.where("cohort = month").select(
        "cohort",
        col("active_users").alias("cohort_users"),
        activity.agg(F.max("month")).scalar().alias("last_month"),
    )
    month_range = expr("sequence(cohort, last_month, INTERVAL 1 MONTH)")
    cumulative_window = Window.partitionBy("cohort").orderBy("month")
    return (
        cohorts.select("*", posexplode(month_range).alias("months_since", "month"))
        .join(activity, ["cohort", "month"], "left")
        .fillna(0)
        .select(
            col("cohort").cast("timestamp_ntz").alias("cohort_month"),
            *("months_since", "cohort_users", "active_users"),
            (col("active_users") / col("cohort_users")).alias("retention"),
            *(
                "order_count",
                "sales",
                F.sum("sales").over(cumulative_window).alias("cumulative_sales"),
            ),
        )
    )


def linked_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user with their group's lowest user id (``group_id``) and size.

    A group contains all users linked, directly or transitively, by a shared saved address or card
    number. Spaces in card numbers are ignored, and empty values never match.
    """
    t = open_tables(spark, source)
    users = _get_user_ids(t)
    match_keys = ["kind", "value"]
    addresses = t["user_addresses"].selectExpr("id", "user_id", "address AS value")
    cards = t["user_cards"].selectExpr(
        "id", "user_id", "replace(card_number, ' ', '') AS value"
    )
    identifiers = union_with_label({"address": addresses, "card": cards}, "kind").where(
        col("value") != ""
    )
    valid_identifiers = skew_join(
        identifiers, users, "user_id", "left_semi", spread_by="id"
    )

    # Link all users sharing a value to their lowest id, connecting them without pairwise edges.
    hubs = valid_identifiers.groupBy(*match_keys).agg(
        F.min("user_id").alias("b"), F.max("user_id").alias("last")
    )
    shared_values = hubs.where("b < last").drop("last")
    edges = skew_join(
        valid_identifiers,
        shared_values,
        match_keys,
        spread_by="id",
        key_source=identifiers,
    )
    components = connected_components(edges.selectExpr("user_id AS a", "b"))

    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    user_groups = skew_join(components, groups, "component", spread_by="node")
    return users.join(
        user_groups.withColumnRenamed("node", "user_id"), "user_id", "left"
    ).select(
        "user_id",
        coalesce("group_id", "user_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _get_user_ids(t: Tables) -> DataFrame:
    return t["users"].selectExpr("id AS user_id")


def _aggregate_purchases(t: Tables) -> DataFrame:
    orders = sales.orders(t).select("order_id", "user_id")
    sort_key = struct(-col("dish_lines"), "supplier_id")
    favourite = F.min(when(col("dish_lines") > 0, sort_key))["supplier_id"]
    return (
        sales.aggregate_supplier_orders(t, orders)
        .groupBy("user_id", "supplier_id")
        .agg(F.sum("worth").alias("spent"), F.sum("dish_units").alias("dish_lines"))
        .groupBy("user_id")
        .agg(
            F.sum("spent").alias("total_spent"),
            favourite.alias("favourite_supplier_id"),
        )
    )

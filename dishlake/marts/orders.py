"""Order marts: the order fact table and payment reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    countDistinct,
    count_if,
    explode,
    lit,
    when,
    zeroifnull,
)

from dishlake.functions import calendar
from dishlake.operators.joins import skew_join
from dishlake.operators.partitions import bounded_tasks
from dishlake.plans import sales
from dishlake.plans.entities import count_by
from dishlake.plans.items import union_items
from dishlake.plans.payments import get_payment_outcomes
from dishlake.sources.scratch import materialize
from dishlake.sources.table_set import overwrite_table
from dishlake.sources.tables import Source, open_tables


def order_facts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write one row per order with its daypart, payment, line counts, supplier count and total.

    The table is partitioned by month, so ``TableSet.read("order_facts", ["2024-03-01"])`` reads
    only the files for March. Orders without a timestamp go to the ``null`` partition.
    """
    t = open_tables(spark, source)
    has_cost = col("cost").isNotNull()
    agg_exprs = {
        "line_count": count_if("is_first"),
        "dish_lines": count_if(has_cost & col("is_dish")),
        "commodity_lines": count_if(has_cost & ~col("is_dish")),
        "supplier_count": countDistinct("supplier_id"),
        "total": F.sum("cost"),
    }
    order_metrics = (
        sales.join_lines_to_items(t, union_items(t, "supplier_id", "cost"), "left")
        .groupBy("order_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    facts = (
        skew_join(
            sales.orders(t),
            get_payment_outcomes(t),
            "payment_id",
            "left",
            spread_by="order_id",
        )
        .join(order_metrics, "order_id", "left")
        .select(
            *("order_id", "user_id", "ordered_at", "status"),
            calendar.month_start("ordered_at").alias("month"),
            calendar.daypart("ordered_at").alias("daypart"),
            *("payment_method", "payment_status"),
            *(zeroifnull(name).alias(name) for name in agg_exprs),
        )
    )
    return overwrite_table(
        facts, output, "order_facts", calendar.first_of_month("ordered_at")
    )


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per ``finding``, with the affected ``order_id`` and ``payment_id``.

    - ``unpaid_order``: the order's payment id is null or matches no payment.
    - ``shared_payment``: another order references the same payment.
    - ``delivered_but_failed``: the order was delivered although its payment failed.
    - ``foreign_card``: the order was paid with another user's card.
    - ``unclaimed_payment``: no order references this successful payment.
    """
    t = open_tables(spark, source)
    orders = sales.orders(t)
    payments = t["payments"].selectExpr(
        "id AS payment_id", "card_id", "status AS payment_status"
    )
    order_counts = count_by(orders, "payment_id", "claims")
    card_owners = t["user_cards"].selectExpr("id AS card_id", "user_id AS owner_id")
    payments_with_owner = skew_join(
        payments, card_owners, "card_id", "left", spread_by="payment_id"
    )

    checks = {
        "unpaid_order": col("claims").isNull(),
        "shared_payment": col("claims") > 1,
        "delivered_but_failed": F.expr(
            "status = 'delivered' AND payment_status = 'failed'"
        ),
        "foreign_card": col("owner_id") != col("user_id"),
    }
    finding = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    order_findings = (
        skew_join(
            orders,
            payments_with_owner.join(order_counts, "payment_id"),
            "payment_id",
            "left",
            spread_by="order_id",
        )
        .select(finding.alias("finding"), "order_id", "payment_id")
        .where(col("finding").isNotNull())
    )
    unmatched_payments = (
        payments.where(col("payment_status") == "successful")
        .join(order_counts, "payment_id", "left_anti")
        .select(lit("unclaimed_payment").alias("finding"), "payment_id")
    )
    mismatches = order_findings.unionByName(
        unmatched_payments, allowMissingColumns=True
    )
    with bounded_tasks(spark, orders.count() + payments.count() + card_owners.count()):
        return materialize(mismatches, "mismatches")

"""Discount marts: parsed terms, sales coverage and discounted order totals."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, when

from dishlake.functions.evaluation import pushdown_barrier
from dishlake.functions.json_text import get_member, parse_object_members
from dishlake.functions.value_forms import parse_value
from dishlake.operators.joins import skew_join
from dishlake.plans import sales
from dishlake.plans.entities import count_by
from dishlake.plans.items import (
    ITEM_KEY,
    union_items,
    unpivot_item_keys,
    get_item_links,
)
from dishlake.schema import FieldType
from dishlake.sources.scratch import materialize
from dishlake.sources.tables import Source, Tables, open_tables

# Required JSON keys for each discount type. "must_by" matches the spelling in the stored data.
TERMS_BY_TYPE = {
    "percentage": ("percentage",),
    "const": ("value",),
    "extra_for_free": ("must_by", "get_for_free"),
}


def discount_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Parse discount terms into columns, flagging discounts with all required terms as ``complete``.

    A term is parsed only if it is a top-level 32-bit JSON integer; otherwise it is null.
    """
    discounts = open_tables(spark, source)["discounts"]
    parsed = discounts.withColumn(
        "members",
        pushdown_barrier(parse_object_members(col("terms"), keep_quotes=True)),
    )
    term_cols = (
        parse_value(get_member(col("members"), key), FieldType.INT).alias(key)
        for keys in TERMS_BY_TYPE.values()
        for key in keys
    )
    completeness_checks = (
        reduce(
            and_,
            (col(key).isNotNull() for key in keys),
            col("discount_type") == discount_type,
        )
        for discount_type, keys in TERMS_BY_TYPE.items()
    )
    typed = parsed.select("id", "discount_type", "active", *term_cols)
    return typed.withColumn("complete", reduce(or_, completeness_checks))


def active_discount_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Compute item coverage and order usage for each active discount.

    ``item_count``, ``units`` and ``sales`` cover its distinct existing target items and all their
    sales. ``orders_using`` counts the orders that reference the discount, and ``orders_on_target``
    counts those that also contain a target item.
    """
    t = open_tables(spark, source)
    active_discounts = t["discounts"].where("active").selectExpr("id AS discount_id")
    targets = _get_priced_targets(t)
    coverage = (
        skew_join(
            targets, _aggregate_units_sold(t), ITEM_KEY, "left", spread_by="discount_id"
        )
        .groupBy("discount_id")
        .agg(
            count("*").alias("item_count"),
            F.sum("units").alias("units"),
            F.sum(col("units") * col("cost")).alias("sales"),
        )
    )
    eligible_orders = (
        _get_discounted_sales(t, targets).select("discount_id", "order_id").distinct()
    )
    return (
        active_discounts.join(coverage, "discount_id", "left")
        .join(
            count_by(t["delivery_orders"], "discount_id", "orders_using"),
            "discount_id",
            "left",
        )
        .join(
            count_by(eligible_orders, "discount_id", "orders_on_target"),
            "discount_id",
            "left",
        )
        .fillna(0)
    )


def discounted_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each order's ``list_total``, ``discount_amount`` and net ``total``.

    A discount applies to the order's units of its target items, which sum to ``eligible_total``:

    - ``percentage`` deducts that percentage of the eligible total, rounded down;
    - ``const`` deducts a fixed value, once per order;
    - ``extra_for_free`` waives, per item, up to ``get_for_free`` units after every
      ``must_by`` paid units.

    The amount is clamped between zero and the eligible total. Unknown discounts and incomplete
    terms yield no discount. A discount that is no longer active still applies to the orders that
    reference it.
    """
    t = open_tables(spark, source)
    terms = discount_terms(spark, t).withColumnRenamed("id", "discount_id")
    item_units = (
        _get_discounted_sales(t, _get_priced_targets(t))
        .groupBy("order_id", "discount_id", *ITEM_KEY, "cost")
        .agg(count("*").alias("units"))
    )
    discounted_orders = t["delivery_orders"].where(col("discount_id").isNotNull())
    discount_type = col("discount_type")
    eligible_total = col("eligible_total")
    amount = (
        when(~col("complete"), 0)
        .when(
            discount_type == "percentage",
            expr("eligible_total * least(percentage, 100) DIV 100"),
        )
        .when(discount_type == "const", col("value"))
        .otherwise(col("waived"))
    )
    order_discounts = (
        skew_join(
            item_units,
            terms,
            "discount_id",
            spread_by="order_id",
            key_source=discounted_orders,
        )
        .groupBy("order_id", "discount_type", "complete", "percentage", "value")
        .agg(
            F.sum(col("units") * col("cost")).alias("eligible_total"),
            F.sum(_free_units() * col("cost")).alias("waived"),
        )
        .withColumn("discount_amount", greatest(least(amount, eligible_total), lit(0)))
    )
    return (
        sales.get_orders_with_totals(t)
        .join(order_discounts, "order_id", "left")
        .fillna(0, ["eligible_total", "discount_amount"])
        .selectExpr(
            *("order_id", "discount_id", "total AS list_total", "eligible_total"),
            *("discount_amount", "total - discount_amount AS total"),
        )
    )


def _free_units() -> Column:
    bundle_size = "(BIGINT(must_by) + get_for_free)"
    free_units = expr(
        f"units DIV {bundle_size} * get_for_free + greatest(units % {bundle_size} - must_by, 0)"
    )
    return when((col("must_by") > 0) & (col("get_for_free") > 0), free_units).otherwise(
        0
    )


def _get_priced_targets(t: Tables) -> DataFrame:
    """Return each discount's distinct existing target items with their ``cost``."""
    links = get_item_links(t["discount_to_targets"], "discount_id")
    priced_targets = skew_join(
        links, union_items(t, "cost"), ITEM_KEY, spread_by="discount_id"
    )
    return materialize(priced_targets, "targets")


def _aggregate_units_sold(t: Tables) -> DataFrame:
    """Count the ``units`` sold per item across the lines of existing orders.

    Aggregating before the join to discounts avoids fan-out for items that many discounts target.
    Orphaned order ids are rare, so they can be excluded without shuffling the lines.
    """
    referenced_ids = sales.lines(t).select("order_id").distinct()
    orphan_ids = materialize(
        referenced_ids.join(sales.orders(t), "order_id", "left_anti"), "unknown"
    )
    valid_lines = sales.join_orders(t, sales.lines(t), orphan_ids, "left_anti")
    return (
        unpivot_item_keys(valid_lines).groupBy(*ITEM_KEY).agg(count("*").alias("units"))
    )


def _get_discounted_sales(t: Tables, targets: DataFrame) -> DataFrame:
    """Return the sales whose item is a target of their order's discount."""
    orders = (
        sales.orders(t)
        .select("order_id", "discount_id")
        .where("discount_id IS NOT NULL")
    )
    line_items = unpivot_item_keys(
        materialize(sales.join_filtered_orders(t, sales.lines(t), orders), "lines")
    )
    return skew_join(
        line_items, targets, [*ITEM_KEY, "discount_id"], spread_by="line_id"
    )

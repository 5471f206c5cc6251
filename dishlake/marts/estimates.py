"""Approximate metrics, computed in bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from dishlake.functions.calendar import month_start
from dishlake.plans import sales
from dishlake.sources.tables import Source, open_tables

# A sketch keeps 2^13 hashes: counts up to that are exact, larger ones have a 1.1% standard error.
SKETCH_LG_NOM_ENTRIES = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_supplier_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each supplier's distinct ``customers`` per month and over all time (null month).

    Theta sketches are mergeable, so the all-time estimate is the union of the monthly sketches.
    Even a supplier with a third of all sales shuffles only one small sketch per task and month.
    """
    t = open_tables(spark, source)
    orders = (
        sales.orders(t)
        .where("user_id IS NOT NULL AND ordered_at IS NOT NULL")
        .select("order_id", "user_id", month_start("ordered_at").alias("month"))
    )
    return (
        sales.aggregate_supplier_orders(t, orders)
        .groupBy("supplier_id", "month")
        .agg(theta_sketch_agg("user_id", SKETCH_LG_NOM_ENTRIES).alias("sketch"))
        .withColumn("month", explode(array("month", lit(None))))
        .groupBy("supplier_id", "month")
        .agg(
            theta_sketch_estimate(
                theta_union_agg("sketch", SKETCH_LG_NOM_ENTRIES)
            ).alias("customers")
        )
    )


def approx_order_total_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each month's exact ``order_count`` and approximate p50, p90 and p99 order totals."""
    orders = sales.get_orders_with_totals(open_tables(spark, source)).where(
        "ordered_at IS NOT NULL"
    )
    quantiles = percentile_approx("total", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return orders.groupBy(month_start("ordered_at").alias("month")).agg(
        count("*").alias("order_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_popular_dishes(
    spark: SparkSession, source: Source, percent: int = 1
) -> DataFrame:
    """Return the dish names that appear on at least ``percent`` of all dish lines, across suppliers.

    The counts happen to be exact: aggregating per dish on the map side and then joining the names
    is cheaper than joining a name to every line to feed a sketch.
    """
    t = open_tables(spark, source)
    name_counts = (
        sales.dishes(t)
        .join(sales.units_per_dish(t), "dish_id")
        .groupBy("name")
        .agg(F.sum("units").alias("line_count"))
    )
    with_total = name_counts.withColumn(
        "all_dish_lines", name_counts.agg(F.sum("line_count")).scalar()
    )
    return with_total.where(col("line_count") * 100 >= col("all_dish_lines") * percent)

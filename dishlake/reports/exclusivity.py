"""Exclusivity reports: customers with a single supplier or address, and single-supplier dishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from dishlake.plans import sales
from dishlake.plans.entities import join_metrics
from dishlake.sources.tables import Source, open_tables


def single_supplier_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return users who ordered dishes from exactly one supplier. Commodities are ignored."""
    t = open_tables(spark, source)
    buyers = sales.dish_buyers(t)
    return join_metrics(
        t, "users", _filter_single_supplier(buyers, "user_id", "lowest", "highest")
    )


def exclusive_dishes(spark: SparkSession, source: Source) -> DataFrame:
    """Return dish names offered by exactly one supplier."""
    dishes = open_tables(spark, source)["dishes"]
    return _filter_single_supplier(dishes, "name", "supplier_id", "supplier_id")


def single_address_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return users with exactly one distinct delivery address. Null addresses are ignored."""
    t = open_tables(spark, source)
    address_count = count("target_address").alias("delivery_addresses")
    counts_by_user = sales.delivery_addresses(t).groupBy("user_id").agg(address_count)
    return join_metrics(
        t, "users", counts_by_user.where(col("delivery_addresses") == 1)
    )


def _filter_single_supplier(
    df: DataFrame, key: str, min_col: str, max_col: str
) -> DataFrame:
    """Keep keys with one supplier, comparing min and max supplier id to avoid a distinct count."""
    flagged_df = df.groupBy(key).agg((F.min(min_col) == F.max(max_col)).alias("single"))
    return flagged_df.where("single").select(
        key, lit(1).cast("long").alias("supplier_count")
    )

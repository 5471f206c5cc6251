"""Lookup reports that filter rows by exact value or substring.

Search text is literal (``%`` and ``_`` are not wildcards) and is compared by code point.
All of these filters are pushed down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dishlake.operators.joins import skew_join, prefilter_by_keys
from dishlake.plans.entities import format_table, join_metrics
from dishlake.plans.payments import filter_failed_card_payments
from dishlake.plans.sales import orders
from dishlake.sources.tables import Source, open_tables


def suppliers_of_commodity(
    spark: SparkSession, source: Source, name: str = "Oat Drink 3.5%"
) -> DataFrame:
    """Return the distinct suppliers that sell a commodity with exactly this name."""
    t = open_tables(spark, source)
    supplier_ids = (
        t["commodities"].where(col("name") == name).select("supplier_id").distinct()
    )
    return join_metrics(t, "suppliers", supplier_ids, "left_semi")


def commodities_of_supplier(
    spark: SparkSession, source: Source, supplier_id: int = 1
) -> DataFrame:
    """Return all commodities of the given supplier."""
    t = open_tables(spark, source)
    return format_table(t, "commodities").where(col("supplier_id") == supplier_id)


def failed_card_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order whose payment failed on a known card, with card and payment details."""
    t = open_tables(spark, source)
    cards = t["user_cards"].withColumn("card_id", col("id"))
    failed_payments = filter_failed_card_payments(t["payments"])
    payments_with_card = skew_join(
        failed_payments, cards, "card_id", spread_by="payment_id"
    )
    candidate_orders = prefilter_by_keys(
        orders(t).select("order_id", "payment_id"), failed_payments, "payment_id"
    )
    return skew_join(
        candidate_orders,
        payments_with_card,
        "payment_id",
        spread_by="order_id",
        key_source=orders(t),
    ).select(
        *t["user_cards"].columns,
        col("paid_at").alias("payment_time"),
        col("status").alias("payment_status"),
        "order_id",
    )


def dishes_with_ingredient(
    spark: SparkSession, source: Source, text: str = "Smoked paprika"
) -> DataFrame:
    """Return dishes whose ingredients contain ``text`` as a substring."""
    t = open_tables(spark, source)
    return format_table(t, "dishes").where(col("ingredients").contains(text))


def suppliers_on_street(
    spark: SparkSession, source: Source, text: str = "Quillow Street"
) -> DataFrame:
    """Return suppliers whose address contains ``text`` as a substring."""
    t = open_tables(spark, source)
    return format_table(t, "suppliers").where(col("address").contains(text))


def users_by_surname_prefix(
    spark: SparkSession, source: Source, prefix: str = "\N{CYRILLIC CAPITAL LETTER A}"
) -> DataFrame:
    """Return users whose surname starts with ``prefix``."""
    return open_tables(spark, source)["users"].where(col("surname").startswith(prefix))

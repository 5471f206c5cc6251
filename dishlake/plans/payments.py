"""Payment query fragments shared by the order and card jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dishlake.sources.tables import Tables


def filter_failed_card_payments(payments: DataFrame) -> DataFrame:
    """Return failed payments with a non-null ``card_id``. Supports batch and streaming input."""
    failed_payments = payments.where(
        (col("status") == "failed") & col("card_id").isNotNull()
    )
    return failed_payments.withColumnRenamed("id", "payment_id")


def get_payment_outcomes(t: Tables) -> DataFrame:
    """Return ``payment_id``, ``payment_method`` and ``payment_status``, aliased to join to orders."""
    columns = ("id AS payment_id", "payment_method", "status AS payment_status")
    return t["payments"].selectExpr(*columns)

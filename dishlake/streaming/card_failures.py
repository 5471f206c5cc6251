"""Streaming jobs that join failed card payments to orders and detect bursts of failures."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from dishlake.operators.joins import skew_join, prefilter_by_keys
from dishlake.operators.runs import sessionize
from dishlake.operators.unions import union_with_label
from dishlake.plans.payments import filter_failed_card_payments
from dishlake.sources.export import ExportReader
from dishlake.sources.scratch import materialize
from dishlake.sources.table_set import open_output_tables
from dishlake.streaming.runner import (
    MicroBatch,
    Pace,
    get_or_init_setting,
    read_or_empty,
    run_stream,
)

FAILED_PAYMENTS = "failed_card_payments"
FAILURE_RUNS = "card_failure_runs"
ARRIVED_PAYMENTS = "arrived_payments"
WAITING_ORDERS = "waiting_orders"

_ORDER_SCHEMA = "order_id bigint, payment_id bigint"
_PAYMENT_SCHEMA = "payment_id bigint, card_id bigint, payment_time timestamp_ntz"


def stream_failed_card_payments(
    spark: SparkSession, export: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append each order whose payment failed on a known card to a table, and return the table.

    Either side may arrive arbitrarily late, so a stream-stream join could never evict its state.
    The state is kept in two tables instead. ``waiting_orders`` buffers an order until its payment
    arrives. ``arrived_payments`` holds the ids of all payments, with the card and time of those
    that failed, and a micro-batch reads only the id range that its orders reference.
    """
    source = ExportReader(spark, export)
    tables = open_output_tables(spark, output, FAILED_PAYMENTS)
    is_failed = col("status") == "failed"
    payments = source.stream("payments", pace.files_per_batch).select(
        col("id").alias("payment_id"),
        when(is_failed, col("card_id")).alias("card_id"),
        when(is_failed, col("paid_at")).alias("payment_time"),
    )
    orders = source.stream("delivery_orders", pace.files_per_batch).where(
        "payment_id IS NOT NULL"
    )
    events = orders.selectExpr("id AS order_id", "payment_id").unionByName(
        payments, True
    )
    card_owners = source.table("user_cards").selectExpr(
        "id AS card_id", "user_id AS card_user_id"
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        failures = _match_orders_to_payments(batch_df, batch).where(
            "card_id IS NOT NULL"
        )
        cards = prefilter_by_keys(card_owners, failures, "card_id")
        batch.append(
            FAILED_PAYMENTS, skew_join(failures, cards, "card_id", spread_by="order_id")
        )

    run_stream(events, tables, process_batch, pace)
    id_columns = (
        "order_id bigint, payment_id bigint, card_id bigint, card_user_id bigint"
    )
    return read_or_empty(
        tables, FAILED_PAYMENTS, f"{id_columns}, payment_time timestamp_ntz"
    )


def _match_orders_to_payments(events: DataFrame, batch: MicroBatch) -> DataFrame:
    """Return orders matched to a payment in this micro-batch, and buffer unmatched new orders."""
    new_orders = events.where("order_id IS NOT NULL").select("order_id", "payment_id")
    incoming = (
        events.where("order_id IS NULL")
        .drop("order_id")
        .sortWithinPartitions("payment_id")
    )
    new_payments = batch.append(ARRIVED_PAYMENTS, incoming)
    prior_payments = read_or_empty(batch.tables, ARRIVED_PAYMENTS, _PAYMENT_SCHEMA)
    payments = prefilter_by_keys(prior_payments, new_orders, "payment_id").unionByName(
        new_payments
    )
    pending = read_or_empty(batch.tables, WAITING_ORDERS, _ORDER_SCHEMA)

    def join_payments(
        orders_df: DataFrame, payments_df: DataFrame, how: str
    ) -> DataFrame:
        flagged = payments_df.withColumn("paid", lit(True))
        return skew_join(orders_df, flagged, "payment_id", how, spread_by="order_id")

    resolved = join_payments(
        prefilter_by_keys(pending, new_payments, "payment_id"), new_payments, "inner"
    )
    joined = materialize(
        union_with_label(
            {"woken": resolved, "new": join_payments(new_orders, payments, "left")},
            "was",
        )
    )

    def merge_pending(existing: DataFrame, changes: DataFrame) -> DataFrame:
        """Take the symmetric difference: remove changed orders that are pending, add the rest."""
        return (
            existing.unionByName(changes)
            .groupBy(*existing.columns)
            .count()
            .where("count = 1")
            .drop("count")
        )

    pending_changes = joined.where("was = 'woken' OR paid IS NULL").select(
        *pending.columns
    )
    batch.upsert_by_key(WAITING_ORDERS, pending_changes, "order_id", merge_pending)
    return joined.where("paid").drop("was", "paid")


def stream_card_failure_bursts(
    spark: SparkSession,
    export: str,
    output: str | None = None,
    pace: Pace = Pace(),
    gap: timedelta = timedelta(minutes=10),
    min_failures: int = 3,
) -> DataFrame:
    """Return bursts of at least ``min_failures`` on one card, each within ``gap`` of the previous.

    The table stores sessions of every length, because a late failure can extend a short session
    or merge two. A session window would drop such a failure once the watermark has passed it.
    """
    tables = open_output_tables(spark, output, FAILURE_RUNS)
    if get_or_init_setting(tables, "gap", gap.total_seconds()) != gap.total_seconds():
        raise ValueError(f"the runs in {tables.root} were built with another gap")
    failures = (
        filter_failed_card_payments(
            ExportReader(spark, export).stream("payments", pace.files_per_batch)
        )
        .where(col("paid_at").isNotNull())
        .selectExpr(
            "card_id", "paid_at AS first_at", "paid_at AS last_at", "1L AS events"
        )
    )

    def merge_sessions(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return sessionize(existing.unionByName(updates), "card_id", gap)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch.upsert_by_key(
            FAILURE_RUNS,
            sessionize(batch_df, "card_id", gap),
            "card_id",
            merge_sessions,
        )

    run_stream(failures, tables, process_batch, pace)
    schema = (
        "card_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, events bigint"
    )
    bursts = read_or_empty(tables, FAILURE_RUNS, schema).where(
        col("events") >= min_failures
    )
    return bursts.toDF("card_id", "first_failed_at", "last_failed_at", "failures")

"""Running totals of orders per courier and month and of spend per customer, including late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from dishlake.functions.calendar import first_of_month, month_start
from dishlake.operators.joins import prefilter_by_keys
from dishlake.plans.sales import compute_user_spend
from dishlake.sources.export import ExportReader
from dishlake.sources.scratch import materialize
from dishlake.sources.table_set import open_output_tables
from dishlake.sources.tables import open_tables
from dishlake.streaming.runner import MicroBatch, Pace, read_or_empty, run_stream

COURIER_MONTHS = "courier_monthly_orders"
USER_SPEND = "user_spend"


def stream_courier_monthly_orders(
    spark: SparkSession, export: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain and return a table of each known courier's ``total_orders`` per month.

    The state is one count per courier and month, not per order. There is no watermark, so a late
    order updates its month regardless of age, and only the updated months are rewritten.
    """
    source = ExportReader(spark, export)
    tables = open_output_tables(spark, output, COURIER_MONTHS)
    merge_keys = ["courier_id", "month"]
    counts = (
        source.stream("delivery_orders", pace.files_per_batch)
        .where("courier_id IS NOT NULL AND ordered_at IS NOT NULL")
        .groupBy("courier_id", month_start("ordered_at").alias("month"))
        .agg(count("*").alias("total_orders"))
    )
    courier_names = source.table("couriers").selectExpr(
        "id AS courier_id", "name AS courier_name"
    )

    def upsert_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(updates, merge_keys, "left_anti").unionByName(updates)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # Materialize first so that the stateful aggregation runs exactly once and to completion.
        enriched = materialize(batch_df, "counts").join(courier_names, "courier_id")
        batch.upsert(COURIER_MONTHS, enriched, first_of_month("month"), upsert_counts)

    run_stream(counts, tables, process_batch, pace, mode="update")
    schema = "courier_id bigint, courier_name string, month timestamp_ntz, total_orders bigint"
    return read_or_empty(tables, COURIER_MONTHS, schema)


def stream_user_spend(
    spark: SparkSession, export: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain and return a table of each known user's ``line_count`` and ``total_spent``.

    Each micro-batch of order lines is priced with the same logic as the batch reports, and its
    sums are added to the table. The table is the only state.
    """
    inputs = open_tables(spark, export)
    tables = open_output_tables(spark, output, USER_SPEND)
    users = inputs["users"].selectExpr("id AS user_id")

    def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("line_count", "total_spent"))
        return existing.unionByName(updates).groupBy("user_id").agg(*sums)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        orders = prefilter_by_keys(
            inputs["delivery_orders"], batch_df.selectExpr("order_id AS id"), "id"
        )
        batch_inputs = inputs.replacing(
            orders_composition=batch_df, delivery_orders=orders
        )
        spend = compute_user_spend(batch_inputs).drop("order_count")
        batch.upsert_by_key(
            USER_SPEND,
            spend.join(users, "user_id", "left_semi"),
            "user_id",
            merge_totals,
        )

    order_lines = ExportReader(spark, export).stream(
        "orders_composition", pace.files_per_batch
    )
    run_stream(order_lines, tables, process_batch, pace)
    schema = "user_id bigint, line_count bigint, total_spent bigint"
    return read_or_empty(tables, USER_SPEND, schema)

"""Streaming ingestion of raw load records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, size

from dishlake.loading.records import inspect_records, records_for, without_copies
from dishlake.parallel import run_parallel
from dishlake.schema import LOAD_RECORD_SCHEMA, LOAD_RECORDS
from dishlake.sources.export import ExportReader
from dishlake.sources.scratch import materialize
from dishlake.sources.table_set import open_output_tables
from dishlake.streaming.runner import (
    MicroBatch,
    Pace,
    get_distinct_partitions,
    read_or_empty,
    run_stream,
)

STAGED = "staged_records"
QUARANTINED = "quarantined_records"
RECEIPTS = "receipts"


def stream_load_intake(
    spark: SparkSession, export: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Stage valid records and quarantine invalid ones; return both counts by table and day.

    ``staged_records`` is partitioned by target table and is ready for ``load_records``.
    ``quarantined_records`` lists the rules each record violates; foreign keys are not validated.

    A duplicate may arrive arbitrarily late, so no watermark could evict the state of a streaming
    ``dropDuplicates``. The ids are stored in the ``receipts`` table instead. It is partitioned by
    the date of ``received_at``, which duplicates share, so a micro-batch reads only its own dates.
    """
    tables = open_output_tables(spark, output, "intake")
    records = records_for(
        ExportReader(spark, export).stream(LOAD_RECORDS, pace.files_per_batch)
    )
    run_stream(records, tables, _ingest_records, pace)
    receipts = read_or_empty(
        tables, RECEIPTS, "target_table string, received_day date, ok boolean"
    )
    return receipts.groupBy("target_table", "received_day").agg(
        count_if("ok").alias("staged"), count_if(~col("ok")).alias("quarantined")
    )


def _ingest_records(records: DataFrame, batch: MicroBatch) -> None:
    tables = batch.tables
    day = col("received_day")
    is_valid = col("ok")
    records = records.withColumn("received_day", col("received_at").cast("date"))
    new_records = without_copies(records)
    if RECEIPTS in tables:
        receipts = tables.read(RECEIPTS, get_distinct_partitions(records, day))
        new_records = new_records.join(receipts, "record_id", "left_anti")
    validated = materialize(
        inspect_records(new_records).select(*records.columns, "faults"), "intake"
    )
    validated = validated.withColumn("ok", size("faults") == 0)

    raw_columns = LOAD_RECORD_SCHEMA.names
    outputs = {
        STAGED: (validated.where(is_valid).select(*raw_columns), col("target_table")),
        QUARANTINED: (validated.where(~is_valid).select(*raw_columns, "faults"), None),
        RECEIPTS: (
            validated.select("record_id", "target_table", day, is_valid).hint(
                "rebalance", day
            ),
            day,
        ),
    }
    run_parallel(tables.spark, lambda name: batch.append(name, *outputs[name]), outputs)

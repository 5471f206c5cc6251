"""Run a streaming query into a table set with exactly-once semantics.

Spark replays a micro-batch if the query stopped before checkpointing it as complete. To keep writes
idempotent, the batch id is committed atomically with its rows and already committed ids are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from statistics import fmean
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from dishlake.sources.literals import create_empty_df
from dishlake.sources.scratch import materialize, runs_on_one_machine, scratch_scope
from dishlake.sources.table_set import Staged, TableSet, parse_partition

_LAST_BATCH = "last_micro_batch"
_BUCKETS = "buckets"
_SAMPLED_BUCKETS = 16

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
Setting = TypeVar("Setting")


@dataclass(frozen=True)
class Pace:
    """Trigger and sizing options. By default a stream processes all available data, then stops.

    With a trigger interval in ``every``, such as ``"1 minute"``, it polls for files until stopped.

    ``state_partitions`` is fixed by a stream's first run. Each partition commits its own files in
    every micro-batch, so the default is the core count on a single machine, and the number of
    shuffle partitions otherwise.

    ``bucket_bytes`` is the approximate upper bound on the data rewritten to update a single key.
    """

    files_per_batch: int | None = None
    every: str | None = None
    state_partitions: int | None = None
    bucket_bytes: int = 8 << 20


@dataclass
class MicroBatch:
    """The staged writes of one micro-batch, which are committed to ``tables`` atomically."""

    tables: TableSet
    number: int
    bucket_bytes: int
    staged: list[Staged] = field(default_factory=list)
    notes: dict[str, int] = field(default_factory=dict)

    def commit(self) -> None:
        if self.number > self.tables.note(_LAST_BATCH, -1):
            self.tables.commit(
                append=self.staged, notes=self.notes | {_LAST_BATCH: self.number}
            )
            for staged in self.staged:
                self.tables.compact(staged.table)

    def append(
        self, table: str, df: DataFrame, partition: Column | None = None
    ) -> DataFrame:
        """Stage an append to a table and read the staged rows back."""
        staged = self.tables.stage(table, df, partition)
        self.staged.append(staged)
        return self.tables.read_staged(staged)

    def upsert(
        self, table: str, changes: DataFrame, partition: Column, merge_fn: MergeFunction
    ) -> None:
        """Rewrite the partitions affected by ``changes`` as ``merge_fn(existing, changes)``."""
        self.staged.append(self._merged(table, changes, partition, merge_fn))

    def upsert_by_key(
        self, table: str, changes: DataFrame, key: str, merge_fn: MergeFunction
    ) -> None:
        """Upsert into a table that is hash-bucketed by ``key``, rebucketing it as it grows.

        Updating a key therefore rewrites one bucket of bounded size, regardless of table size.
        """

        def bucket_id(count: int) -> Column:
            return pmod(F.hash(key), lit(count))

        tables = self.tables
        num_buckets = self.tables.note(_BUCKETS, 1)
        staged = self._merged(table, changes, bucket_id(num_buckets), merge_fn)
        sizes = [
            tables.size_in_bytes(folder) for folder in staged.folders[:_SAMPLED_BUCKETS]
        ]
        if (load_factor := fmean(sizes or [0]) / self.bucket_bytes) > 1:
            df, folders = tables.read_staged(staged), []
            if table in tables:
                folders = tables.folders(table)
                unchanged_buckets = {
                    parse_partition(f) for f in folders if f not in staged.supersedes
                }
                df = df.unionByName(tables.read(table, unchanged_buckets))
            self.notes[_BUCKETS] = num_buckets = math.ceil(
                2 * load_factor * num_buckets
            )
            staged = self._stage(table, df, bucket_id(num_buckets)).instead_of(folders)
        self.staged.append(staged)

    def _merged(
        self, table: str, changes: DataFrame, partition: Column, merge_fn: MergeFunction
    ) -> Staged:
        if table not in self.tables:
            return self._stage(table, changes, partition)
        changes = materialize(changes, "changes")
        affected = get_distinct_partitions(changes, partition)
        merged = merge_fn(self.tables.read(table, affected), changes)
        return self._stage(table, merged, partition).instead_of(
            self.tables.folders(table, affected)
        )

    def _stage(self, table: str, df: DataFrame, partition: Column) -> Staged:
        """Rebalance before staging; otherwise every task would write a file to every partition."""
        rebalanced = df.withColumn("_partition", partition).hint(
            "rebalance", "_partition"
        )
        return self.tables.stage(table, rebalanced.drop("_partition"), partition)


def get_or_init_setting(tables: TableSet, name: str, value: Setting) -> Setting:
    """Return a setting that the stream's state depends on, persisting ``value`` on first run."""
    if tables.note(name) is None:
        tables.commit(notes={name: value})
    return tables.note(name)


def get_distinct_partitions(df: DataFrame, partition: Column) -> set[str]:
    """Collect the distinct partition values, expected to be a few months, days or hash buckets."""
    return {
        value for (value,) in df.select(partition.cast("string")).distinct().collect()
    }


def run_stream(
    stream: DataFrame,
    tables: TableSet,
    sink: Callable[[DataFrame, MicroBatch], None],
    pace: Pace,
    mode: str = "append",
) -> None:
    """Pass each micro-batch to ``sink``, resuming from the checkpoint stored with ``tables``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(tables, batch_id, pace.bucket_bytes)
        with scratch_scope(tables.spark):
            sink(batch_df, batch)
        batch.commit()

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .trigger(**trigger)
    )
    with _override_state_partitions(tables.spark, pace.state_partitions):
        query = writer.option(
            "checkpointLocation", f"{tables.root}/_checkpoint"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _override_state_partitions(
    spark: SparkSession, count: int | None
) -> Iterator[None]:
    """Temporarily set shuffle partitions, which a query reads at start as its state partitions."""
    conf_key = "spark.sql.shuffle.partitions"
    original = spark.conf.get(conf_key)
    default = (
        spark.sparkContext.defaultParallelism
        if runs_on_one_machine(spark)
        else original
    )
    spark.conf.set(conf_key, count or default)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original)


def read_or_empty(tables: TableSet, table: str, ddl: str) -> DataFrame:
    """Read the columns in ``ddl``, or return an empty DataFrame if no batch has written yet."""
    schema = StructType.fromDDL(ddl)
    df = (
        tables.read(table) if table in tables else create_empty_df(tables.spark, schema)
    )
    return df.select(*schema.names)

"""Create a store from an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dishlake.loading.inventory import describe_table
from dishlake.parallel import run_parallel
from dishlake.schema import TABLES
from dishlake.sources.export import EXPORTED_TABLES, ExportReader
from dishlake.sources.literals import create_literal_df
from dishlake.sources.scratch import new_scratch_path
from dishlake.sources.store import Store, build_sequence_metadata
from dishlake.sources.tables import Tables

# Sorting the largest tables by these keys lets a report on one period skip most of their files.
SORT_KEYS = {
    "delivery_orders": ("ordered_at", "id"),
    "orders_composition": ("order_id", "id"),
}


def store_import(
    spark: SparkSession, export: str, location: str | None = None
) -> DataFrame:
    """Import an export into the store's fourteen tables and return per-table statistics.

    Nothing is written if a declared column is missing from a file or has a different type.
    """
    reader = ExportReader(spark, export)
    run_parallel(spark, reader.verify, EXPORTED_TABLES)
    store = Store(spark, location or new_scratch_path(spark, "store"))
    return import_tables(Tables(reader.table), store)


def import_tables(source: Tables, store: Store) -> DataFrame:
    """Overwrite the entire store with the unmodified source rows in a single commit.

    Each id sequence resumes after the largest id written.
    """
    spark = store.spark
    sorted_tables = source.replacing(
        **{name: source[name].orderBy(*keys) for name, keys in SORT_KEYS.items()}
    )
    staged = run_parallel(
        spark, lambda name: store.stage(name, sorted_tables[name]), TABLES
    )
    table_stats = run_parallel(
        spark, lambda name: describe_table(store.read_staged(staged[name])), TABLES
    )
    next_ids = {name: (stats.max_id or 0) + 1 for name, stats in table_stats.items()}
    store.start_empty()
    store.commit(replace=staged.values(), notes=build_sequence_metadata(next_ids))
    return create_literal_df(
        spark,
        [(name, *stats) for name, stats in table_stats.items()],
        "table_name string, row_count bigint, min_id bigint, max_id bigint, null_cells bigint",
    )

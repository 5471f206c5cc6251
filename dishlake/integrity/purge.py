"""Hard deletes that physically remove rows from the data files and reclaim storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dishlake.integrity.deletes import GUESTS, POORLY_RATED, Conditions, delete_from
from dishlake.loading.importing import import_tables
from dishlake.schema import TABLES
from dishlake.sources.literals import create_literal_df
from dishlake.sources.scratch import new_scratch_path
from dishlake.sources.store import Store, extents
from dishlake.sources.tables import Source, open_tables

DELETES = ({"users": GUESTS}, {"suppliers": POORLY_RATED})


def purge_deleted_rows(
    spark: SparkSession,
    source: Source,
    location: str | None = None,
    deletes: Sequence[Conditions] = DELETES,
) -> DataFrame:
    """Copy the tables to a store, apply the deletes there, and purge the superseded files.

    By default, deletes guest users and then poorly rated suppliers. Returns each table's
    ``rows_before``, ``rows_deleted``, ``rows_left`` and ``next_id``, plus ``rows_in_files``, the
    row count across all of its files at the location, including unreferenced ones.

    Only files written by this run are removed. At a new location that covers every file, so
    ``rows_in_files`` equals ``rows_left``. Files left by earlier runs are kept, count towards
    ``rows_in_files``, and are listed by ``Store.unlisted_folders``.
    """
    store = Store(spark, location or new_scratch_path(spark, "store"))
    import_tables(open_tables(spark, source), store)
    stats_before = store.extents()
    for conditions in deletes:
        delete_from(store, conditions)
        store.purge()

    stats_after = store.extents()
    file_stats = extents({name: store.read_all_files(name) for name in TABLES})

    def build_summary_row(name: str) -> tuple:
        rows_before = stats_before[name].row_count
        rows_left = stats_after[name].row_count
        return (
            name,
            rows_before,
            rows_before - rows_left,
            rows_left,
            file_stats[name].row_count,
            stats_after[name].next_id,
        )

    return create_literal_df(
        spark,
        map(build_summary_row, TABLES),
        "table_name string, rows_before bigint, rows_deleted bigint, rows_left bigint,"
        " rows_in_files bigint, next_id bigint",
    )

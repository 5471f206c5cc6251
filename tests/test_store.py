"""Tests for stores and table sets: atomic commits, scratch tables, import and reset."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from dishlake.loading.importing import store_import
from dishlake.parallel import JobsFailed, run_parallel
from dishlake.reports.sets import REPORT_SETS, run_report_sets
from dishlake.schema import TABLES
from dishlake.sources import files, scratch
from dishlake.sources.export import SchemaMismatch
from dishlake.sources.table_set import ConcurrentWrite, TableSet
from tests.support import assert_matches_sql, values, write_export


def test_staged_rows_are_invisible_until_committed(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    tables.commit(append=[tables.stage("numbers", spark.range(2))])
    uncommitted = tables.stage("numbers", spark.range(50, 60))
    assert tables.read_staged(uncommitted).count() == 10
    tables.commit(append=[tables.stage("numbers", spark.range(2, 3))])
    assert values(TableSet(spark, tmp_path).read("numbers")) == [0, 1, 2]
    assert tables.unlisted_folders() == [f"{tables.root}/{uncommitted.folders[0]}"]


def test_partitions_are_overwritten_and_read_independently(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    parity = col("id") % 2
    tables.commit(replace=[tables.stage("numbers", spark.range(4), parity)])
    staged = tables.stage("numbers", spark.range(7, 8), parity)
    tables.commit(append=[staged.instead_of(tables.folders("numbers", ["1"]))])
    assert values(tables.read("numbers")) == [0, 2, 7]
    assert values(tables.read("numbers", ["0"])) == [0, 2]
    assert tables.unlisted_folders() == []


def test_compaction_merges_small_folders_and_skips_large_ones(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    parity = col("id") % 2
    large_write = tables.stage(
        "numbers", spark.range(10, 100_000, numPartitions=1), parity
    )
    small_writes = [
        tables.stage("numbers", spark.range(n, n + 1), parity) for n in (0, 1, 2, 4, 6)
    ]
    tables.commit(append=[large_write, *small_writes])
    tables.compact("numbers", min_folders=3)
    assert [len(tables.folders("numbers", [partition])) for partition in "01"] == [2, 2]
    assert set(large_write.folders) < set(tables.folders("numbers"))
    assert values(tables.read("numbers", ["0"]).where("id < 13")) == [
        0,
        2,
        4,
        6,
        10,
        12,
    ]


def test_purge_deletes_only_own_superseded_folders(spark, tmp_path):
    previous_writer = TableSet(spark, tmp_path)
    previous_writer.commit(replace=[previous_writer.stage("numbers", spark.range(1))])
    tables = TableSet(spark, tmp_path)
    for number in (1, 2):
        tables.commit(
            replace=[tables.stage("numbers", spark.range(number, number + 1))]
        )
    assert len(tables.purge()) == 1 and tables.purge() == []
    assert values(tables.read_all_files("numbers")) == [0, 2]
    assert len(tables.unlisted_folders()) == 1


def test_conflicting_commit_raises_concurrent_write_error(spark, tmp_path):
    first_writer = TableSet(spark, tmp_path)
    second_writer = TableSet(spark, tmp_path)
    first_writer.commit(notes={"by": "first"})
    with pytest.raises(ConcurrentWrite):
        second_writer.commit(notes={"by": "second"})
    assert TableSet(spark, tmp_path).note("by") == "first"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def create_scratch_file(_=None):
        return scratch.materialize(spark.range(1)).inputFiles()[0]

    unscoped_file = create_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_files = [
            create_scratch_file(),
            *run_parallel(spark, create_scratch_file, ["thread"]).values(),
        ]
    assert files.exists(spark, unscoped_file)
    assert not any(files.exists(spark, file) for file in scoped_files)


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.get_checkpoint_folder(spark).startswith("file://")
    monkeypatch.setattr(scratch, "runs_on_one_machine", lambda _: False)
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.get_checkpoint_folder(spark)


def test_import_summary_includes_empty_tables(spark, tmp_path):
    summary_df = store_import(spark, write_export(tmp_path))
    assert values(summary_df) == [(name, 0, None, None, 0) for name in sorted(TABLES)]


def test_import_fails_on_schema_mismatch(spark, tmp_path):
    export = write_export(tmp_path / "export")
    cards = pa.table({"id": [1], "user_id": ["one"]})
    pq.write_table(cards, Path(export) / "user_cards.parquet" / "part-0.parquet")
    with pytest.raises(
        JobsFailed, match="user_id.*bigint.*card_number.*missing"
    ) as exc_info:
        store_import(spark, export, tmp_path / "store")
    assert isinstance(exc_info.value.failures["user_cards"], SchemaMismatch)
    assert not (tmp_path / "store").exists()


def test_report_sets_are_published_from_a_store(spark, export, tmp_path):
    store_import(spark, export, tmp_path / "store")
    overrides = {"top_users_by_spend": {"k": 7}}
    custom_summary_df = run_report_sets(
        spark, export, tmp_path / "out", date(2030, 1, 1), [1], overrides
    )
    row_counts = dict(values(custom_summary_df, "report", "row_count"))
    assert row_counts["top_users_by_spend"] == 7
    assert row_counts["recent_orders"] == row_counts["user_orders_by_month"] == 0

    summary_df = run_report_sets(spark, tmp_path / "store", tmp_path / "out")
    results = TableSet(spark, tmp_path / "out")
    assert values(summary_df) == sorted(
        (report.__name__, set_number, results.read(report.__name__).count())
        for set_number, reports in REPORT_SETS.items()
        for report in reports
    )
    for name in values(summary_df, "report"):
        assert_matches_sql(results.read(name), name, export)

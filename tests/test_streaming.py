"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dishlake.sources.export import EXPORTED_TABLES
from dishlake.sources.table_set import COMPACTION_THRESHOLD, TableSet
from dishlake.streaming import card_failures, intake, totals
from dishlake.streaming.runner import MicroBatch, Pace
from tests.load_model import LoadReferenceModel
from tests.support import add_parquet_file, assert_matches_sql, values, write_export

STREAM_SOURCE_TABLES = {
    totals.stream_courier_monthly_orders: ["delivery_orders"],
    totals.stream_user_spend: ["orders_composition"],
    card_failures.stream_failed_card_payments: ["payments", "delivery_orders"],
    card_failures.stream_card_failure_bursts: ["payments"],
}


def run_incrementally_with_restart(
    spark, job, export, streamed_tables, base_dir, monkeypatch
):
    """Run the job on three shuffled input chunks, simulating a crash just after the second commit."""
    source = base_dir / "source"
    output = base_dir / "output"
    pace = Pace(files_per_batch=1)
    for name in set(EXPORTED_TABLES) - set(streamed_tables):
        add_parquet_file(source, name, pq.read_table(f"{export}/{name}.parquet"))

    def write_chunk(chunk_index):
        for name in streamed_tables:
            table = pq.read_table(f"{export}/{name}.parquet")
            shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
            add_parquet_file(source, name, table.take(shuffled_indices[chunk_index::3]))

    def commit_and_fail(batch, commit=MicroBatch.commit):
        commit(batch)
        raise OSError("stopped")

    write_chunk(0)
    job(spark, str(source), output, pace)
    write_chunk(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MicroBatch, "commit", commit_and_fail)
        job(spark, str(source), output, pace)
    write_chunk(2)
    return job(spark, str(source), output, pace)


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES)
def test_single_run_matches_batch_result(spark, export, job):
    assert_matches_sql(job(spark, export), job.__name__, export)


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES)
def test_out_of_order_input_with_restart_matches_batch_result(
    spark, odd_export, job, tmp_path, monkeypatch
):
    result_df = run_incrementally_with_restart(
        spark, job, odd_export, STREAM_SOURCE_TABLES[job], tmp_path, monkeypatch
    )
    assert_matches_sql(result_df, job.__name__, odd_export)


def test_intake_processes_each_record_exactly_once(
    spark, export, tmp_path, monkeypatch
):
    job = intake.stream_load_intake
    counts = values(
        run_incrementally_with_restart(
            spark, job, export, ["load_records"], tmp_path, monkeypatch
        )
    )
    model = LoadReferenceModel(export)
    violations = model.findings("malformed", "not_null", "too_long", "bad_value")
    invalid_ids = {record_id for *_, record_id in violations}
    expected_counts = Counter(
        (
            row["target_table"],
            row["received_at"].date(),
            row["record_id"] in invalid_ids,
        )
        for row in model.records
    )
    group_keys = sorted({key[:2] for key in expected_counts})
    assert counts == [
        (*key, expected_counts[*key, False], expected_counts[*key, True])
        for key in group_keys
    ]
    assert counts == values(job(spark, export))

    tables = TableSet(spark, tmp_path / "output")
    quarantined_df = tables.read(intake.QUARANTINED)
    assert (
        values(quarantined_df.selectExpr("target_table", "inline(faults)", "record_id"))
        == violations
    )
    assert values(tables.read(intake.STAGED, ["users"])) == [
        tuple(row.values())
        for row in model.records
        if row["target_table"] == "users" and row["record_id"] not in invalid_ids
    ]


def test_late_arriving_failure_merges_two_sessions_into_a_burst(spark, tmp_path):
    def make_failures(*minutes):
        timestamps = [datetime(2024, 5, 1, 12, minute) for minute in minutes]
        return [{"card_id": 9, "status": "failed", "paid_at": ts} for ts in timestamps]

    export = write_export(tmp_path / "source", payments=make_failures(0, 1, 21, 22))
    assert card_failures.stream_card_failure_bursts(
        spark, export, tmp_path / "out"
    ).isEmpty()
    add_parquet_file(tmp_path / "source", "payments", make_failures(11))
    assert values(
        card_failures.stream_card_failure_bursts(spark, export, tmp_path / "out")
    ) == [(9, datetime(2024, 5, 1, 12, 0), datetime(2024, 5, 1, 12, 22), 5)]
    with pytest.raises(ValueError, match="another gap"):
        card_failures.stream_card_failure_bursts(
            spark, export, tmp_path / "out", gap=timedelta(1)
        )


def test_small_upsert_rewrites_few_files(spark, tmp_path):
    def upsert(batch_id: int, ids: range) -> set[str]:
        batch = MicroBatch(tables, batch_id, bucket_bytes=10_000)
        updates_df = spark.range(ids.start, ids.stop)
        batch.upsert_by_key(
            "keys", updates_df, "id", lambda old, new: old.union(new).distinct()
        )
        batch.commit()
        return set(tables.read("keys").inputFiles())

    tables = TableSet(spark, tmp_path)
    initial_files = upsert(0, range(10_000))
    expanded_files = upsert(1, range(5_000, 100_000))
    assert len(expanded_files) > 4 * len(initial_files)
    assert len(expanded_files - upsert(2, range(99_998, 100_003))) <= 5
    assert values(tables.read("keys")) == list(range(100_003))


def test_appended_tables_are_compacted(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    num_batches = COMPACTION_THRESHOLD + 1
    for batch_id in range(num_batches):
        batch = MicroBatch(tables, batch_id, Pace().bucket_bytes)
        batch.append("numbers", spark.range(batch_id, batch_id + 1, numPartitions=1))
        batch.commit()
    assert len(tables.folders("numbers")) == 2
    assert values(tables.read("numbers")) == list(range(num_batches))


def test_pending_orders_are_evicted_when_payment_arrives(spark, tmp_path):
    def run_and_get_order_ids() -> tuple[list[int], list[int]]:
        matched_df = card_failures.stream_failed_card_payments(
            spark, export, tmp_path / "out"
        )
        pending_df = TableSet(spark, tmp_path / "out").read(
            card_failures.WAITING_ORDERS
        )
        return values(matched_df, "order_id"), values(pending_df, "order_id")

    failure = {"card_id": 1, "status": "failed"}
    orders = [{"payment_id": n} for n in (1, 2, 3, 4)]
    rows = {"user_cards": [{}], "payments": [failure, {}], "delivery_orders": orders}
    export = write_export(tmp_path / "source", **rows)
    assert run_and_get_order_ids() == ([1], [3, 4])
    add_parquet_file(tmp_path / "source", "payments", [{"id": 3}, failure | {"id": 4}])
    add_parquet_file(
        tmp_path / "source", "delivery_orders", [{"id": 5, "payment_id": 1}]
    )
    assert run_and_get_order_ids() == ([1, 4, 5], [])


def test_running_stream_updates_output_table_as_files_arrive(spark, tmp_path):
    source = tmp_path / "source"
    output = tmp_path / "out"
    line = {"dish_id": 1}
    rows = {
        "users": [{}],
        "dishes": [{"cost": 40}],
        "delivery_orders": [{"user_id": 1}],
    }
    export = write_export(source, **rows, orders_composition=[line])

    def wait_for(expected):
        for _ in range(600):
            tables = TableSet(spark, output)
            if (
                totals.USER_SPEND in tables
                and values(tables.read(totals.USER_SPEND)) == expected
            ):
                return
            time.sleep(0.2)
        pytest.fail(f"the table never became {expected}")

    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            totals.stream_user_spend, spark, export, output, Pace(every="1 second")
        )
        try:
            wait_for([(1, 1, 40)])
            add_parquet_file(source, "orders_composition", [line | {"id": 2}])
            wait_for([(1, 2, 80)])
        finally:
            for query in spark.streams.active:
                query.stop()

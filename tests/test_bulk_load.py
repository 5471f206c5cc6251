"""Tests for bulk loading. All records and email addresses are synthetic."""

from datetime import datetime

import pytest

from dishlake.loading import bulk
from dishlake.schema import TABLES
from dishlake.sources.store import Store
from tests.load_model import LoadReferenceModel
from tests.support import make_tables, make_load_record, values, write_export


def load(store, *records):
    bulk.load_records(
        store, make_tables(store.spark, load_records=list(records))["load_records"]
    )


def make_user_batches(*batches):
    pairs = [
        (batch_id, email)
        for batch_id, emails in enumerate(batches, 1)
        for email in emails
    ]
    return [
        make_load_record(n, batch_id, "users", {"email": e})
        for n, (batch_id, e) in enumerate(pairs, 1)
    ]


def assert_load_matches_model(spark, export, store_path):
    expected_outcomes, expected_rows = LoadReferenceModel(export).load()
    assert (
        values(bulk.bulk_load_batches(spark, export, store_path)) == expected_outcomes
    )
    store = Store(spark, store_path)
    for table in TABLES:
        assert values(bulk.get_loaded_rows(store, table)) == expected_rows[table]


def test_load_matches_model_for_all_tables(spark, large_export, tmp_path):
    assert_load_matches_model(spark, large_export, str(tmp_path))


def test_load_matches_model_without_broadcast_joins(
    spark, export, no_broadcast, tmp_path
):
    assert_load_matches_model(spark, export, str(tmp_path))


def test_load_matches_model_on_skewed_edge_cases(
    spark, odd_export, no_broadcast, tmp_path
):
    assert_load_matches_model(spark, odd_export, str(tmp_path))


def test_single_table_loads_return_inserted_rows(spark, export):
    _, expected_rows = LoadReferenceModel(export).load()
    assert (
        values(bulk.bulk_load_orders(spark, export)) == expected_rows["delivery_orders"]
    )
    assert values(bulk.bulk_load_users(spark, export)) == expected_rows["users"]


def test_emails_in_rejected_batch_do_not_conflict_with_later_batches(spark, tmp_path):
    overlapping_batches = ["a", "b"], ["b", "c"], ["c", "d"], ["d"]
    records = make_user_batches(
        *overlapping_batches, ["e", "e"], ["e", None, None], ["old", "f"], ["f"]
    )
    export = write_export(
        tmp_path, users=[{"id": 40, "email": "old"}], load_records=records
    )
    assert values(bulk.bulk_load_users(spark, export), "id", "email") == [
        *((41, "a"), (42, "b"), (43, "c"), (44, "d")),
        *((45, "e"), (46, None), (47, None), (48, "f")),
    ]


def test_timestamp_defaults_to_load_time_only_when_omitted(spark, tmp_path):
    records = [
        make_load_record(
            9, 1, "delivery_orders", {"id": 77, "discount_id": 5, "status": 1.50}
        ),
        make_load_record(3, 2, "delivery_orders", {"ordered_at": None}),
        make_load_record(
            4, 2, "delivery_orders", {"ordered_at": "2024-03-10 02:30:00.25"}
        ),
    ]
    loaded_df = bulk.bulk_load_orders(
        spark, write_export(tmp_path, load_records=records)
    )
    assert values(
        loaded_df, "id", "record_id", "ordered_at", "discount_id", "status"
    ) == [
        (1, 9, datetime(2025, 1, 1), None, "1.5"),
        (2, 3, None, None, None),
        (3, 4, datetime(2024, 3, 10, 2, 30, 0, 250_000), None, None),
    ]


def test_failure_before_commit_leaves_store_unchanged(spark, tmp_path, monkeypatch):
    def fail_commit(*_, **__):
        raise OSError("stopped")

    records = make_user_batches(["a"], ["b"])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Store, "commit", fail_commit)
        load(Store(spark, tmp_path), *records)
    assert Store(spark, tmp_path).table("users").isEmpty()
    load(Store(spark, tmp_path), *records)
    assert values(Store(spark, tmp_path).table("users"), "id", "email") == [
        (1, "a"),
        (2, "b"),
    ]

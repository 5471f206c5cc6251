"""Tests for data integrity audits, deletes, repairs and purges."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from dishlake.integrity import audits, purge
from dishlake.schema import TABLES
from dishlake.sources.store import Store
from tests.support import (
    read_file_contents,
    make_tables,
    read_column,
    read_rows,
    settings,
    values,
    write_export,
)


def test_stored_values_audit_reports_exactly_the_injected_violations(spark):
    tables = make_tables(
        spark,
        users=[{"email": "a"}, {"email": "a"}, {"email": "A"}, {}, {"phone": "1" * 51}],
        couriers=[{"id": 7}, {"id": 7, "name": None}],
        discounts=[{"terms": "{"}, {"terms": None}, {"terms": "[]"}],
        suppliers=[{"work_time_start": -1, "work_time_end": 86400}],
    )
    assert values(audits.check_stored_values(spark, tables)) == [
        ("couriers", "id", "unique", 7),
        ("couriers", "name", "not_null", 7),
        ("discounts", "terms", "bad_value", 1),
        ("discounts", "terms", "not_null", 2),
        ("suppliers", "work_time_start", "bad_value", 1),
        ("users", "email", "unique", 1),
        ("users", "email", "unique", 2),
        ("users", "phone", "too_long", 5),
    ]


def is_standard_json(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def test_legacy_audit_matches_row_by_row_validation(spark, export, no_broadcast):
    email_counts = Counter(
        e for t in ("users", "legacy_users") for e in read_column(export, t, "email")
    )

    def get_violated_rules(field, value) -> list[str]:
        if value is None:
            return ["not_null"] * field.required
        is_invalid_time = field.name.startswith("work_time") and not 0 <= value <= 86400
        rules = {
            "too_long": field.max_length and len(value) > field.max_length,
            "bad_value": is_invalid_time
            or (field.name == "terms" and not is_standard_json(value)),
            "unique": field.name == "email" and email_counts[value] > 1,
        }
        return [rule for rule, is_violated in rules.items() if is_violated]

    expected = sorted(
        (f"legacy_{table}", field.name, rule, row["id"])
        for table in ("users", "suppliers", "discounts")
        for row in read_rows(export, f"legacy_{table}")
        for field in TABLES[table].fields
        for rule in get_violated_rules(field, row[field.name])
    )
    assert {rule for _, _, rule, _ in expected} == {
        "not_null",
        "too_long",
        "bad_value",
        "unique",
    }
    assert values(audits.check_legacy_values(spark, export)) == expected


@pytest.fixture
def two_customers(tmp_path):
    """User 1 is a guest. User 2 paid with user 1's card, and order 3 references a missing user."""
    return write_export(
        tmp_path / "export",
        users=[{}, {"password_hash": "", "name": "kept"}],
        user_cards=[{"user_id": 1}, {"user_id": 2}],
        payments=[{"card_id": 2}, {"card_id": 1}, {"card_id": 9}],
        delivery_orders=[{"user_id": n, "payment_id": n} for n in (1, 2, 3)],
        orders_composition=[{"order_id": n} for n in (1, 1, 2, 3, 9)],
    )


def test_purge_removes_deleted_rows_from_data_files(spark, two_customers, tmp_path):
    original_files = read_file_contents(two_customers)
    store_path = tmp_path / "store"
    report = {
        r[0]: r[1:]
        for r in values(purge.purge_deleted_rows(spark, two_customers, store_path))
    }
    assert report["users"] == (2, 1, 1, 1, 3)
    assert report["payments"] == (3, 0, 3, 3, 4)
    assert report["orders_composition"] == (5, 2, 3, 3, 6)
    assert report["couriers"] == (0, 0, 0, 0, 1)
    for name in TABLES:
        ids = sorted(pq.read_table(store_path / name)["id"].to_pylist())
        assert ids == values(Store(spark, store_path).table(name), "id")
    assert read_file_contents(two_customers) == original_files

"""Tests for synthetic data: validity, distributions, and per-seed determinism across partitionings."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import rand

from dishlake.generation import parts
from dishlake.integrity.audits import check_foreign_keys, check_stored_values
from dishlake.schema import TABLES
from dishlake.sources.tables import Tables, open_tables
from tests.load_model import LoadReferenceModel
from tests.support import (
    assert_binomial_count,
    assert_uniform,
    make_tables,
    make_load_record,
    settings,
    values,
)


@pytest.fixture(scope="module")
def ids(large_export):
    return LoadReferenceModel(large_export).ids


def assert_consecutive(actual_ids, start=1):
    assert sorted(actual_ids) == list(range(start, start + len(actual_ids)))


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def assert_items_are_uniform(rows, ids):
    assert all((row.dish_id is None) != (row.commodity_id is None) for row in rows)
    assert_uniform([row.dish_id for row in rows if row.dish_id], ids["dishes"])
    assert_uniform(
        [row.commodity_id for row in rows if row.commodity_id], ids["commodities"]
    )


def snapshot_store(store):
    return {name: values(store.table(name)) for name in TABLES}


def test_cards_and_addresses(spark, large_export, ids):
    by_kind = group_by(
        parts.gen_cards_and_addresses(spark, large_export).collect(), "kind"
    )
    for kind, max_per_user, pattern in (
        ("card", 4, r"[45]\d{15}"),
        ("address", 9, r"\d+ \w+ \w+, \w+"),
    ):
        assert_consecutive([row.id for row in by_kind[kind]])
        assert all(re.fullmatch(pattern, row.detail) for row in by_kind[kind])
        counts_by_user = Counter(row.user_id for row in by_kind[kind])
        assert set(counts_by_user) == ids["users"]
        assert_uniform(list(counts_by_user.values()), range(1, max_per_user + 1))


def test_orders_with_payments(spark, large_export, ids):
    orders = parts.gen_orders_with_payments(spark, large_export).collect()
    assert len(orders) == 6 * len(ids["users"])
    assert_consecutive([row.order_id for row in orders])
    assert all(row.payment_id == row.order_id for row in orders)
    assert_uniform([row.user_id for row in orders], ids["users"])
    assert_uniform([row.courier_id for row in orders], ids["couriers"])
    by_status = group_by(orders, "order_status")
    by_method = group_by(orders, "payment_method")
    for status, probability in {
        "canceled": 0.01,
        "in_progress": 0.02,
        "delivered": 0.97,
    }.items():
        assert_binomial_count(len(by_status[status]), len(orders), probability)
    for method, probability in {"cash": 1 / 7, "card": 1 / 7, "online": 5 / 7}.items():
        assert_binomial_count(len(by_method[method]), len(orders), probability)

    online = by_method["online"]
    pay_on_delivery = by_method["cash"] + by_method["card"]
    assert_uniform([row.card_id for row in online], ids["user_cards"])
    assert_binomial_count(
        sum(row.payment_status == "failed" for row in online), len(online), 0.05
    )
    assert {(row.card_id, row.payment_status) for row in pay_on_delivery} == {
        (None, "successful")
    }

    start = datetime(2025, 1, 1) - timedelta(days=365)
    assert_uniform([(row.ordered_at - start).days for row in orders], range(365))
    assert_uniform([(row.paid_at - start).days for row in orders], range(365))
    assert_binomial_count(
        sum(row.paid_at < row.ordered_at for row in orders), len(orders), 0.5
    )


def test_order_lines(spark, large_export, ids):
    lines = parts.gen_order_lines(spark, large_export).collect()
    assert_consecutive([row.id for row in lines])
    assert_items_are_uniform(lines, ids)
    lines_by_order = group_by(lines, "order_id")
    assert set(lines_by_order) == ids["delivery_orders"]
    assert_uniform([len(order) for order in lines_by_order.values()], range(1, 10))
    for size in (1, 4, 9):
        matching_orders = [
            order for order in lines_by_order.values() if len(order) == size
        ]
        dish_counts = [
            sum(row.dish_id is not None for row in order) for order in matching_orders
        ]
        assert_uniform(dish_counts, range(size + 1))


def test_category_links(spark, large_export, ids):
    links = parts.gen_category_links(spark, large_export).collect()
    assert_consecutive([row.id for row in links])
    assert_items_are_uniform(links, ids)
    assert len({(row.dish_id, row.commodity_id) for row in links}) == len(links)
    assert_binomial_count(len(links), len(ids["dishes"]) + len(ids["commodities"]), 0.8)
    assert_uniform([row.category_id for row in links], ids["categories"])


def test_discount_links(spark, large_export, ids):
    links = parts.gen_discount_links(spark, large_export).collect()
    assert_consecutive([row.id for row in links])
    assert_items_are_uniform(links, ids)
    assert len({row[1:] for row in links}) == len(links)
    dish_counts = Counter(row.discount_id for row in links if row.dish_id)
    commodity_counts = Counter(row.discount_id for row in links if row.commodity_id)
    assert set(dish_counts) | set(commodity_counts) == ids["discounts"]
    assert_binomial_count(len(dish_counts), len(ids["discounts"]), 2 / 3)
    assert_binomial_count(
        len(set(dish_counts) & set(commodity_counts)), len(dish_counts), 2 / 3
    )
    assert_uniform([*dish_counts.values(), *commodity_counts.values()], range(1, 11))


@pytest.mark.parametrize(
    "job",
    [
        parts.gen_cards_and_addresses,
        parts.gen_orders_with_payments,
        parts.gen_menus,
        parts.gen_order_lines,
        parts.gen_category_links,
        parts.gen_discount_links,
    ],
)
def test_output_depends_on_seed_not_partitioning(spark, small_export, job):
    tables = open_tables(spark, small_export)
    shuffled_tables = Tables(
        lambda name: tables[name].repartition(5).sortWithinPartitions(rand(1))
    )
    expected = values(job(spark, tables))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert values(job(spark, shuffled_tables)) == expected
    assert values(job(spark, tables, seed=1)) != expected


def test_handles_small_or_empty_parent_tables(spark):
    tables = make_tables(
        spark,
        users=[{}],
        suppliers=[{}] * 20,
        discounts=[{}] * 20,
        delivery_orders=[{}] * 20,
        commodities=[{"id": 2**50}],
        load_records=[make_load_record(1, 1, "catalog", {"dishes": [{}, {}]})],
    )
    lines_df = parts.gen_order_lines(spark, tables)
    assert set(values(lines_df, "dish_id", "commodity_id")) == {(None, 2**50)}
    assert set(
        Counter(values(parts.gen_menus(spark, tables), "supplier_id")).values()
    ) == {2}
    assert set(
        Counter(values(parts.gen_discount_links(spark, tables), "discount_id")).values()
    ) == {1}
    assert parts.gen_category_links(spark, tables).isEmpty()
    orders_df = parts.gen_orders_with_payments(spark, tables)
    assert (
        values(orders_df, "user_id", "courier_id", "card_id") == [(1, None, None)] * 6
    )

"""Tests that the partition count scales with the row count so that task size stays bounded."""

import re

import pytest
from dishlake.learning.recommendations import dish_recommendations
from dishlake.marts.orders import payment_reconciliation
from dishlake.operators import partitions
from tests.support import make_tables, settings, values

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def ten_rows_per_task(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)


def get_shuffle_partition_counts(*plans):
    return {
        int(n)
        for n in re.findall(r"hashpartitioning\(.*?, (\d+)\), ", "\n".join(plans))
    }


def get_partition_settings(spark):
    return spark.conf.get(SHUFFLE_PARTITIONS_KEY), spark.conf.get(
        ADVISORY_PARTITION_SIZE_KEY, None
    )


def test_settings_are_restored_when_outermost_context_exits_even_on_error(
    spark, ten_rows_per_task
):
    original_settings = get_partition_settings(spark)
    with pytest.raises(KeyError), partitions.bounded_tasks(spark, 201):
        with partitions.bounded_tasks(spark, 0):
            assert get_partition_settings(spark) == ("21", "8388608")
        assert get_partition_settings(spark) == ("21", "8388608")
        raise KeyError
    assert get_partition_settings(spark) == original_settings


def test_stricter_session_settings_are_preserved(spark):
    with settings(spark, {ADVISORY_PARTITION_SIZE_KEY: "16KB"}):
        with partitions.bounded_tasks(spark, 1):
            assert get_partition_settings(spark) == ("8", "16384")
        assert get_partition_settings(spark) == ("8", "16KB")


def test_candidates_are_repartitioned_before_aggregation(
    spark, ten_rows_per_task, written_plans
):
    ids = range(1, 21)
    tables = make_tables(
        spark,
        users=[{}] * 20,
        dishes=[{}] * 20,
        delivery_orders=[{"user_id": n, "ordered_at": "2024-01-01"} for n in ids],
        orders_composition=[{"order_id": n, "dish_id": n} for n in ids],
    )
    recommended = values(dish_recommendations(spark, tables, k=1), "user_id", "dish_id")
    assert recommended == [(n, 2 if n == 1 else 1) for n in ids]
    assert get_shuffle_partition_counts(written_plans[-1]) == {4, 10}
    assert (
        len(re.findall(r"chunk#\d+L, 4\), REPARTITION_BY_NUM", written_plans[-1])) == 2
    )
    assert re.search(
        r"partial_max\(score.*\n.*Exchange hashpartitioning", written_plans[-1]
    )


def test_reconciliation_partition_count_scales_with_rows(
    spark, ten_rows_per_task, written_plans
):
    tables = make_tables(
        spark,
        payments=[{"status": "successful"}] * 60,
        delivery_orders=[{"payment_id": n} for n in range(2, 62)],
    )
    discrepancies = values(payment_reconciliation(spark, tables))
    assert discrepancies == [("unclaimed_payment", None, 1), ("unpaid_order", 60, 61)]
    assert get_shuffle_partition_counts(*written_plans) == {12}

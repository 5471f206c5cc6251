"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from dishlake.integrity.audits import check_foreign_keys
from dishlake.jobs import discover_jobs
from dishlake.reports import lookups, menus, periods, rankings
from tests.support import count_spark_jobs, get_physical_plan, settings

ANALYTICS_JOBS = [
    job
    for job in discover_jobs().values()
    if re.match(r"dishlake\.(reports|marts)\.(?!sets)", job.__module__)
]


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize("job", ANALYTICS_JOBS)
def test_no_forced_broadcast_cross_join_or_python_udf(
    spark, small_export, no_broadcast, written_plans, job
):
    final_plan = get_physical_plan(job(spark, small_export))
    for plan in (*written_plans, final_plan):
        assert not re.search("Broadcast|Cartesian|Python|InArrow|InPandas", plan)


def test_planning_foreign_key_check_triggers_no_spark_jobs(
    spark, small_export, no_broadcast
):
    assert count_spark_jobs(spark, lambda: check_foreign_keys(spark, small_export)) == 0


def test_joins_on_same_key_reuse_cached_sample(spark, small_export, no_broadcast):
    rankings.top_spender(spark, small_export)
    assert (
        count_spark_jobs(
            spark, lambda: rankings.top_users_by_spend(spark, small_export)
        )
        == 0
    )


def test_monthly_sales_push_order_id_range_to_order_lines_scan(
    spark, small_export, no_broadcast
):
    plan = get_physical_plan(
        rankings.lowest_sales_suppliers_intent(spark, small_export)
    )
    assert re.search(r"orders_composition.parquet.*GreaterThanOrEqual\(order_id", plan)


@pytest.mark.parametrize(
    "job", [rankings.top_category_by_dishes, menus.large_expensive_categories]
)
def test_dish_category_reports_do_not_scan_commodities(spark, small_export, job):
    assert "commodities" not in get_physical_plan(job(spark, small_export))


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (lookups.dishes_with_ingredient, "StringContains(ingredients"),
        (lookups.users_by_surname_prefix, "StringStartsWith(surname"),
        (lookups.commodities_of_supplier, "EqualTo(supplier_id,1)"),
        (lookups.failed_card_payments, "EqualTo(status,failed)"),
        (periods.recent_orders, "GreaterThanOrEqual(ordered_at,2024-11-30"),
        (periods.courier_orders_in_month, "LessThan(ordered_at,2024-04-01"),
        (periods.supplier_peak_month, "LessThan(ordered_at,2025-01-01"),
    ],
)
def test_predicate_pushdown(spark, small_export, job, pushed):
    assert pushed in get_physical_plan(job(spark, small_export))


def test_top_users_by_spend_prunes_columns(spark, small_export):
    plan = get_physical_plan(rankings.top_users_by_spend(spark, small_export))
    scans = re.findall(r"(\w+)\.parquet\].*ReadSchema: struct<(.*)>", plan)
    assert sorted(
        (table, re.sub(r":\w+", "", columns)) for table, columns in scans
    ) == [
        ("commodities", "id,cost"),
        ("delivery_orders", "id,user_id"),
        ("dishes", "id,cost"),
        ("orders_composition", "order_id,dish_id"),
        ("orders_composition", "order_id,dish_id,commodity_id"),
        ("users", "id,name,surname,email,phone,password_hash"),
    ]
    assert "TakeOrderedAndProject" in plan

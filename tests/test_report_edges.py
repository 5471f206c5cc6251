"""Edge case tests for reports (nulls, ties and boundaries) with hand-computed expected results."""

from datetime import date, datetime

from dishlake.reports import (
    absence,
    averages,
    exclusivity,
    menus,
    periods,
    rankings,
    saved_details,
    segments,
)
from tests.support import make_tables, values


def at(*timestamps, **columns):
    return [{"ordered_at": ts} | columns for ts in timestamps]


def dish_lines(*pairs):
    return [{"order_id": order_id, "dish_id": dish_id} for order_id, dish_id in pairs]


def test_recent_line_with_null_dish_id_clears_as_written_flag(spark):
    rows = {
        "dishes": [{}, {}],
        "delivery_orders": at("2024-12-24", "2024-12-23 23:59:59"),
    }
    lines = dish_lines((1, 1), (2, 2), (2, None))
    tables = make_tables(spark, **rows, orders_composition=lines)
    assert values(absence.unordered_dishes(spark, tables), "id", "as_written") == [
        (2, True)
    ]
    tables = make_tables(
        spark, **rows, orders_composition=lines + dish_lines((1, None))
    )
    assert values(absence.unordered_dishes(spark, tables), "id", "as_written") == [
        (2, False)
    ]


def test_only_intent_variant_includes_full_end_date(spark):
    orders = at("2024-03-31 00:00:00", "2024-03-31 00:00:01", "2024-04-01")
    lines = dish_lines((1, 1), (1, 1), (2, 1), (3, 1))
    tables = make_tables(
        spark, dishes=[{}], delivery_orders=orders, orders_composition=lines
    )
    assert periods.dishes_ordered_between(spark, tables).count() == 2
    assert periods.dishes_ordered_between_intent(spark, tables).count() == 3


def test_null_user_id_group_can_rank_first(spark):
    tables = make_tables(
        spark,
        users=[{}],
        dishes=[{"cost": 900}, {"cost": 100}],
        delivery_orders=[{}, {"user_id": 1}],
        orders_composition=dish_lines((1, 1), (2, 2)),
    )
    assert rankings.top_spender(spark, tables).isEmpty()
    assert values(rankings.top_users_by_spend(spark, tables), "id", "total_spent") == [
        (1, 100)
    ]
    assert values(averages.avg_monthly_orders(spark, tables)) == [(1, 1.0), (None, 1.0)]


def test_only_top_spender_includes_empty_orders(spark):
    tables = make_tables(
        spark, users=[{}, {}], delivery_orders=[{"user_id": 2}, {"user_id": 1}, {}]
    )
    assert values(rankings.top_spender(spark, tables), "id", "total_spent") == [(1, 0)]
    assert rankings.top_users_by_spend(spark, tables).isEmpty()


def test_least_ordered_dishes_includes_ties(spark):
    lines = dish_lines((1, 1), (1, 1), (1, 2), (9, 3))
    tables = make_tables(spark, dishes=[{}] * 3, orders_composition=lines)
    assert values(
        rankings.least_ordered_dishes(spark, tables), "id", "order_count"
    ) == [(2, 1), (3, 1)]


def test_only_intent_variant_counts_card_on_delivery(spark):
    orders = [{"user_id": 1, "payment_id": 1}]
    payments = [{"payment_method": "card"}]
    tables = make_tables(spark, users=[{}], delivery_orders=orders, payments=payments)
    assert values(absence.users_never_paid_by_card(spark, tables), "id") == [1]
    assert absence.users_never_paid_by_card_intent(spark, tables).isEmpty()


def test_only_intent_variant_excludes_unsold_dishes_from_sales(spark):
    tables = make_tables(
        spark,
        suppliers=[{}] * 3,
        dishes=[{"supplier_id": 1, "cost": 300}, {"supplier_id": 2, "cost": 50}],
        delivery_orders=at("2023-12-31"),
        orders_composition=dish_lines((1, 2)),
    )
    columns = ("id", "total_sales")
    assert values(rankings.lowest_sales_suppliers(spark, tables), *columns) == [
        (1, 300),
        (3, 0),
    ]
    intent_df = rankings.lowest_sales_suppliers_intent(spark, tables)
    assert values(intent_df, *columns) == [(1, 0), (2, 0), (3, 0)]


def test_averages_include_empty_orders_and_exclude_empty_months(spark):
    orders = at("2024-01-01", "2024-01-02", "2024-01-31", "2024-06-01", user_id=1)
    tables = make_tables(
        spark, delivery_orders=orders, orders_composition=[{"order_id": 1}] * 3
    )
    assert values(averages.avg_lines_per_order(spark, tables)) == [0.75]
    assert values(averages.avg_monthly_orders(spark, tables)) == [(1, 2.0)]


def test_middle_price_band_has_inclusive_bounds(spark):
    dishes = [{"cost": 499}, {"cost": 500}]
    commodities = [{"cost": 1000}, {"cost": 1001}]
    tables = make_tables(
        spark, suppliers=[{}, {}], dishes=dishes, commodities=commodities
    )
    assert values(menus.supplier_price_bands(spark, tables)) == [
        (1, "x", 1, 2, 1),
        (2, "x", 0, 0, 0),
    ]


def test_users_active_every_month_ignores_previous_year(spark):
    months = [datetime(2024, month, 1) for month in range(1, 13)]
    orders = at(*months, user_id=1) + at(*months[:11], "2023-12-01", user_id=2)
    tables = make_tables(spark, users=[{}, {}], delivery_orders=orders)
    assert values(periods.users_active_every_month(spark, tables), "id") == [1]


def test_peak_month_by_line_count_and_by_order_count(spark):
    tables = make_tables(
        spark,
        suppliers=[{}],
        dishes=[{}],
        delivery_orders=at("2024-01-09", "2024-02-09", "2024-02-10"),
        orders_composition=dish_lines((1, 1), (1, 1), (2, 1), (3, 1)),
    )
    january = datetime(2024, 1, 1)
    february = datetime(2024, 2, 1)
    assert values(periods.supplier_peak_month(spark, tables), "month") == [
        january,
        february,
    ]
    assert values(periods.supplier_peak_month_intent(spark, tables), "month") == [
        february
    ]


def test_address_reports_with_one_used_and_one_unused_address(spark):
    tables = make_tables(
        spark,
        users=[{}, {}],
        user_addresses=[{"address": "home"}, {"address": "work"}],
        user_cards=[{}] * 3,
        delivery_orders=[
            *[{"user_id": 1, "target_address": "home"}] * 2,
            *({"user_id": 1}, {"user_id": 2}, {"user_id": 3, "target_address": "work"}),
        ],
    )
    counts_df = saved_details.users_with_addresses_and_cards(spark, tables)
    assert values(counts_df, "address_count", "card_count") == [(2, 3)]
    assert values(saved_details.users_with_unused_addresses(spark, tables), "id") == [1]
    assert saved_details.users_with_unused_addresses_intent(spark, tables).isEmpty()
    assert values(exclusivity.single_address_users(spark, tables), "id") == [1]


def test_average_comparisons_use_exact_arithmetic(spark):
    # These three costs, and therefore their mean, all round to the same floating-point value.
    dishes = [{"supplier_id": n, "cost": 2**62 + n} for n in (1, 2, 3)]
    tables = make_tables(spark, suppliers=[{}] * 4, dishes=dishes)
    assert values(menus.premium_suppliers(spark, tables), "id") == [3, 4]
    assert values(menus.premium_suppliers_intent(spark, tables), "id") == [3]

    ratings = ("4.40", "4.50", "4.60") * 2
    dishes = [
        {"supplier_id": n, "rating": rating} for n in (1, 2) for rating in ratings * n
    ]
    tables = make_tables(spark, suppliers=[{}] * 2, dishes=dishes)
    assert menus.highly_rated_suppliers(spark, tables).isEmpty()
    assert menus.suppliers_above_avg_rating(spark, tables).isEmpty()
    assert values(
        menus.highly_rated_suppliers(spark, tables, rating=4.499, dishes=6), "id"
    ) == [2]
    assert values(rankings.top_suppliers_by_item_rating(spark, tables, k=1), "id") == [
        1
    ]


def test_high_value_users_by_dish_lines_and_by_order_totals(spark):
    lines = [
        {"order_id": n, key: 1}
        for n in range(1, 5)
        for key in ("dish_id", "commodity_id")
    ]
    tables = make_tables(
        spark,
        users=[{}],
        dishes=[{"cost": 600}],
        commodities=[{"cost": 600}],
        delivery_orders=[{"user_id": 1}] * 5,
        orders_composition=lines,
    )
    assert segments.frequent_high_value_users(spark, tables).isEmpty()
    intent_df = segments.frequent_high_value_users_intent(spark, tables)
    assert values(intent_df, "order_count", "avg_order_sum") == [(4, 1200.0)]


def test_supplier_size_and_user_activity_boundaries(spark):
    dishes = [
        {"supplier_id": n}
        for n, size in enumerate((4, 5, 15, 16), 1)
        for _ in range(size)
    ]
    orders = [
        at(*["2024-11-30"] * size, user_id=n)
        for n, size in enumerate((0, 1, 2, 5, 6), 1)
    ]
    rows = {
        "suppliers": [{}] * 5,
        "users": [{}] * 5,
        "delivery_orders": sum(orders, []),
    }
    tables = make_tables(spark, dishes=dishes, **rows)
    size_classes = [
        row[-1] for row in values(segments.supplier_size_classes(spark, tables))
    ]
    assert size_classes == ["low", "medium", "medium", "high", "low"]
    activity_segments = [
        row[-1] for row in values(segments.user_activity_segments(spark, tables))
    ]
    assert activity_segments == ["rare", "rare", "average", "average", "active"]


def test_null_order_timestamp_is_labelled_night_and_sorts_last(spark):
    timestamps = (f"2024-05-05 {time}" for time in ("18:00", "12:00", "06:00", "05:59"))
    dayparts_df = segments.order_dayparts(
        spark, make_tables(spark, delivery_orders=at(None, *timestamps))
    )
    expected = ["night", "morning", "afternoon", "evening", "night"]
    assert [row[-1] for row in dayparts_df.collect()] == expected


def test_one_month_lookback_clamps_to_end_of_shorter_month(spark):
    tables = make_tables(
        spark, delivery_orders=at("2024-02-28 23:59:59", "2024-02-29", "2024-04-15")
    )
    recent_df = periods.recent_orders(spark, tables, as_of=date(2024, 3, 31))
    assert [row.id for row in recent_df.collect()] == [3, 2]

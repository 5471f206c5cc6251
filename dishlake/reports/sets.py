"""The three standard sets of fourteen reports, and the job that publishes them."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dishlake.defaults import AS_OF
from dishlake.operators.joins import shuffled_once
from dishlake.parallel import run_parallel
from dishlake.plans.sharing import SharingTables
from dishlake.reports import (
    absence,
    averages,
    exclusivity,
    lookups,
    menus,
    periods,
    rankings,
    saved_details,
    segments,
)
from dishlake.sources.literals import create_literal_df
from dishlake.sources.scratch import scratch_scope
from dishlake.sources.table_set import Staged, open_output_tables
from dishlake.sources.tables import Source, Tables, open_tables

REPORT_SETS: dict[int, tuple[Callable[..., DataFrame], ...]] = {
    1: (
        lookups.suppliers_of_commodity,
        periods.recent_orders,
        rankings.top_spender,
        lookups.dishes_with_ingredient,
        absence.unordered_dishes,
        exclusivity.single_supplier_users,
        rankings.top_users_by_spend,
        averages.avg_monthly_orders,
        rankings.top_suppliers_by_item_rating,
        periods.user_orders_by_month,
        saved_details.users_with_addresses_and_cards,
        menus.widely_offered_dishes,
        menus.highly_rated_suppliers,
        segments.supplier_size_classes,
    ),
    2: (
        lookups.commodities_of_supplier,
        periods.courier_orders_in_month,
        rankings.least_ordered_dishes,
        lookups.suppliers_on_street,
        absence.users_without_dish_orders,
        exclusivity.exclusive_dishes,
        rankings.lowest_sales_suppliers,
        averages.avg_lines_per_order,
        menus.supplier_price_bands,
        periods.users_active_every_month,
        saved_details.users_many_addresses_no_cards,
        menus.premium_suppliers,
        menus.large_expensive_categories,
        segments.order_dayparts,
    ),
    3: (
        lookups.failed_card_payments,
        periods.dishes_ordered_between,
        rankings.top_supplier_by_dishes,
        lookups.users_by_surname_prefix,
        absence.users_never_paid_by_card,
        exclusivity.single_address_users,
        rankings.top_category_by_dishes,
        averages.avg_dishes_per_supplier,
        menus.suppliers_above_avg_rating,
        periods.supplier_peak_month,
        saved_details.users_with_unused_addresses,
        menus.supplier_price_spread,
        segments.frequent_high_value_users,
        segments.user_activity_segments,
    ),
}


def run_report_sets(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date = AS_OF,
    sets: Iterable[int] = tuple(REPORT_SETS),
    parameters: Mapping[str, Mapping[str, object]] | None = None,
) -> DataFrame:
    """Write each report of the chosen sets to its own folder, and return their row counts.

    Reports about a recent period count back from ``as_of``, and those about a year take its year.
    ``parameters`` sets anything else, by report: ``{"top_users_by_spend": {"k": 10}}``.

    All reports read one version of the source and replace their earlier results together, so a
    run that stops leaves the previous results in place. Read them with ``TableSet(output)``.
    """
    tables = open_tables(spark, source)
    results = open_output_tables(spark, output, "reports")
    chosen = {report.__name__: (report, n) for n in sets for report in REPORT_SETS[n]}
    period, parameters = {"as_of": as_of, "year": as_of.year}, parameters or {}
    if unknown := parameters.keys() - chosen.keys():
        raise ValueError(f"parameters for reports that are not run: {sorted(unknown)}")

    def write(t: Tables, name: str) -> Staged:
        report, _ = chosen[name]
        accepted = inspect.signature(report).parameters
        given = {key: value for key, value in period.items() if key in accepted}
        return results.stage(
            name, report(spark, t, **{**given, **parameters.get(name, {})})
        )

    # A dozen reports end by joining their figures to the wide rows of the users.
    with scratch_scope(spark), shuffled_once(tables["users"], "id") as users:
        shared = SharingTables(tables, users=users)
        written = run_parallel(spark, lambda name: write(shared, name), chosen)
    results.commit(replace=written.values())
    counts = run_parallel(spark, lambda name: results.read(name).count(), chosen)
    return create_literal_df(
        spark,
        [(name, number, counts[name]) for name, (_, number) in chosen.items()],
        "report string, report_set int, row_count bigint",
    )

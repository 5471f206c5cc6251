"""Pure-Python reference model of the reports and marts, based on their definitions, not SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from statistics import mean
from types import SimpleNamespace as Record

from dishlake.sources.export import EXPORTED_TABLES
from tests.support import read_rows

LAST_MONTH_START = datetime(2024, 11, 30)


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def format_row(row: Record) -> tuple:
    def format_value(value):
        if isinstance(value, bytes):
            return value.hex().upper()
        return float(value) if isinstance(value, Decimal) else value

    return tuple(
        format_value(value)
        for value in vars(row).values()
        if not isinstance(value, list)
    )


def month_of(order: Record) -> datetime | None:
    return order.ordered_at and datetime(
        order.ordered_at.year, order.ordered_at.month, 1
    )


def is_recent(order: Record) -> bool:
    return order.ordered_at is not None and order.ordered_at >= LAST_MONTH_START


def worth(sales: Iterable[Record]) -> int:
    return sum(sale.item.cost for sale in sales)


def most_common_key(counts: Counter) -> list:
    """Return a list of the most frequent key (lowest on ties), or [] if there are no keys."""
    return sorted(counts, key=lambda key: (-counts[key], key))[:1]


class MarketReferenceModel:
    """Each public method computes the expected rows of the same-named job with default parameters."""

    def __init__(self, export: str):
        self.by_id = {
            name: {row["id"]: Record(**row) for row in read_rows(export, name)}
            for name in EXPORTED_TABLES
        }
        vars(self).update(
            {name: list(rows.values()) for name, rows in self.by_id.items()}
        )
        self.named = [
            Record(
                kind=kind,
                item=item,
                order=self.by_id["delivery_orders"].get(line.order_id),
            )
            for line in self.orders_composition
            for kind, item in self._items_of(line)
        ]
        self.sales = [sale for sale in self.named if sale.order]
        self.dish_lines = [line.item for line in self.named if line.kind == "dishes"]
        self.dish_suppliers = defaultdict(Counter)
        for sale in self.sales:
            if sale.kind == "dishes":
                self.dish_suppliers[sale.order.user_id][sale.item.supplier_id] += 1

    def _items_of(self, row: Record) -> list[tuple[str, Record]]:
        keys = (("dishes", row.dish_id), ("commodities", row.commodity_id))
        return [
            (kind, self.by_id[kind][key])
            for kind, key in keys
            if key in self.by_id[kind]
        ]

    def suppliers_of_commodity(self):
        supplier_ids = {
            c.supplier_id for c in self.commodities if c.name == "Oat Drink 3.5%"
        }
        return [format_row(s) for s in self.suppliers if s.id in supplier_ids]

    def commodities_of_supplier(self):
        return [format_row(c) for c in self.commodities if c.supplier_id == 1]

    def dishes_with_ingredient(self):
        return [
            format_row(d)
            for d in self.dishes
            if "Smoked paprika" in (d.ingredients or "")
        ]

    def suppliers_on_street(self):
        return [format_row(s) for s in self.suppliers if "Quillow Street" in s.address]

    def failed_card_payments(self):
        for order in self.delivery_orders:
            payment = self.by_id["payments"].get(order.payment_id)
            card = (
                payment
                and payment.status == "failed"
                and self.by_id["user_cards"].get(payment.card_id)
            )
            if card:
                yield *format_row(card), payment.paid_at, payment.status, order.id

    def courier_orders_in_month(self):
        march_orders = group_by(self.delivery_orders, month_of)[datetime(2024, 3, 1)]
        counts = Counter(order.courier_id for order in march_orders)
        return [(*format_row(c), counts[c.id]) for c in self.couriers if counts[c.id]]

    def user_orders_by_month(self):
        counts = Counter(
            (order.user_id, month_of(order)) for order in self.delivery_orders
        )
        for (user_id, month), count in counts.items():
            if (
                month
                and month.year == 2024
                and (user := self.by_id["users"].get(user_id))
            ):
                yield user.id, user.name, user.surname, month, count

    def top_supplier_by_dishes(self):
        suppliers_by_id = self.by_id["suppliers"]
        counts = Counter(
            d.supplier_id for d in self.dish_lines if d.supplier_id in suppliers_by_id
        )
        return [
            (*format_row(suppliers_by_id[top_id]), counts[top_id])
            for top_id in most_common_key(counts)
        ]

    def top_category_by_dishes(self):
        links = (link for dish in self.dish_lines for link in dish.categories)
        counts = Counter((link["category_id"], link["name"]) for link in links)
        return [(*category, counts[category]) for category in most_common_key(counts)]

    def users_without_dish_orders(self):
        return [
            format_row(user) for user in self.users if not self.dish_suppliers[user.id]
        ]

    def single_supplier_users(self):
        return [
            (*format_row(user), 1)
            for user in self.users
            if len(self.dish_suppliers[user.id]) == 1
        ]

    def _dish_names(self):
        for name, dishes in group_by(self.dishes, lambda dish: dish.name).items():
            yield name, len({d.supplier_id for d in dishes}), float(
                mean(d.cost for d in dishes)
            )

    def exclusive_dishes(self):
        return [
            (name, 1)
            for name, supplier_count, _ in self._dish_names()
            if supplier_count == 1
        ]

    def widely_offered_dishes(self):
        return [row for row in self._dish_names() if row[1] > 2]

    def avg_dishes_per_supplier(self):
        return [(len(self.dishes) / len({dish.supplier_id for dish in self.dishes}),)]

    def users_many_addresses_no_cards(self):
        address_counts = Counter(address.user_id for address in self.user_addresses)
        matching_ids = {uid for uid in address_counts if address_counts[uid] > 3} - {
            c.user_id for c in self.user_cards
        }
        return [
            (*format_row(user), address_counts[user.id])
            for user in self.users
            if user.id in matching_ids
        ]

    def supplier_price_spread(self):
        dishes_by_supplier = group_by(self.dishes, lambda dish: dish.supplier_id)
        for supplier in self.suppliers:
            if costs := [dish.cost for dish in dishes_by_supplier[supplier.id]]:
                yield *format_row(supplier), max(costs) - min(costs), max(costs), min(
                    costs
                )

    def large_expensive_categories(self):
        overall_avg_cost = mean(Fraction(dish.cost) for dish in self.dishes)
        dishes_by_category = defaultdict(list)
        for dish in self.dishes:
            for link in dish.categories:
                dishes_by_category[link["category_id"], link["name"]].append(dish)
        for category, dishes in dishes_by_category.items():
            count = len({d.id for d in dishes})
            avg_cost = mean(Fraction(d.cost) for d in dishes)
            if count > 10 and avg_cost > overall_avg_cost:
                yield *category, count, float(avg_cost)

    def approx_popular_dishes(self):
        counts = Counter(dish.name for dish in self.dish_lines)
        total = len(self.dish_lines)
        return [
            (name, count, total)
            for name, count in counts.items()
            if 100 * count >= total
        ]

    def supplier_scorecard(self):
        sales_by_supplier = group_by(self.sales, lambda sale: sale.item.supplier_id)
        menus = [
            group_by(rows, lambda i: i.supplier_id)
            for rows in (self.dishes, self.commodities)
        ]
        revenues = [
            worth(sales_by_supplier[supplier.id]) for supplier in self.suppliers
        ]
        for supplier, revenue in zip(self.suppliers, revenues, strict=True):
            (dishes, commodities), sales = (
                menu[supplier.id] for menu in menus
            ), sales_by_supplier[supplier.id]
            ratings = [item.rating for item in dishes + commodities]
            yield (
                *(supplier.id, supplier.name, len(dishes), len(commodities)),
                float(mean(ratings)) if ratings else None,
                *(
                    len(sales),
                    revenue,
                    worth(sale for sale in sales if is_recent(sale.order)),
                ),
                len({sale.order.user_id for sale in sales} - {None}),
                1 + sum(other > revenue for other in revenues),
            )

    def user_profiles(self):
        child_tables = (self.user_addresses, self.user_cards, self.delivery_orders)
        addresses, cards, orders = (
            group_by(rows, lambda row: row.user_id) for rows in child_tables
        )
        sales_by_user = group_by(self.sales, lambda sale: sale.order.user_id)
        for user_id in self.by_id["users"]:
            user_orders = orders[user_id]
            times = [o.ordered_at for o in user_orders if o.ordered_at]
            recent_count = sum(map(is_recent, user_orders))
            yield (
                *(
                    user_id,
                    len(addresses[user_id]),
                    len(cards[user_id]),
                    len(user_orders),
                    worth(sales_by_user[user_id]),
                ),
                *(min(times, default=None), max(times, default=None)),
                len(set(map(month_of, user_orders)) - {None}),
                len({order.target_address for order in user_orders} - {None}),
                *(most_common_key(self.dish_suppliers[user_id]) or [None]),
                (
                    "active"
                    if recent_count > 5
                    else "average" if recent_count >= 2 else "rare"
                ),
            )

    def payment_reconciliation(self):
        orders_per_payment = Counter(order.payment_id for order in self.delivery_orders)
        for order in self.delivery_orders:
            payment = self.by_id["payments"].get(order.payment_id)
            card = payment and self.by_id["user_cards"].get(payment.card_id)
            failed = payment and payment.status == "failed"
            findings = {
                "unpaid_order": not payment,
                "shared_payment": payment and orders_per_payment[payment.id] > 1,
                "delivered_but_failed": failed and order.status == "delivered",
                "foreign_card": card and order.user_id not in (None, card.user_id),
            }
            yield from (
                (name, order.id, order.payment_id)
                for name in findings
                if findings[name]
            )
        for payment in self.payments:
            if payment.status == "successful" and not orders_per_payment[payment.id]:
                yield "unclaimed_payment", None, payment.id

    def category_monthly_sales(self):
        sales_by_category_month = defaultdict(list)
        for sale in self.sales:
            categories = {
                (link["category_id"], link["name"]) for link in sale.item.categories
            }
            for category in categories or [(None, None)]:
                sales_by_category_month[*category, month_of(sale.order)].append(sale)
        for group_key, sales in sales_by_category_month.items():
            yield *group_key, len(sales), worth(sales), len(
                {sale.order.id for sale in sales}
            )

    def orders_outside_opening_hours(self):
        sales_by_supplier = group_by(self.sales, lambda sale: sale.item.supplier_id)
        for s in self.suppliers:
            times = {
                sale.order.id: sale.order.ordered_at for sale in sales_by_supplier[s.id]
            }.values()
            seconds = [3600 * t.hour + 60 * t.minute + t.second for t in times if t]
            if s.work_time_start < s.work_time_end:
                outside_hours = [
                    not s.work_time_start <= second < s.work_time_end
                    for second in seconds
                ]
            else:
                outside_hours = [
                    s.work_time_end <= second < s.work_time_start for second in seconds
                ]
            yield s.id, len(seconds), sum(outside_hours)

    def active_discount_reach(self):
        sales_by_item = group_by(self.sales, lambda sale: (sale.kind, sale.item.id))
        orders_per_discount = Counter(
            order.discount_id for order in self.delivery_orders
        )
        for d in (discount for discount in self.discounts if discount.active):
            items = {
                (k, i.id)
                for target in d.targets
                for k, i in self._items_of(Record(**target))
            }
            sales = [sale for item in items for sale in sales_by_item[item]]
            matching_order_ids = {
                sale.order.id for sale in sales if sale.order.discount_id == d.id
            }
            yield d.id, len(items), len(sales), worth(sales), orders_per_discount[
                d.id
            ], len(matching_order_ids)

    def linked_accounts(self):
        identifiers = [(a.user_id, "address", a.address) for a in self.user_addresses]
        identifiers += [
            (c.user_id, "card", c.card_number.replace(" ", "")) for c in self.user_cards
        ]
        components = {user_id: {user_id} for user_id in self.by_id["users"]}
        valid_identifiers = (
            row for row in identifiers if row[0] in components and row[2]
        )
        for matching_rows in group_by(valid_identifiers, lambda row: row[1:]).values():
            merged = set().union(
                *(components[user_id] for user_id, _, _ in matching_rows)
            )
            components |= dict.fromkeys(merged, merged)
        return [
            (user_id, min(component), len(component))
            for user_id, component in components.items()
        ]

"""Generate a synthetic export with the edge cases that the declared constraints allow.

Every foreign key is skewed, with one hot key on a third of its rows, and includes orphaned values
and, where allowed, nulls. IDs have gaps and exceed 32 bits. Timestamps and prices fall on the
boundary values used by the reports.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

from tests.support import make_load_record, write_export

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "café",
    "café",
    "Аnna",
    "100%_x",
    "\U0001f35c",
]
BOUNDARY_TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31),
    datetime(2024, 4, 1),
    datetime(2024, 11, 30),
    datetime(2024, 12, 24),
    datetime(2025, 1, 1),
]
DISCOUNT_TERMS = [
    ("percentage", '{"percentage": 15}'),
    ("percentage", '{"percentage": 250}'),
    ("percentage", '{"percentage": "15"}'),
    ("const", '{"value": 700, "note": {"value": 1}}'),
    ("const", '{"value": -5}'),
    ("const", '{"value": 1e2}'),
    ("CONST", '{"value": 100}'),
    ("extra_for_free", '{"must_by": 2, "get_for_free": 1}'),
    ("extra_for_free", '{"must_by": 1, "get_for_free": 2}'),
    ("extra_for_free", '{"must_by": 0, "get_for_free": 0}'),
    ("extra_for_free", '[{"must_by": 1, "get_for_free": 1}]'),
    ("const", "ten off"),
]


def write_edge_case_export(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    row_counts = {
        "users": 300,
        "user_addresses": 500,
        "user_cards": 200,
        "payments": 3000,
        "couriers": 12,
        "discounts": 36,
        "delivery_orders": 3000,
        "suppliers": 60,
        "dishes": 400,
        "commodities": 120,
        "orders_composition": 6000,
    }
    ids = {
        table: [
            1,
            *(n + (n % 2 << 40) for n in rng.sample(range(2, 3 * size), size - 1)),
        ]
        for table, size in row_counts.items()
    }
    link_ids = count(1, 2)

    def sample_foreign_key(table: str, nullable: bool = True) -> int | None:
        draw = rng.random()
        if draw < 0.33:
            return 1
        if draw < 0.38:
            return -rng.randint(1, 3)
        if draw < 0.5 and nullable:
            return None
        return ids[table][int(rng.random() ** 3 * len(ids[table]))]

    def sample_timestamp() -> datetime | None:
        draw = rng.random()
        if draw < 0.1:
            return None
        if draw < 0.3:
            return rng.choice(BOUNDARY_TIMESTAMPS) + timedelta(
                microseconds=rng.randint(-1, 1)
            )
        if draw < 0.5:
            return datetime(2024, 11, 3) + timedelta(minutes=5 * rng.randrange(400))
        return datetime(2023, 10, 1) + timedelta(seconds=rng.randrange(460 * 86400))

    def sample_text(*extra_values: str | None) -> str | None:
        return rng.choice([*EDGE_CASE_STRINGS, *extra_values])

    def sample_rating() -> str:
        return rng.choice(
            ["-1.00", "1.99", "2.00", "4.49", "4.50", "4.51", "4.99", "9.99"]
        )

    def make_item() -> dict:
        category_ids = rng.choices(range(1, 6), k=rng.choice([0, 1, 1, 2, 3]))
        return {
            "supplier_id": sample_foreign_key("suppliers", nullable=False),
            "name": sample_text(
                "Oat Drink 3.5%", "Oat Drink 3.55", f"rare {rng.randrange(20)}"
            ),
            "cost": rng.choice([-200, 0, 499, 500, 1000, 1001, 2500, 4000]),
            "image": rng.choice([None, b"", b"\x00\xff"]),
            "ingredients": sample_text("Hot Smoked paprika, salt", "smoked paprika"),
            "rating": sample_rating(),
            "categories": [
                {
                    "link_id": next(link_ids),
                    "category_id": n,
                    "name": EDGE_CASE_STRINGS[n % 4],
                }
                for n in category_ids
            ],
        }

    def sample_item_keys() -> dict:
        return {
            "dish_id": sample_foreign_key("dishes"),
            "commodity_id": rng.choice([None, sample_foreign_key("commodities")]),
        }

    def make_discount() -> dict:
        discount_type, terms = rng.choice(DISCOUNT_TERMS)
        targets = [
            {"link_id": next(link_ids)} | sample_item_keys()
            for _ in range(rng.randrange(12))
        ]
        active = rng.random() < 0.7
        return {
            "discount_type": discount_type,
            "terms": terms,
            "active": active,
            "targets": targets,
        }

    row_factories = {
        "users": lambda: {
            "surname": sample_text(None),
            "password_hash": rng.choice([None, "", "0a"]),
        },
        "user_addresses": lambda: {
            "user_id": sample_foreign_key("users", nullable=False),
            "address": rng.choice(
                [sample_text(), *(f"{rng.randrange(400)} Lane" for _ in range(2))]
            ),
        },
        "user_cards": lambda: {
            "user_id": sample_foreign_key("users", nullable=False),
            "card_number": rng.choice(
                [" ", "a", f"4{rng.choice(['', ' '])}{rng.randrange(60)}"]
            ),
        },
        "payments": lambda: {
            "payment_method": rng.choice(["cash", "card", "Card", "online"]),
            "card_id": rng.choice([None, sample_foreign_key("user_cards")]),
            "paid_at": sample_timestamp(),
            "status": rng.choice(["successful", "failed", "failed", "FAILED"]),
        },
        "couriers": lambda: {"name": sample_text(), "rating": sample_rating()},
        "discounts": make_discount,
        "delivery_orders": lambda: {
            "user_id": sample_foreign_key("users"),
            "ordered_at": sample_timestamp(),
            "source_address": sample_text(None, "two\nlines"),
            "target_address": sample_text(None),
            "courier_id": sample_foreign_key("couriers"),
            "status": rng.choice([None, "delivered", "Delivered", "canceled"]),
            "payment_id": sample_foreign_key("payments"),
            "discount_id": sample_foreign_key("discounts"),
        },
        "suppliers": lambda: {
            "work_time_start": rng.choice([0, 3600, 43200, 86400]),
            "work_time_end": rng.choice([0, 3600, 43200, 86400]),
            "rating": sample_rating(),
            "address": sample_text("9 Old Quillow Streets", "quillow street"),
        },
        "dishes": make_item,
        "commodities": make_item,
        "orders_composition": lambda: {
            "order_id": sample_foreign_key("delivery_orders", False)
        }
        | sample_item_keys(),
    }
    rows = {
        table: [{"id": n} | make_row() for n in ids[table]]
        for table, make_row in row_factories.items()
    }

    def make_user_payload() -> dict:
        return {
            "email": rng.choice([None, "popular", str(rng.randrange(200))]),
            "name": sample_text(),
        }

    payload_factories = {
        "users": make_user_payload,
        "user_cards": lambda: {
            "user_id": sample_foreign_key("users"),
            "card_number": sample_text("1" * 20),
        },
        "orders_composition": lambda: {
            "order_id": str(sample_foreign_key("delivery_orders"))
        }
        | sample_item_keys(),
        "USERS": make_user_payload,
    }
    # Batches span tables, batch IDs do not follow record order, and one record has many duplicates.
    targets = enumerate(rng.choices(list(payload_factories), k=2000))
    records = [
        make_load_record(n, rng.randrange(-99, 200), name, payload_factories[name]())
        for n, name in targets
    ]
    duplicate_record = make_load_record(
        1 << 40, 500, "user_cards", {"user_id": -1, "card_number": ""}
    )
    return write_export(
        folder, **rows, load_records=records + [duplicate_record] * 1000
    )

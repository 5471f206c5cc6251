"""A small synthetic product catalogue, used for data generation when no real one is available."""

from __future__ import annotations

import json
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from dishlake.sources.literals import create_literal_df

# Every filling is combined with every style. A style is (name, category, base ingredient, allergens).
_FILLINGS = ("Mushroom", "Lentil", "Pumpkin", "Chicken", "Spinach")
_DISH_STYLES = (
    ("Dumplings", "Steam Kitchen", "Wheat flour", ["Gluten"]),
    ("Stew", "Home Cooking", "Vegetable stock", ["Celery"]),
    ("Rice Bowl", "Quick Lunch", "Rice", []),
    ("Pie", "Bakehouse", "Butter pastry", ["Gluten", "Milk"]),
)
_FLAVOURS = ("Apple", "Cherry", "Ginger", "Plum")
_COMMODITY_STYLES = (
    ("Jam", "Preserves", "Sugar", []),
    ("Fizz", "Soft Drinks", "Sparkling water", []),
    ("Biscuits", "Biscuit Tin", "Oat flour", ["Gluten"]),
)


def build_starter_catalog(spark: SparkSession) -> DataFrame:
    """Build the catalogue as a single-row DataFrame with ``record_id`` and a JSON ``payload``."""
    payload = {
        "dishes": _entries(_FILLINGS, _DISH_STYLES, "cuisine"),
        "commodities": _entries(_FLAVOURS, _COMMODITY_STYLES, "category"),
    }
    return create_literal_df(
        spark, [(1, json.dumps(payload))], "record_id bigint, payload string"
    )


def _entries(
    ingredients: tuple[str, ...], styles: tuple[tuple, ...], category_key: str
) -> list[dict]:
    return [
        {
            "name": f"{ingredient} {style}",
            category_key: category,
            "ingredients": [ingredient, base],
            "allergens": allergens,
            "weight": 200 + 10 * i,
            "nutrition": {"calories": 250 + 15 * i},
        }
        for i, (ingredient, (style, category, base, allergens)) in enumerate(
            product(ingredients, styles)
        )
    ]

"""A unified view of dishes and commodities as items, keyed by ``is_dish`` and ``item_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from dishlake.operators.joins import skew_join
from dishlake.sources.tables import Tables

# The id comes first because Spark sorts fastest when the leading column has high cardinality.
ITEM_KEY = ("item_id", "is_dish")


def union_items(t: Tables, *columns: str | Column) -> DataFrame:
    """Union dishes and commodities, selecting the item key and the given columns."""

    def select_items(table_name: str) -> DataFrame:
        is_dish = lit(table_name == "dishes").alias("is_dish")
        return t[table_name].select(is_dish, col("id").alias("item_id"), *columns)

    return select_items("dishes").unionByName(select_items("commodities"))


def unpivot_item_keys(df: DataFrame) -> DataFrame:
    """Unpivot ``dish_id`` and ``commodity_id`` into the item key, with one row per non-null id."""

    def to_item_rows(key: str) -> DataFrame:
        item_key_cols = {"item_id": col(key), "is_dish": lit(key == "dish_id")}
        return (
            df.where(col(key).isNotNull())
            .withColumns(item_key_cols)
            .drop("dish_id", "commodity_id")
        )

    return to_item_rows("dish_id").unionByName(to_item_rows("commodity_id"))


def get_item_links(links: DataFrame, parent_key: str) -> DataFrame:
    """Return a link table's distinct pairs of item and ``parent_key`` (category or discount id)."""
    return unpivot_item_keys(links).select(*ITEM_KEY, parent_key).distinct()


def dish_links(t: Tables) -> DataFrame:
    """Return each ``link_id`` with its ``dish_id``, ``cost``, ``category_id`` and category ``name``.

    An export denormalizes these columns into its dishes, so it needs only one scan and no join.
    """
    if t.export:
        return t.export.dish_links()
    links = t["categories_to_targets"].selectExpr(
        "id AS link_id", "dish_id", "category_id"
    )
    dish_costs = t["dishes"].selectExpr("id AS dish_id", "cost")
    category_names = t["categories"].selectExpr("id AS category_id", "name")
    links_with_cost = skew_join(links, dish_costs, "dish_id", spread_by="link_id")
    return skew_join(
        links_with_cost,
        category_names,
        "category_id",
        spread_by="link_id",
        key_source=links,
    )


def item_type_column() -> Column:
    return when(col("is_dish"), "dish").otherwise("commodity")

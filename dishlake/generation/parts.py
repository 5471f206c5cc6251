"""Generate synthetic data for a subset of the tables, referencing existing parent rows.

Each job writes its tables under ``output``, with ids starting at 1, and returns the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dishlake.defaults import SEED
from dishlake.generation import rows
from dishlake.generation.marketplace import ORDERS_PER_UNIT, USERS_PER_UNIT
from dishlake.loading import catalog
from dishlake.loading.append import apply_defaults
from dishlake.operators.sampling import IdPool
from dishlake.operators.unions import union_with_label
from dishlake.parallel import run_parallel
from dishlake.plans.items import union_items
from dishlake.schema import TABLES
from dishlake.sources.scratch import materialize
from dishlake.sources.table_set import Staged, open_output_tables, overwrite_table
from dishlake.sources.tables import Source, Tables, open_tables


def gen_cards_and_addresses(
    spark: SparkSession, source: Source, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate saved cards and addresses for every user; return both, with values in ``detail``."""
    users = open_tables(spark, source)["users"]
    batch = rows.Batch(spark, seed)
    generators = {"user_cards": rows.user_cards, "user_addresses": rows.user_addresses}
    sink = open_output_tables(spark, output, "saved_details")
    staged = run_parallel(
        spark, lambda name: sink.stage(name, generators[name](batch, users)), generators
    )
    sink.commit(replace=staged.values())
    details = {
        "card": sink.read("user_cards").withColumnRenamed("card_number", "detail"),
        "address": sink.read("user_addresses").withColumnRenamed("address", "detail"),
    }
    return union_with_label(details, "kind")


def gen_orders_with_payments(
    spark: SparkSession, source: Source, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate six payments per user and one order per payment; return them joined."""
    tables = open_tables(spark, source)
    batch = rows.Batch(spark, seed)
    users, couriers, cards = _build_id_pools(
        spark, tables, "users", "couriers", "user_cards"
    )
    num_orders = users.size * ORDERS_PER_UNIT // USERS_PER_UNIT
    generated = {
        "payments": rows.payments(batch, num_orders, cards),
        "delivery_orders": rows.orders(
            batch, num_orders, users, couriers, IdPool(num_orders, first_id=1)
        ),
    }
    sink = open_output_tables(spark, output, "orders")
    sink.commit(
        replace=[
            sink.stage(name, apply_defaults(generated[name], name))
            for name in generated
        ]
    )

    orders = sink.read("delivery_orders").selectExpr(
        "id AS order_id",
        *(
            "payment_id",
            "user_id",
            "courier_id",
            "ordered_at",
            "source_address",
            "target_address",
        ),
        "status AS order_status",
    )
    payments = sink.read("payments").withColumnsRenamed(
        {"id": "payment_id", "status": "payment_status"}
    )
    return orders.join(payments, "payment_id").select(
        *orders.columns, *payments.columns[1:]
    )


def gen_menus(
    spark: SparkSession, source: Source, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate a menu for every supplier from the catalogues; return the items with lineage."""
    tables = open_tables(spark, source)
    batch = rows.Batch(spark, seed)
    products = materialize(
        catalog.products_of(catalog.waiting_catalogs(tables)), "products"
    )
    sink = open_output_tables(spark, output, "menus")
    lineage_cols = ("record_id", "entry_no")

    def stage_items(kind: str) -> Staged:
        items = rows.menu_items(batch, kind, tables["suppliers"], products)
        table_name = rows.ITEM_TABLES[kind]
        items = items.withColumn("image", lit(None).cast("binary"))
        return sink.stage(
            table_name, items.select(*TABLES[table_name].columns, *lineage_cols)
        )

    sink.commit(replace=run_parallel(spark, stage_items, rows.ITEM_TABLES).values())
    dishes = sink.read("dishes").withColumn("kind", lit("dish"))
    commodities = sink.read("commodities").withColumn("kind", lit("commodity"))
    return dishes.unionByName(commodities, allowMissingColumns=True).select(
        *(
            "kind",
            "id",
            "supplier_id",
            rows.supplier_role().alias("supplier_role"),
            *lineage_cols,
        ),
        *("name", "ingredients", "weight", "calories", "allergens", "cost"),
        col("rating").cast("double"),
    )


def gen_order_lines(
    spark: SparkSession, source: Source, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate line items for every order, referencing existing dishes and commodities."""
    tables = open_tables(spark, source)
    item_pools = _build_id_pools(spark, tables, "dishes", "commodities")
    lines = rows.order_lines(
        rows.Batch(spark, seed), tables["delivery_orders"], *item_pools
    )
    return _publish_with_defaults(lines, output, "orders_composition")


def gen_category_links(
    spark: SparkSession, source: Source, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Link 80% of items to one of the existing categories."""
    tables = open_tables(spark, source)
    links = rows.category_links(
        rows.Batch(spark, seed), union_items(tables), IdPool.of(tables["categories"])
    )
    return _publish_with_defaults(links, output, "categories_to_targets")


def gen_discount_links(
    spark: SparkSession, source: Source, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Link every discount to a set of existing dishes and commodities."""
    tables = open_tables(spark, source)
    item_pools = _build_id_pools(spark, tables, "dishes", "commodities")
    links = rows.discount_links(
        rows.Batch(spark, seed), tables["discounts"], *item_pools
    )
    return _publish_with_defaults(links, output, "discount_to_targets")


def _build_id_pools(
    spark: SparkSession, tables: Tables, *table_names: str
) -> list[IdPool]:
    return list(
        run_parallel(spark, lambda name: IdPool.of(tables[name]), table_names).values()
    )


def _publish_with_defaults(
    df: DataFrame, output: str | None, table_name: str
) -> DataFrame:
    return overwrite_table(apply_defaults(df, table_name), output, table_name)

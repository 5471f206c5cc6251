"""Schemas of the fourteen marketplace tables: column types, constraints and foreign keys.

Parquet does not enforce these constraints. They drive load validation, audits and deletes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from enum import StrEnum, auto
from graphlib import TopologicalSorter

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class FieldType(StrEnum):
    """Logical column type, which determines the Spark type and the text format accepted on load."""

    TEXT = auto()
    JSON = auto()
    BIGINT = auto()
    INT = auto()
    SECOND_OF_DAY = auto()
    RATING = auto()
    BOOLEAN = auto()
    TIMESTAMP = auto()
    BINARY = auto()


SPARK_TYPES = {
    FieldType.TEXT: StringType(),
    FieldType.JSON: StringType(),
    FieldType.BIGINT: LongType(),
    FieldType.INT: IntegerType(),
    FieldType.SECOND_OF_DAY: IntegerType(),
    FieldType.RATING: DecimalType(5, 2),
    FieldType.BOOLEAN: BooleanType(),
    FieldType.TIMESTAMP: TimestampNTZType(),
    FieldType.BINARY: BinaryType(),
}


@dataclass(frozen=True)
class Field:
    """A column definition.

    A foreign key references a ``parent`` table. Deleting the parent row deletes the child row if
    ``cascades`` is set, and otherwise sets the key to null. ``loadable`` controls whether a raw
    record may set the column.
    """

    name: str
    kind: FieldType = FieldType.TEXT
    required: bool = False
    max_length: int | None = None
    unique: bool = False
    parent: str | None = None
    cascades: bool = False
    loadable: bool = True

    @property
    def data_type(self) -> DataType:
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is always the serial primary key ``id``."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    @property
    def load_fields(self) -> list[Field]:
        return [field for field in self.fields if field.loadable]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def parents(self) -> set[str]:
        return {field.parent for field in self.foreign_keys}


def _table(name: str, *fields: Field) -> Table:
    serial_id = Field(
        "id", FieldType.BIGINT, required=True, unique=True, loadable=False
    )
    return Table(name, (serial_id, *fields))


def _cascade_fk(name: str, parent: str, required: bool = False) -> Field:
    """Define a foreign key with ``ON DELETE CASCADE`` semantics."""
    return Field(name, FieldType.BIGINT, required, parent=parent, cascades=True)


def _set_null_fk(name: str, parent: str, loadable: bool = True) -> Field:
    """Define a foreign key with ``ON DELETE SET NULL`` semantics."""
    return Field(name, FieldType.BIGINT, parent=parent, loadable=loadable)


_NAME_FIELD = Field("name", required=True, max_length=255)
_RATING_FIELD = Field("rating", FieldType.RATING, required=True)
_DISH_FK = _cascade_fk("dish_id", "dishes")
_COMMODITY_FK = _cascade_fk("commodity_id", "commodities")

# Listed in topological order: parent tables come before their children.
TABLES: dict[str, Table] = {
    table.name: table
    for table in (
        _table(
            "users",
            Field("name", max_length=255),
            Field("surname", max_length=255),
            Field("email", max_length=255, unique=True),
            Field("phone", max_length=50),
            Field("password_hash"),
        ),
        _table(
            "user_addresses",
            _cascade_fk("user_id", "users", required=True),
            Field("address", required=True),
        ),
        _table(
            "user_cards",
            _cascade_fk("user_id", "users", required=True),
            Field("card_number", required=True, max_length=19),
        ),
        _table(
            "payments",
            Field("payment_method", required=True, max_length=50),
            _set_null_fk("card_id", "user_cards"),
            Field("paid_at", FieldType.TIMESTAMP),
            Field("status", required=True),
        ),
        _table(
            "couriers",
            _NAME_FIELD,
            Field("phone", required=True, max_length=50),
            _RATING_FIELD,
        ),
        _table(
            "discounts",
            _NAME_FIELD,
            Field("description", required=True),
            Field("discount_type", required=True, max_length=32),
            Field("terms", FieldType.JSON, required=True),
            Field("active", FieldType.BOOLEAN, required=True),
        ),
        _table(
            "delivery_orders",
            _cascade_fk("user_id", "users"),
            Field("ordered_at", FieldType.TIMESTAMP),
            Field("source_address"),
            Field("target_address"),
            _set_null_fk("courier_id", "couriers"),
            Field("status"),
            _set_null_fk("payment_id", "payments"),
            _set_null_fk("discount_id", "discounts", loadable=False),
        ),
        _table(
            "suppliers",
            _NAME_FIELD,
            Field("work_time_start", FieldType.SECOND_OF_DAY, required=True),
            Field("work_time_end", FieldType.SECOND_OF_DAY, required=True),
            _RATING_FIELD,
            Field("address", required=True),
        ),
        _table(
            "dishes",
            _cascade_fk("supplier_id", "suppliers", required=True),
            _NAME_FIELD,
            Field("cost", FieldType.BIGINT, required=True),
            Field("image", FieldType.BINARY, loadable=False),
            Field("ingredients"),
            Field("weight", FieldType.INT, required=True),
            Field("calories", FieldType.INT, required=True),
            Field("allergens", required=True),
            _RATING_FIELD,
        ),
        _table(
            "commodities",
            _cascade_fk("supplier_id", "suppliers", required=True),
            _NAME_FIELD,
            Field("cost", FieldType.BIGINT, required=True),
            Field("image", FieldType.BINARY, loadable=False),
            Field("ingredients", required=True),
            Field("weight", FieldType.INT, required=True),
            _RATING_FIELD,
        ),
        _table(
            "orders_composition",
            _cascade_fk("order_id", "delivery_orders", required=True),
            _DISH_FK,
            _COMMODITY_FK,
        ),
        _table(
            "discount_to_targets",
            _DISH_FK,
            _COMMODITY_FK,
            _cascade_fk("discount_id", "discounts", required=True),
        ),
        _table("categories", _NAME_FIELD),
        _table(
            "categories_to_targets",
            _DISH_FK,
            _COMMODITY_FK,
            _cascade_fk("category_id", "categories", required=True),
        ),
    )
}


def iter_dependency_levels() -> Iterator[list[str]]:
    """Yield table names grouped by dependency level; each level depends only on earlier ones."""
    sorter = TopologicalSorter({name: table.parents for name, table in TABLES.items()})
    sorter.prepare()
    while level := sorted(sorter.get_ready()):
        yield level
        sorter.done(*level)


# Raw records to be loaded. Delivery is at-least-once: rows sharing a record_id are duplicates.
LOAD_RECORDS = "load_records"
LOAD_RECORD_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("target_table", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("payload", StringType()),
    ]
)

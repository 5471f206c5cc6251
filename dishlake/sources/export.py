"""Reader for marketplace database exports: one ``<table>.parquet`` file or folder per table.

An export contains eleven tables and the raw load records. The other three tables are denormalized
into array columns of the items and discounts, and are reconstructed here by exploding them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from dishlake.schema import LOAD_RECORD_SCHEMA, LOAD_RECORDS, TABLES

DENORMALIZED_TABLES = ("categories", "categories_to_targets", "discount_to_targets")
EXPORTED_TABLES = tuple(name for name in TABLES if name not in DENORMALIZED_TABLES)
# These tables may also have a ``legacy_<table>.parquet`` of unvalidated rows from a legacy system.
LEGACY_TABLES = ("users", "suppliers", "discounts")

_ID_TYPE = LongType()
_CATEGORY_LINK_SCHEMA = (
    StructType()
    .add("link_id", _ID_TYPE)
    .add("category_id", _ID_TYPE)
    .add("name", "string")
)
_TARGET_LINK_SCHEMA = (
    StructType()
    .add("link_id", _ID_TYPE)
    .add("dish_id", _ID_TYPE)
    .add("commodity_id", _ID_TYPE)
)
_ARRAY_COLUMNS = {
    "dishes": StructField("categories", ArrayType(_CATEGORY_LINK_SCHEMA)),
    "commodities": StructField("categories", ArrayType(_CATEGORY_LINK_SCHEMA)),
    "discounts": StructField("targets", ArrayType(_TARGET_LINK_SCHEMA)),
}


class SchemaMismatch(ValueError):
    """Raised when an exported table is missing a declared column or has the wrong type for it."""


def get_export_schema(name: str) -> StructType:
    """Return the declared schema of an exported file, including its array column, if any."""
    if name == LOAD_RECORDS:
        return LOAD_RECORD_SCHEMA
    schema = TABLES[name].struct
    return schema.add(_ARRAY_COLUMNS[name]) if name in _ARRAY_COLUMNS else schema


class ExportReader:
    """Read-only access to an export folder, using the declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read one of the fourteen tables, or the raw load records."""
        match name:
            case "load_records":
                return self._file(name)
            case "categories":
                links_df = self._category_links()
                return links_df.select(
                    col("category_id").alias("id"), "name"
                ).distinct()
            case "categories_to_targets":
                df = self._category_links()
            case "discount_to_targets":
                df = self._entries("discounts", "discount_id")
            case _:
                df = self._file(name)
        return df.select(*TABLES[name].columns)

    def legacy_table(self, name: str) -> DataFrame:
        """Read the legacy rows for one of the ``LEGACY_TABLES``. They use a separate id space."""
        return self.spark.read.schema(TABLES[name].struct).parquet(
            self._path(f"legacy_{name}")
        )

    def dish_links(self) -> DataFrame:
        """Read the dish-category links, scanning only the dishes file; see ``plans.items``."""
        dishes_df = self._file("dishes").select(
            col("id").alias("dish_id"), "cost", "categories"
        )
        return dishes_df.select("dish_id", "cost", inline("categories"))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an exported table as a file stream that picks up newly added files."""
        reader = self.spark.readStream.schema(get_export_schema(name))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark skips files more than a week older than the newest file seen.
        reader = reader.option("maxFileAge", "36500d")
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.folder)
        return reader.parquet(f"{escaped_folder}/{{{name}.parquet}}")

    def verify(self, name: str) -> None:
        """Validate the file's schema, since a read would silently return missing columns as null."""
        actual_types = dict(self.spark.read.parquet(self._path(name)).dtypes)
        mismatches = [
            f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
            for field in get_export_schema(name)
            if actual_types.get(field.name)
            != (expected_type := field.dataType.simpleString())
        ]
        if mismatches:
            raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _file(self, name: str) -> DataFrame:
        return self.spark.read.schema(get_export_schema(name)).parquet(self._path(name))

    def _entries(self, parent_table: str, foreign_key: str) -> DataFrame:
        exploded_links = inline(_ARRAY_COLUMNS[parent_table].name)
        links_df = self._file(parent_table).select(
            col("id").alias(foreign_key), exploded_links
        )
        return links_df.withColumnRenamed("link_id", "id")

    def _category_links(self) -> DataFrame:
        return self._entries("dishes", "dish_id").unionByName(
            self._entries("commodities", "commodity_id"), allowMissingColumns=True
        )

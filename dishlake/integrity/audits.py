"""Full-table constraint audits. The storage format enforces none of the declared constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dishlake.integrity.rules import bad_values, orphans, repeated_values
from dishlake.operators.unions import union_with_label, union_all
from dishlake.schema import TABLES
from dishlake.sources.export import LEGACY_TABLES, ExportReader
from dishlake.sources.tables import Source, open_tables


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per orphaned reference across all eighteen foreign keys, ignoring nulls."""
    tables = open_tables(spark, source)
    violations = {
        name: union_all(
            orphans(tables[name], key, tables) for key in table.foreign_keys
        )
        for name, table in TABLES.items()
        if table.foreign_keys
    }
    return union_with_label(violations, "table_name").drop("rule")


def check_stored_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored values that are missing, too long, malformed or violate a unique constraint."""
    tables = open_tables(spark, source)

    def find_violations(name: str) -> DataFrame:
        duplicates = [
            repeated_values(tables[name], field)
            for field in TABLES[name].fields
            if field.unique
        ]
        return union_all([bad_values(name, tables[name]), *duplicates])

    return union_with_label(
        {name: find_violations(name) for name in TABLES}, "table_name"
    )


def check_legacy_values(spark: SparkSession, export: str) -> DataFrame:
    """Return values that would block a legacy row from being migrated to its target table.

    A value is reported if it is missing, too long or malformed, or if it must be unique and exactly
    matches the value in another legacy or stored row. Ids are not compared, because migrated rows
    are assigned new ones.
    """
    reader = ExportReader(spark, export)

    def find_violations(name: str) -> DataFrame:
        legacy_df = reader.legacy_table(name)
        unique_fields = [field for field in TABLES[name].load_fields if field.unique]
        duplicates = [
            repeated_values(legacy_df, field, reader.table(name))
            for field in unique_fields
        ]
        return union_all([bad_values(name, legacy_df), *duplicates])

    return union_with_label(
        {f"legacy_{name}": find_violations(name) for name in LEGACY_TABLES},
        "table_name",
    )

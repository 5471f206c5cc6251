"""Helpers for formatting entity tables for reports and joining metrics to them.

Reports aggregate narrow rows by key first and join the wide entity row last. Both sides of that
join have one row per id, so it cannot be skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from dishlake.schema import TABLES, Field, FieldType
from dishlake.sources.tables import Tables


def format_table(t: Tables, table_name: str) -> DataFrame:
    """Return a table with ratings cast to double and its image as uppercase hex (``image_hex``)."""
    return t[table_name].select(*map(_format_column, TABLES[table_name].fields))


def _format_column(field: Field) -> Column | str:
    if field.kind == FieldType.RATING:
        return col(field.name).cast("double").alias(field.name)
    if field.kind == FieldType.BINARY:
        return F.hex(field.name).alias(f"{field.name}_hex")
    return field.name


def join_metrics(
    t: Tables, table_name: str, metrics_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a formatted table to ``metrics_df``, whose first column is the unique entity id."""
    return format_table(t, table_name).join(
        metrics_df.withColumnRenamed(metrics_df.columns[0], "id"), "id", how
    )


def count_by(df: DataFrame, key: str, count_col: str) -> DataFrame:
    return df.groupBy(key).agg(count("*").alias(count_col))

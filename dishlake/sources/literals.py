"""Build small DataFrames from literal rows without starting Python workers."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

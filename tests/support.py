"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dishlake.schema import LOAD_RECORD_SCHEMA, LOAD_RECORDS, TABLES, FieldType
from dishlake.sources.export import EXPORTED_TABLES, LEGACY_TABLES, get_export_schema
from dishlake.sources.tables import Tables
from dishlake.sql_equivalents import load_sql

_DEFAULT_VALUES = {
    FieldType.TEXT: "x",
    FieldType.JSON: "{}",
    FieldType.BIGINT: 1,
    FieldType.INT: 1,
    FieldType.SECOND_OF_DAY: 0,
    FieldType.RATING: "3.00",
    FieldType.BOOLEAN: True,
}
_DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def build_arrow_table(name: str, rows: list[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from partial rows, filling in IDs (from 1) and required columns."""
    if name == LOAD_RECORDS:
        return pa.Table.from_pylist(rows, to_arrow_schema(schema))
    complete_rows = []
    for row_id, overrides in enumerate(rows, start=1):
        row = {"id": row_id, "categories": [], "targets": []} | overrides
        for field in TABLES[name].fields:
            value = row.setdefault(
                field.name, _DEFAULT_VALUES[field.kind] if field.required else None
            )
            if field.kind == FieldType.RATING and value is not None:
                row[field.name] = Decimal(str(value))
            elif field.kind == FieldType.TIMESTAMP and isinstance(value, str):
                row[field.name] = datetime.fromisoformat(value)
        complete_rows.append(row)
    return pa.Table.from_pylist(complete_rows, to_arrow_schema(schema))


def make_tables(spark: SparkSession, **rows_by_table: list[dict]) -> Tables:
    dfs = {}
    for name, rows in rows_by_table.items():
        schema = LOAD_RECORD_SCHEMA if name == LOAD_RECORDS else TABLES[name].struct
        dfs[name] = spark.createDataFrame(build_arrow_table(name, rows, schema), schema)
    return Tables.of(spark, **dfs)


def write_export(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write an export with one Parquet directory per table. Omitted tables are written empty."""
    for name in (*EXPORTED_TABLES, LOAD_RECORDS):
        add_parquet_file(folder, name, rows_by_table.get(name, []))
    for name in LEGACY_TABLES:
        legacy_name = f"legacy_{name}"
        add_parquet_file(
            folder,
            legacy_name,
            build_arrow_table(
                name, rows_by_table.get(legacy_name, []), TABLES[name].struct
            ),
        )
    return str(folder)


def add_parquet_file(folder: Path, name: str, rows: list[dict] | pa.Table) -> None:
    table_folder = folder / f"{name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else build_arrow_table(name, rows, get_export_schema(name))
    )
    # Spark ignores the underscore-prefixed temp file, so a running stream never reads a partial write.
    temp_path = table_folder / "_draft"
    part_number = len(list(table_folder.iterdir()))
    pq.write_table(table, temp_path)
    temp_path.rename(table_folder / f"part-{part_number}.parquet")


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_column(folder: str, name: str, column: str) -> list:
    return pq.read_table(f"{folder}/{name}.parquet", columns=[column])[
        column
    ].to_pylist()


def read_file_contents(folder: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def make_load_record(
    record_id: int, batch_id: int, target_table: str, payload: dict | str | None
) -> dict:
    return {
        "record_id": record_id,
        "batch_id": batch_id,
        "target_table": target_table,
        "received_at": datetime(2024, 12, 1 + record_id % 3, 23, 30),
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as sorted tuples, or scalars for a single column."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns or df.columns) == 1 else rows


def connect_duckdb(folder: str):
    connection = duckdb.connect()
    for name in (*EXPORTED_TABLES, LOAD_RECORDS):
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(
    result_df: DataFrame, job_name: str, folder: str, ordered: bool = False
) -> None:
    """Assert that the result has the same schema and rows as the job's SQL equivalent."""
    connection = connect_duckdb(folder)
    sql = load_sql(job_name)
    sql_schema = connection.sql(f"DESCRIBE ({sql}\n)").fetchall()
    expected_dtypes = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in sql_schema
    ]
    assert result_df.dtypes == expected_dtypes
    actual = [comparable(row) for row in result_df.collect()]
    expected = [comparable(row) for row in connection.sql(sql).fetchall()]
    assert not Counter(actual) - Counter(expected), "rows that the SQL does not give"
    assert not Counter(expected) - Counter(actual), "rows that are missing"
    if ordered:
        assert actual == expected


def comparable(row) -> tuple:
    return tuple(
        float(f"{value:.12g}") if isinstance(value, float) else value for value in row
    )


def assert_binomial_count(observed: int, trials: int, probability: float) -> None:
    """Assert that a count is within five standard deviations of the binomial mean."""
    assert abs(observed - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def assert_uniform(samples: list, population) -> None:
    """Assert that the samples come from the population and are uniform across up to ten buckets."""
    sorted_values = sorted(population)
    num_buckets = min(10, len(sorted_values))
    bucket_by_value = {
        value: index * num_buckets // len(sorted_values)
        for index, value in enumerate(sorted_values)
    }
    observed_counts = Counter(bucket_by_value[value] for value in samples)
    for bucket, bucket_size in Counter(bucket_by_value.values()).items():
        assert_binomial_count(
            observed_counts[bucket], len(samples), bucket_size / len(sorted_values)
        )


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

"""A common interface to a job's input tables, regardless of how they are stored."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dishlake.schema import LOAD_RECORD_SCHEMA, LOAD_RECORDS, TABLES
from dishlake.sources.export import ExportReader
from dishlake.sources.literals import create_empty_df
from dishlake.sources.store import Store, is_store


class Tables:
    """The marketplace tables, opened lazily and looked up by name: ``tables["users"]``.

    ``export`` is set only if these are the unmodified tables of that export.
    """

    def __init__(
        self, read_table: Callable[[str], DataFrame], export: ExportReader | None = None
    ):
        self.export = export
        self._read = read_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])

    @classmethod
    def of(cls, spark: SparkSession, **dataframes: DataFrame) -> Tables:
        """Create an instance from the given DataFrames. All other tables are empty."""

        def create_empty_table(name: str) -> DataFrame:
            schema = LOAD_RECORD_SCHEMA if name == LOAD_RECORDS else TABLES[name].struct
            return create_empty_df(spark, schema)

        return cls(create_empty_table).replacing(**dataframes)


Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open the tables of an export or store folder. A ``Tables`` instance is returned as is."""
    if isinstance(source, Tables):
        return source
    if is_store(spark, source):
        return Tables(Store(spark, str(source)).table)
    export = ExportReader(spark, str(source))
    return Tables(export.table, export)

"""Parquet-backed store for the fourteen marketplace tables and their id sequences."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from dishlake.operators.unions import union_with_label
from dishlake.schema import TABLES
from dishlake.sources import files
from dishlake.sources.export import ExportReader
from dishlake.sources.literals import create_empty_df
from dishlake.sources.scratch import new_scratch_path
from dishlake.sources.table_set import MANIFEST_DIR, Staged, TableSet

_EXPORT_KEY = "export"


class TableStats(NamedTuple):
    row_count: int
    next_id: int


def extents(tables: Mapping[str, DataFrame]) -> dict[str, TableStats]:
    """Compute every table's row count and next id (``max(id) + 1``) in a single query."""
    ids_df = union_with_label(
        {name: df.select("id") for name, df in tables.items()}, "name"
    )
    stats_rows = ids_df.groupBy("name").agg(count("*"), F.max("id") + 1).collect()
    return dict.fromkeys(tables, TableStats(0, 1)) | {
        name: TableStats(*stats) for name, *stats in stats_rows
    }


def is_store(spark: SparkSession, location: str) -> bool:
    return files.exists(spark, f"{location}/{MANIFEST_DIR}")


def build_sequence_metadata(next_ids: Mapping[str, int]) -> dict[str, int]:
    """Build the metadata that advances id sequences. Commit it with the rows that used the ids."""
    return {f"next_id:{table}": next_id for table, next_id in next_ids.items()}


class Store(TableSet):
    """The marketplace tables under ``root``. A table that was never written reads as empty.

    A store may be backed by an export. Each table is then the union of the export's rows and the
    rows appended to the store, until the table is replaced.
    """

    def table(self, name: str) -> DataFrame:
        """Read one of the fourteen tables with its declared schema."""
        if name not in TABLES:
            raise KeyError(f"{name} is not a table of a store")
        table_def = TABLES[name]
        stored_df = self.read(name).select(*table_def.columns) if name in self else None
        if self._rests_on_export(name):
            export_df = ExportReader(self.spark, self.note(_EXPORT_KEY)).table(name)
            return export_df if stored_df is None else export_df.unionByName(stored_df)
        return (
            create_empty_df(self.spark, table_def.struct)
            if stored_df is None
            else stored_df
        )

    def next_ids(self, names: Iterable[str]) -> dict[str, int]:
        """Return the next id in each table's sequence. Ids are never reused."""
        sequences = {name: self.note(f"next_id:{name}") for name in names}
        untracked_tables = [
            name for name, next_id in sequences.items() if next_id is None
        ]
        if untracked_tables and self.note(_EXPORT_KEY):
            reader = ExportReader(self.spark, self.note(_EXPORT_KEY))
            export_stats = extents(
                {name: reader.table(name) for name in untracked_tables}
            )
            sequences |= {name: stats.next_id for name, stats in export_stats.items()}
        return {
            name: 1 if next_id is None else next_id
            for name, next_id in sequences.items()
        }

    def extents(self) -> dict[str, TableStats]:
        """Return each table's row count, computed from its files, and its next sequence id."""
        table_stats = extents({name: self.table(name) for name in TABLES})
        export_only_tables = {
            n for n in TABLES if self._rests_on_export(n) and n not in self
        }
        sequences = self.next_ids(TABLES.keys() - export_only_tables)
        return {
            n: TableStats(stats.row_count, sequences.get(n, stats.next_id))
            for n, stats in table_stats.items()
        }

    def commit(
        self, *, replace: Collection[Staged] = (), notes=None, **changes
    ) -> None:
        """Commit the changes, marking replaced tables so they no longer include export rows."""
        replaced_flags = {f"replaced:{staged.table}": True for staged in replace}
        super().commit(
            replace=replace, notes={**replaced_flags, **(notes or {})}, **changes
        )

    def empty(self, name: str, next_id: int | None = None) -> None:
        """Truncate a table and clear its provenance metadata, keeping its schema and sequence."""
        if name in TABLES:
            schema = TABLES[name].struct
            sequence = self.next_ids([name]) if next_id is None else {name: next_id}
            metadata = {**build_sequence_metadata(sequence), f"additions:{name}": None}
        else:
            schema, metadata = self.read(name).schema, {}
        self.commit(replace=[Staged(name, schema, [])], notes=metadata)

    def add(self, staged: Staged, ids: range, job: str | None = None) -> None:
        """Append staged rows, advance the sequence past ``ids`` and record the writing ``job``."""
        metadata = build_sequence_metadata({staged.table: ids.stop})
        if job:
            key = f"additions:{staged.table}"
            metadata[key] = self.note(key, {}) | {job: [ids.start, len(ids)]}
        self.commit(append=[staged], notes=metadata)

    def added_by(self, job: str, table: str) -> range | None:
        """Return the id range that ``job`` appended to ``table``, or ``None`` if it has not yet."""
        if append_info := self.note(f"additions:{table}", {}).get(job):
            first_id, row_count = append_info
            return range(first_id, first_id + row_count)
        return None

    def copy_from(self, source: str) -> None:
        """Base the next commit on an export or another store, without modifying its files.

        This is a shallow clone, so its cost is independent of data size. The source must outlive
        the clone.
        """
        if is_store(self.spark, source):
            self.start_from(TableSet(self.spark, source))
        else:
            self.start_empty({_EXPORT_KEY: files.qualify_path(self.spark, str(source))})

    def _rests_on_export(self, name: str) -> bool:
        return bool(self.note(_EXPORT_KEY)) and not self.note(f"replaced:{name}")


def get_or_create_working_copy(
    spark: SparkSession, source: str, location: str | None = None
) -> Store:
    """Open the store at ``location``, initializing it as a shallow clone of ``source`` if new."""
    store = Store(spark, location or new_scratch_path(spark, "store"))
    if store.version == 0:
        store.copy_from(source)
        store.commit()
    return store

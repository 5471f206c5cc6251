"""Parquet tables under one root directory with atomic multi-table commits.

A plain Parquet append or overwrite that fails midway leaves a partially written table. Here Spark
always writes to a new folder, and a small manifest file then lists the folders of each table::

    <root>/<table>/<write id>/part-*.parquet
    <root>/_manifests/0000000007.json

Readers use the latest manifest, so they never see an incomplete write. Nothing is overwritten.
A writer can ``purge`` the superseded folders that it wrote itself; for those of earlier runs,
``unlisted_folders`` tells a retention job what it may delete. Only one writer at a time is
supported, and a commit fails if another writer has committed a newer manifest.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from dishlake.sources import files
from dishlake.sources.literals import create_empty_df
from dishlake.sources.scratch import new_scratch_path

MANIFEST_DIR = "_manifests"
# ``compact`` skips partitions with fewer folders than this.
COMPACTION_THRESHOLD = 16
_PARTITION_KEY = "partition"


class ConcurrentWrite(RuntimeError):
    """Another writer committed first. None of this commit's changes became visible."""


@dataclass(frozen=True)
class Staged:
    """A written but uncommitted set of folders, and the existing folders they supersede."""

    table: str
    struct: StructType
    folders: list[str]
    supersedes: Collection[str] = ()

    def instead_of(self, folders: Collection[str]) -> Staged:
        return Staged(self.table, self.struct, self.folders, frozenset(folders))


def parse_partition(folder: str) -> str:
    """Return a folder's partition value, or an empty string if the table is unpartitioned."""
    value = folder.rpartition("/")[2].partition(f"{_PARTITION_KEY}=")[2]
    return "null" if value == "__HIVE_DEFAULT_PARTITION__" else value


class TableSet:
    """A snapshot of the tables under ``root`` at open time, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self._lock = threading.Lock()
        self._written: list[files.TempFolder] = []
        self._manifest: dict[str, Any] = {"version": 0, "tables": {}, "notes": {}}
        folder = f"{self.root}/{MANIFEST_DIR}"
        if names := [
            name for name in files.list_names(spark, folder) if name.endswith(".json")
        ]:
            self._manifest = json.loads(files.read_text(spark, f"{folder}/{names[-1]}"))

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value committed with the tables, such as a job's progress."""
        return self._manifest["notes"].get(key, default)

    def partitions(self, table: str) -> list[str]:
        return sorted({parse_partition(folder) for folder in self.folders(table)})

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        all_folders = self._manifest["tables"][table]["folders"]
        return [
            f
            for f in all_folders
            if partitions is None or parse_partition(f) in partitions
        ]

    def size_in_bytes(self, folder: str) -> int:
        return files.size_in_bytes(self.spark, self._path(folder))

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table's committed rows, optionally pruned to the given partitions."""
        return self._scan(self._struct(table), self.folders(table, partitions))

    def read_all_files(self, table: str) -> DataFrame:
        """Read all of a table's files under ``root``, including those not in the manifest."""
        reader = self.spark.read.schema(self._struct(table)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._path(table))

    def read_staged(self, staged: Staged) -> DataFrame:
        return self._scan(staged.struct, staged.folders)

    def stage(
        self, table: str, df: DataFrame, partition: Column | None = None
    ) -> Staged:
        """Write to a new folder, partitioned by ``partition`` (a number, date or simple string)."""
        temp_folder = files.TempFolder(self.spark, self._path(table))
        self._written.append(temp_folder)
        folder = f"{table}/{temp_folder.name}"
        if partition is None:
            df.write.parquet(self._path(folder))
            folders = [folder]
        else:
            writer = df.withColumn(_PARTITION_KEY, partition).write.partitionBy(
                _PARTITION_KEY
            )
            writer.parquet(self._path(folder))
            names = files.list_names(self.spark, self._path(folder))
            folders = [f"{folder}/{name}" for name in names if parse_partition(name)]
        return Staged(table, df.schema, folders)

    def commit(
        self,
        *,
        append: Collection[Staged] = (),
        replace: Collection[Staged] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit staged writes and metadata (``notes``).

        Appended writes replace the folders that they supersede. A note set to ``None`` is
        removed.
        """
        with self._lock:
            tables = dict(self._manifest["tables"])
            for staged in replace:
                tables.pop(staged.table, None)
            for staged in (*replace, *append):
                folders = tables.get(staged.table, {}).get("folders", [])
                retained = [
                    folder for folder in folders if folder not in staged.supersedes
                ]
                schema = staged.struct.jsonValue()
                tables[staged.table] = {
                    "schema": schema,
                    "folders": retained + staged.folders,
                }
            merged_notes = {**self._manifest["notes"], **(notes or {})}
            self._write_manifest(
                tables, {k: v for k, v in merged_notes.items() if v is not None}
            )

    def compact(self, table: str, min_folders: int = COMPACTION_THRESHOLD) -> None:
        """Compact the small folders of each partition that has at least ``min_folders``.

        A folder is included only if the smaller ones add up to at least its size, so a row is
        rewritten at most once each time its partition doubles in size.
        """
        for partition in self.partitions(table):
            folders = self.folders(table, [partition])
            if len(folders) < min_folders:
                continue
            sizes, folders = zip(
                *sorted((self.size_in_bytes(f), f) for f in folders), strict=True
            )
            eligible = [
                i for i, total in enumerate(accumulate(sizes)) if 2 * sizes[i] <= total
            ]
            if to_compact := folders[: max(eligible, default=-1) + 1]:
                df = self._scan(self._struct(table), to_compact)
                staged = self.stage(table, df, lit(partition) if partition else None)
                self.commit(append=[staged.instead_of(to_compact)])

    def purge(self) -> list[str]:
        """Delete the unreferenced folders written by this instance and return their paths.

        DataFrames read from them become invalid. Folders of other writers are not deleted.
        """
        unreferenced = set(self.unlisted_folders())
        superseded = [folder for folder in self._written if folder.path in unreferenced]
        for folder in superseded:
            folder.remove()
        return [folder.path for folder in superseded]

    def start_from(self, other: TableSet) -> None:
        """Base the next commit on a shallow clone of another table set, sharing its files."""
        tables = {
            name: entry
            | {"folders": [other._path(folder) for folder in entry["folders"]]}
            for name, entry in other._manifest["tables"].items()
        }
        self._manifest = other._manifest | {"version": self.version, "tables": tables}

    def start_empty(self, notes: Mapping[str, Any] | None = None) -> None:
        """Base the next commit on an empty table set."""
        self._manifest = {
            "version": self.version,
            "tables": {},
            "notes": dict(notes or {}),
        }

    def unlisted_folders(self) -> list[str]:
        """List folders of superseded or aborted writes that the latest manifest does not reference.

        An active writer, or a shallow clone of an older version, may still need them.
        """
        referenced = {
            self._path(folder).removesuffix(
                f"/{_PARTITION_KEY}={parse_partition(folder)}"
            )
            for entry in self._manifest["tables"].values()
            for folder in entry["folders"]
        }
        all_folders = (
            self._path(f"{table}/{write_id}")
            for table in self._manifest["tables"]
            for write_id in files.list_names(self.spark, self._path(table))
        )
        return [folder for folder in all_folders if folder not in referenced]

    def _write_manifest(self, tables: dict, notes: dict) -> None:
        manifest = {"version": self.version + 1, "tables": tables, "notes": notes}
        name = f"{manifest['version']:010d}.json"
        try:
            files.write_text_if_absent(
                self.spark, self._path(MANIFEST_DIR), name, json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWrite(f"{self.root} changed since it was opened") from error
        self._manifest = manifest

    def _path(self, folder: str) -> str:
        """Resolve a folder: owned ones are relative to the root, shared ones are full URIs."""
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def _struct(self, table: str) -> StructType:
        return StructType.fromJson(self._manifest["tables"][table]["schema"])

    def _scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self._path, folders))


def open_output_tables(spark: SparkSession, output: str | None, label: str) -> TableSet:
    """Open a job's output tables at ``output``, or in a scratch folder if no path is given."""
    return TableSet(spark, output or new_scratch_path(spark, label))


def overwrite_table(
    df: DataFrame, output: str | None, table: str, partition: Column | None = None
) -> DataFrame:
    """Overwrite one table under ``output`` and read it back."""
    tables = open_output_tables(df.sparkSession, output, table)
    tables.commit(replace=[tables.stage(table, df, partition)])
    return tables.read(table)

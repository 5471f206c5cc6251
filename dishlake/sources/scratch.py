"""Scratch tables for intermediate results, stored in the cluster's shared checkpoint folder.

They are plain Parquet files that any executor can read, so they survive executor loss.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dishlake.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_app_folders: dict[str, str] = {}
_lock = threading.Lock()
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def runs_on_one_machine(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the temp folder in local mode only."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not runs_on_one_machine(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up when the ``scratch_scope`` or Spark application ends."""
    return (
        f"{_current_scope.get() or _get_app_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside this context when it exits."""
    with files.temporary_folder(spark, _get_app_folder(spark), "scope") as folder:
        token = _current_scope.set(folder)
        try:
            yield
        finally:
            _current_scope.reset(token)


def _get_app_folder(spark: SparkSession) -> str:
    parent = get_checkpoint_folder(spark)
    with _lock:
        if parent not in _app_folders:
            _app_folders[parent] = files.create_app_temp_folder(
                spark, parent, "dishlake"
            )
        return _app_folders[parent]


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage.

    Unlike a checkpoint, a Parquet table has size statistics and supports column pruning.
    """
    return _written(df, new_scratch_path(df.sparkSession, label))


def materialize_job_result(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``job`` and delete the intermediate scratch tables it created."""
    folder = new_scratch_path(spark, label)
    with scratch_scope(spark):
        return _written(job(), folder)


def _written(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)

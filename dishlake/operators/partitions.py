"""Partition sizing by row count, so that larger inputs produce more tasks, not larger ones."""

from __future__ import annotations

import math
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = 1_000_000
BYTES_PER_TASK = 8 << 20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_lock = threading.Lock()
_active_scopes: list[SparkSession] = []
_saved_settings: dict[SparkSession, dict[str, str | None]] = {}


def estimate_task_count(row_count: int) -> int:
    return max(1, math.ceil(row_count / ROWS_PER_TASK))


@contextmanager
def bounded_tasks(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Limit task size for actions in this context that shuffle up to ``row_count`` rows.

    Adaptive query execution coalesces shuffle partitions up to 64 MB of compressed data. For
    key-only data that is millions of rows, which take many times the space once sorted or hashed.
    It also never exceeds the session's initial partition count. Both settings are adjusted here,
    and the original values are restored when the session's last active context exits.
    """
    with _lock:
        num_partitions = max(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), estimate_task_count(row_count)
        )
        advisory_size = min(
            _parse_byte_size(spark.conf.get(_ADVISORY_PARTITION_SIZE_KEY)),
            BYTES_PER_TASK,
        )
        overrides = {
            _SHUFFLE_PARTITIONS_KEY: str(num_partitions),
            _ADVISORY_PARTITION_SIZE_KEY: str(advisory_size),
        }
        _saved_settings.setdefault(
            spark, {key: spark.conf.get(key, None) for key in overrides}
        )
        _apply_settings(spark, overrides)
        _active_scopes.append(spark)
    try:
        yield
    finally:
        with _lock:
            _active_scopes.remove(spark)
            if spark not in _active_scopes:
                _apply_settings(spark, _saved_settings.pop(spark))


def _apply_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")

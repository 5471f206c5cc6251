"""A skew-resistant join for cases where a few keys account for much of the left side.

A single customer, dish or null key can appear on a third of all rows, and a shuffle join sends
them all to one task. Adaptive query execution (AQE) splits skewed partitions only for some plan
shapes: not, for example, when the other side was just aggregated. ``skew_join`` handles them all.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

SAMPLE_FRACTION = 0.02
# Minimum fraction of rows for a key to count as hot, which caps the number of hot keys at 1,000.
MIN_HOT_KEY_FRACTION = 0.001
MIN_HOT_KEY_SAMPLES = 10
MAX_SALT_BUCKETS = 4096

_SALT_COLUMN = "_salt"
_BYTES_PER_KEY = 16

_sampling_lock = threading.Lock()
log = logging.getLogger(__name__)


def skew_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``table`` with few rows per key.

    If either side is within the session's broadcast threshold, this is a plain join. Otherwise,
    hot keys are detected by sampling. Their rows are salted with a hash of the ``spread_by``
    columns, and only the matching rows of ``table`` are replicated to every salt bucket. The salt
    is deterministic per row, so a retried task partitions its rows the same way.

    ``key_source`` is a DataFrame with the same key columns that is cheaper to sample than ``df``,
    usually its source table. It affects only partition balance, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied rows")
    keys = _as_column_list(on)
    source_df = df if key_source is None else key_source
    hot_hashes = (
        []
        if _has_small_input(source_df) or _can_broadcast(table)
        else get_hot_key_hashes(source_df, keys)
    )
    if not hot_hashes:
        return df.join(table, keys, how)

    num_salts = min(4 * get_shuffle_partitions(df), MAX_SALT_BUCKETS)
    log.info(
        "spreading %d hot values of %s over %d salts",
        len(hot_hashes),
        ", ".join(keys),
        num_salts,
    )
    typed_keys = ", ".join(
        f"CAST(`{key}` AS {dtype})" for key, dtype in source_df.select(*keys).dtypes
    )
    is_hot = expr(
        f"xxhash64({typed_keys}) IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    )
    salt = pmod(F.hash(*_as_column_list(spread_by)), lit(num_salts))
    salted_df = df.withColumn(_SALT_COLUMN, when(is_hot, salt).otherwise(0))
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated_df = table.withColumn(_SALT_COLUMN, explode(sequence(lit(0), max_salt)))
    return salted_df.join(replicated_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def prefilter_by_keys(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Prune rows whose bigint ``key`` is not in ``filter_df`` before any shuffle (best effort).

    Spark estimates a filtered table at its unfiltered size, and so shuffles the entire other side
    of the join. This computes key statistics for ``filter_df`` first. The key range is pushed down
    to the scan, which skips most files when ids increase over time, and a small enough key set is
    broadcast for a semi join.
    """
    if _has_small_input(df):
        return df
    keys_df = filter_df.select(key)
    key_count, min_key, max_key = keys_df.agg(
        count(key), F.min(key), F.max(key)
    ).first()
    in_range_df = df.where(col(key).between(min_key, max_key))
    if key_count * _BYTES_PER_KEY <= _get_broadcast_threshold(
        df
    ) and not _can_broadcast(filter_df):
        return in_range_df.join(broadcast(keys_df), key, "left_semi")
    return in_range_df


@contextmanager
def shuffled_once(table: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield ``table`` prepared so that joins on its unique ``key`` do not reshuffle it.

    A table too large to broadcast is repartitioned by the key and cached until the context exits.
    """
    if _can_broadcast(table):
        yield table
        return
    cached_df = (
        table.repartition(get_shuffle_partitions(table), key)
        .sortWithinPartitions(key)
        .persist()
    )
    try:
        # Spark uses a cached DataFrame's partitioning only after the cache is materialized.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def get_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> tuple[int, ...]:
    """Return the hashes of keys, including null, that would each fill half a shuffle partition.

    The result is cached, so all joins on the same column of a table share one sample.
    """
    hashes = df.select(xxhash64(*keys).alias("key_hash"))
    plan = hashes._jdf.queryExecution().optimizedPlan()
    cache_key = _HotKeyCacheKey(plan.semanticHash(), _estimate_input_bytes(df), hashes)
    with _sampling_lock:
        return _sample_hot_keys(
            cache_key, max(MIN_HOT_KEY_FRACTION, 0.5 / get_shuffle_partitions(df))
        )


@dataclass(frozen=True)
class _HotKeyCacheKey:
    """Cache key that identifies a DataFrame of key hashes by its optimized plan and input size."""

    plan_hash: int
    input_bytes: int
    hashes: DataFrame = field(compare=False)


@lru_cache(maxsize=256)
def _sample_hot_keys(column: _HotKeyCacheKey, share: float) -> tuple[int, ...]:
    key_counts = (
        column.hashes.sample(SAMPLE_FRACTION, seed=0).groupBy("key_hash").count()
    )
    sample_size = key_counts.agg(F.sum("count")).scalar()
    hot_keys = key_counts.where(
        col("count") >= greatest(sample_size * share, lit(MIN_HOT_KEY_SAMPLES))
    )
    return tuple(sorted(row.key_hash for row in hot_keys.collect()))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _as_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _get_broadcast_threshold(df)


def _has_small_input(df: DataFrame) -> bool:
    """Return whether the total input of ``df`` is too small to overload a single task."""
    return _estimate_input_bytes(df) <= _get_broadcast_threshold(df)


def _estimate_input_bytes(df: DataFrame) -> int:
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(i).computeStats().sizeInBytes()))
        for i in range(scans.size())
    )

"""Helpers to read a corpus, stage intermediate results and join them back to the documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from dishlake.sources.scratch import materialize

# Composite key that distinguishes documents even when ids are null or duplicated.
DOC_KEY = ("doc_id", "text_hash")

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of non-empty words."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def document_key() -> dict[str, Column]:
    return {
        "doc_id": col("doc_id").cast("bigint"),
        "text_hash": xxhash64(text_or_empty()),
    }


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only the ``DOC_KEY`` columns and ``text``, to avoid column name collisions."""
    key_cols = (column.alias(name) for name, column in document_key().items())
    return docs.select(*key_cols, text_or_empty().alias("text"))


def temp_column_name() -> str:
    """Return a unique temporary column name that does not collide with the caller's columns."""
    return f"column_{uuid.uuid4().hex}"


def join_results(
    df: DataFrame,
    results: DataFrame,
    columns: Callable[[Column], dict[str, Column]] = lambda result: {},
    *,
    where: Callable[[Column], Column] = lambda result: lit(True),
    on: dict[str, Column] | None = None,
) -> DataFrame:
    """Left join ``df`` to the staged ``results``, then filter by ``where`` and add ``columns``.

    Both callbacks receive the matching result row as a struct, or null if there is no match.
    ``on`` maps each join key in ``results`` to an expression over ``df`` and defaults to
    ``DOC_KEY``. Both sides are read from tables, so adaptive query execution can split the skewed
    partitions caused by heavily duplicated rows.
    """
    if on is None:
        # Per-document results grow with the corpus, so use a sort-merge join at every size.
        on, results = document_key(), results.hint("merge")
    key_name = temp_column_name()
    result_name = temp_column_name()
    result = col(result_name)
    # Compute the join keys first so the text is not shuffled unless it is needed downstream.
    keyed_df = df.withColumn(
        key_name, struct(*(value.alias(key) for key, value in on.items()))
    )
    join_condition = reduce(
        and_, (result[key].eqNullSafe(col(key_name)[key]) for key in on)
    )
    joined = keyed_df.join(
        results.select(struct("*").alias(result_name)), join_condition, "left"
    )
    return (
        joined.where(where(result))
        .withColumns(columns(result))
        .drop(key_name, result_name)
    )


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and delete its shuffle files immediately."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, label)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query in this block as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MB, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

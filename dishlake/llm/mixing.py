"""Mix sources to target weights using Poisson resampling.

Each source's repetition rate is its target output size divided by its input size. Each document is
replicated a Poisson-distributed number of times with that rate as the mean, so the targets are met
in expectation without having to rank documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from dishlake.functions.evaluation import let
from dishlake.llm.corpus import join_results, stage, temp_column_name, text_or_empty

EXPONENT = 0.5
# Copies are generated in chunks of this size, which can be distributed across tasks.
_COPIES_PER_CHUNK = 256


def compute_repetition_rates(
    docs_df: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = EXPONENT,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return each ``source`` with its ``size``, target ``share`` and repetition ``rate``.

    Size is the number of text characters, or the sum of ``size`` if given. The target output size
    is ``epochs`` times the input size. ``weights`` need not sum to one, and unlisted sources get
    weight zero. By default, weights are sizes to the power ``exponent``, which downweights large
    sources. Null is treated as a regular source. A source of size zero has rate zero. Its weight,
    and that of any source missing from the input, is redistributed among the others.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    doc_size = length(text_or_empty()) if size is None else size
    sizes_df = stage(
        docs_df.groupBy("source").agg(F.sum(doc_size).cast("double").alias("size")),
        "sizes",
    )
    weight = (
        F.pow("size", exponent) if weights is None else _lookup_source_weight(weights)
    )
    weight = when(col("size") > 0, weight)
    total_size, total_weight = sizes_df.agg(F.sum("size"), F.sum(weight)).first()
    share = coalesce(weight / (total_weight or 1.0), lit(0.0))
    rate = try_divide(share * epochs * (total_size or 0.0), "size")
    return sizes_df.select(
        "*", share.alias("share"), coalesce(rate, lit(0.0)).alias("rate")
    )


def mix_sources(
    docs_df: DataFrame,
    rates_df: DataFrame | None = None,
    seed: int = 0,
    copy_column: str = "copy",
) -> DataFrame:
    """Return randomly ordered copies of the documents, numbered from 0 in ``copy_column``.

    ``rates_df`` has one ``rate`` per ``source`` and defaults to ``compute_repetition_rates``. Copy
    counts and order are derived from hashes of the seed, id, source and text, so they are
    deterministic across task retries. Any of these may be null, and duplicate rows get the same
    copy count. Other columns pass through, but an existing ``copy_column`` is overwritten.
    """
    rates_df = compute_repetition_rates(docs_df) if rates_df is None else rates_df
    rates_df = stage(rates_df.select("source", col("rate").cast("double")), "rates")
    count_col = temp_column_name()
    chunk_col = temp_column_name()
    row_hash = xxhash64(lit(seed), "doc_id", "source", text_or_empty())
    uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52

    def sample_copy_count(match: Column) -> dict[str, Column]:
        return {count_col: let(uniform, lambda u: poisson_quantile(u, match["rate"]))}

    with_counts_df = join_results(
        docs_df, rates_df, sample_copy_count, on={"source": col("source")}
    )
    chunk_starts = when(
        col(count_col) > 0, sequence(lit(0), col(count_col) - 1, lit(_COPIES_PER_CHUNK))
    )
    chunks_df = with_counts_df.withColumn(chunk_col, explode(chunk_starts))
    if not rates_df.where(col("rate") > _COPIES_PER_CHUNK).isEmpty():
        chunks_df = chunks_df.repartition(row_hash, col(chunk_col))
    copy_indices = sequence(
        col(chunk_col), least(col(chunk_col) + _COPIES_PER_CHUNK, col(count_col)) - 1
    )
    copies_df = chunks_df.withColumn(copy_column, explode(copy_indices)).drop(
        count_col, chunk_col
    )

    # Hash partitioning and then sorting by hash within partitions shuffles all rows uniformly. The
    # rebalance hint lets adaptive query execution split a partition skewed by one duplicated row.
    sort_key_col = temp_column_name()
    keyed_df = copies_df.withColumn(sort_key_col, xxhash64(row_hash, copy_column))
    return (
        keyed_df.hint("rebalance", sort_key_col)
        .sortWithinPartitions(sort_key_col)
        .drop(sort_key_col)
    )


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF is at least ``uniform``.

    Terms are summed relative to the first significant one, nine standard deviations below the
    mean, which avoids underflow and limits the number of terms for large means.
    """
    half_width = 9 * sqrt(mean)
    min_count = greatest(floor(mean - half_width), lit(0))
    counts = sequence(min_count, ceil(mean + half_width) + 16)

    def accumulate_cdf(threshold: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            total = acc.total + acc.term
            n_below = acc.below + (total < threshold).cast("int")
            return _poisson_state(acc.term * mean / (count + 1), total, n_below)

        return aggregate(counts, _poisson_state(lit(1.0), lit(0.0), lit(0)), add_term)

    return (
        min_count + let(uniform * accumulate_cdf(lit(0.0)).total, accumulate_cdf).below
    )


def _poisson_state(term: Column, total: Column, n_below: Column) -> Column:
    return struct(term.alias("term"), total.alias("total"), n_below.alias("below"))


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    non_null_entries = [
        (source, float(weight))
        for source, weight in weights.items()
        if source is not None
    ]
    weight_map = create_map(
        *(lit(item) for entry in non_null_entries for item in entry)
    )
    source = col("source").cast("string")
    null_source_weight = lit(float(weights.get(None, 0)))
    return when(source.isNull(), null_source_weight).otherwise(
        weight_map.cast("map<string,double>")[source]
    )

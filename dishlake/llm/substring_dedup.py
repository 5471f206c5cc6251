"""Word-level exact substring deduplication using super-k-mer partitioning.

This follows disk-based k-mer counters (Li et al., "Memory efficient minimum substring
partitioning", VLDB 2013), with words as the symbols. Consecutive windows that share a minimiser
form a super-k-mer, which is shuffled to the minimiser's bucket as one packed string, about a tenth
of the size of its individual windows. Each bucket then sorts its windows to get exact counts.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_extract_all, size, when

from dishlake.functions.arrays import joined_range
from dishlake.functions.evaluation import let
from dishlake.llm.arrays import find_run_offsets
from dishlake.llm.corpus import join_results, text_or_empty, split_on_whitespace
from dishlake.llm.minimisers import WordSequences
from dishlake.llm.passages import (
    DedupStrategy,
    between,
    find_repeated_spans,
    spans_or_empty,
    total_span_length,
)

WINDOW_WORDS = 35
MINIMISER_WORDS = 6
BUCKET_BYTES = 128 << 10


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including the first and repeats within one document. Duplicates
    are detected on the original input. Words are split on ASCII whitespace and compared without
    normalisation. Buckets larger than ``bucket_bytes`` are split, which does not affect the result.

    Every row is returned, with these columns:

    - ``text``: the remaining text. Each retained word keeps its trailing whitespace.
    - ``removed``: the removed spans, as ``start`` and exclusive ``end`` word offsets.
    - ``n_words`` and ``n_removed``: the number of input words and of removed words.

    A null text stays null and has zero words. Ids are ignored and may be null or duplicated: two
    identical rows count as two occurrences. Other columns pass through, unless their names collide
    with those above.
    """
    strategy = DedupStrategy(
        units=WordSequences,
        width=window,
        gram=min(MINIMISER_WORDS, (window + 1) // 2),
        keep_first=False,
        long_pieces=False,
        lane_bytes=bucket_bytes,
        judge=partial(_count_by_sorting, width=window),
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "text": when(result.isNull(), col("text")).otherwise(
                _remove_word_spans(result["spans"])
            ),
            "removed": spans_or_empty(result),
            "n_words": size(split_on_whitespace(text_or_empty())).cast("bigint"),
            "n_removed": total_span_length(spans_or_empty(result)),
        }

    return join_results(docs, find_repeated_spans(docs, strategy), build_output_columns)


def _remove_word_spans(spans: Column) -> Column:
    def concat_remaining_words(words: Column) -> Column:
        return between(spans, size(words), partial(joined_range, words))

    words_with_whitespace = regexp_extract_all(
        text_or_empty(), lit(r"(?:^\s+)?\S+\s*"), 0
    )
    return let(words_with_whitespace, concat_remaining_words)


def _count_by_sorting(
    pieces: pa.RecordBatch,
    units: WordSequences,
    starts: np.ndarray,
    owners: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the duplicated windows and the first occurrences in these super-k-mers."""
    codes = units.words.dictionary_encode().indices.to_numpy()
    windows = (
        sliding_window_view(codes, width)[starts]
        .view(f"S{codes.itemsize * width}")
        .ravel()
    )
    order = windows.argsort(kind="stable")
    run_offsets = find_run_offsets(windows[order])
    counts = np.diff(run_offsets)
    is_duplicate, is_first = np.zeros((2, len(starts)), bool)
    is_duplicate[order] = (counts > 1).repeat(counts)
    is_first[order[run_offsets[:-1]]] = True
    return is_duplicate, is_first

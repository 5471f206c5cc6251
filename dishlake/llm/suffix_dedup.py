"""Byte-level exact substring deduplication against earlier documents, using suffix arrays.

A single suffix array over the whole corpus would not fit on one machine. Instead, ``passages``
shuffles all copies of a substring to the same small partition (a lane), and each lane gets its own
suffix array, in which equal substrings are adjacent (Lee et al., "Deduplicating training data makes
language models better", ACL 2022).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    make_valid_utf8,
    octet_length,
    substring,
    when,
)

from dishlake.functions.evaluation import let
from dishlake.llm.arrays import sliding_uint64_view, low_byte_mask, find_run_offsets
from dishlake.llm.corpus import join_results, text_or_empty
from dishlake.llm.minimisers import ByteSequences, find_window_starts
from dishlake.llm.passages import (
    DedupStrategy,
    between,
    find_repeated_spans,
    spans_or_empty,
    total_span_length,
)
from dishlake.llm.suffix_array import suffix_arrays

MATCH_BYTES = 50
MINIMISER_BYTES = 32
LANE_BYTES = 64 << 10


def remove_earlier_matches(
    docs: DataFrame, min_length: int = MATCH_BYTES, lane_bytes: int = LANE_BYTES
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs in a document with a smaller id.

    Matching uses the UTF-8 bytes of the original input and never crosses document boundaries.
    Repeats within one document are kept. ``lane_bytes`` is a soft limit on the input size of one
    suffix array and does not affect the result.

    Every row is returned, with these columns:

    - ``kept_bytes``: the exact remaining bytes.
    - ``text``: the remaining text, with U+FFFD in place of partially removed characters.
    - ``removed``: the maximal removed spans, as ``start`` and exclusive ``end`` byte offsets.
    - ``n_bytes`` and ``n_removed``: the number of input bytes and of removed bytes.

    A null text stays null and has zero bytes. Rows with the same id are not deduplicated against
    each other, and null ids sort last. Other columns pass through, unless their names collide with
    those above.
    """
    strategy = DedupStrategy(
        units=ByteSequences,
        width=min_length,
        gram=min(MINIMISER_BYTES, (2 * min_length + 2) // 3),
        keep_first=True,
        long_pieces=True,
        lane_bytes=lane_bytes,
        judge=partial(_match_in_suffix_arrays, width=min_length),
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = spans_or_empty(result)
        valid_utf8_text = _remove_byte_spans(spans, make_valid_utf8)
        return {
            "kept_bytes": _remove_byte_spans(spans, lambda segment: segment).cast(
                "binary"
            ),
            "text": when(result.isNull(), col("text")).otherwise(valid_utf8_text),
            "removed": spans,
            "n_bytes": octet_length(text_or_empty()).cast("bigint"),
            "n_removed": total_span_length(spans),
        }

    return join_results(docs, find_repeated_spans(docs, strategy), build_output_columns)


def _remove_byte_spans(
    spans: Column, transform_segment: Callable[[Column], Column]
) -> Column:
    def concat_remaining_bytes(data: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            return transform_segment(
                substring(data, start + 1, end - start).cast("string")
            )

        return between(spans, length(data), extract_segment)

    return let(text_or_empty().cast("binary"), concat_remaining_bytes)


def _match_in_suffix_arrays(
    pieces: pa.RecordBatch,
    units: ByteSequences,
    starts: np.ndarray,
    owners: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the windows found in an earlier document of their lane, and its complement.

    Identical pieces are deduplicated before indexing and attributed to their earliest document.
    """
    doc_ranks = (
        pc.rank(pieces["doc_id"], tiebreaker="dense").to_numpy().astype(np.int32)
    )
    encoded = pieces["piece"].dictionary_encode()
    distinct_pieces = ByteSequences(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    first_indices = np.unique(codes, return_index=True)[1]
    piece_ranks = doc_ranks[first_indices]
    np.minimum.at(piece_ranks, codes, doc_ranks)

    lane_offsets = distinct_pieces.bounds[
        find_run_offsets(pieces["lane"].to_numpy()[first_indices])
    ]
    min_ranks = _find_earliest_occurrences(
        distinct_pieces, lane_offsets, piece_ranks, width
    )
    is_duplicate = (
        doc_ranks[owners]
        > min_ranks[
            starts + (distinct_pieces.bounds[codes] - units.bounds[:-1])[owners]
        ]
    )
    return is_duplicate, ~is_duplicate


def _find_earliest_occurrences(
    pieces: ByteSequences, lane_offsets: np.ndarray, doc_ranks: np.ndarray, width: int
) -> np.ndarray:
    """Return each window's minimum document rank within its lane, indexed by window start."""
    starts, owners = find_window_starts(pieces.bounds, width)
    window_ranks = np.zeros(len(pieces.data), np.int32)
    window_ranks[starts] = doc_ranks[owners]
    suffixes = suffix_arrays(pieces.data, lane_offsets).astype(np.int64)
    # Ranks are 1-based, so this drops suffixes too close to the end of their piece to fit a window.
    suffixes = suffixes.compress(window_ranks[suffixes] > 0)

    uint64_view = sliding_uint64_view(pieces.data)
    is_run_boundary = np.zeros(len(suffixes) + 1, bool)
    is_run_boundary[[0, -1]] = True
    for offset in range(0, width, 8):
        prefixes = uint64_view[offset:][suffixes] & low_byte_mask(width - offset)
        is_run_boundary[1:-1] |= prefixes[1:] != prefixes[:-1]
    run_offsets = is_run_boundary.nonzero()[0]
    window_ranks[suffixes] = np.minimum.reduceat(
        window_ranks[suffixes], run_offsets[:-1]
    ).repeat(np.diff(run_offsets))
    return window_ranks

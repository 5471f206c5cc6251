"""Distributed detection of duplicate windows, shared by the passage deduplication operators.

1. Count minimisers to find those that occur more than once. This shuffles six bytes per minimiser
   and prunes most of the corpus, because a window with a unique minimiser is itself unique.
2. Extract the remaining windows as text segments and route each to a shard based on its minimiser.
3. Measure the shards and salt the large ones into sub-partitions ("lanes") of bounded size. The
   operator's ``judge`` callback finds the duplicates within each lane.
4. Lanes of a salted shard are processed independently, so resolve duplicates across lanes with a
   final aggregation of the unresolved windows, grouped by window text.

Hashes are only used for partitioning. Windows are compared by content, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    least,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from dishlake.functions.arrays import index_range
from dishlake.functions.evaluation import let
from dishlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    mix64,
    iter_chunk_slices,
    rebatch_by_key,
)
from dishlake.llm.corpus import (
    DOC_KEY,
    limit_arrow_batch_size,
    select_key_and_text,
    get_shuffle_partitions,
    stage,
)
from dishlake.llm.groups import cluster_by_keys, salt_groups
from dishlake.llm.minimisers import (
    MinimiserRuns,
    UnitSequences,
    find_minimiser_runs,
    find_window_starts,
)
from dishlake.operators.joins import skew_join
from dishlake.sources.scratch import materialize_job_result

BLOCK_BYTES = 4 << 20
MINIMISERS_PER_BUCKET = 500_000
SORT_PARTITION_BYTES = 16 << 20
MATCH_BATCH_BYTES = 1 << 20

# Width, in units, of a position bin within a block. Also roughly bounds the windows per segment.
_POSITION_BIN_WIDTH = 512
_NUM_POSITION_BINS = 1 << 15
# ``print`` is the anchor's 32-bit fingerprint. ``note`` is twice the position bin of its first
# occurrence, plus one if it occurs again in the block.
_OCCURRENCE_DTYPE = np.dtype([("print", "<u4"), ("note", "<u2")])
_ROUTE_DTYPE = np.dtype([("anchor", "<i8"), ("shard", "<i8")])
_KEY_DDL = "doc_id bigint, text_hash bigint"


@dataclass(frozen=True)
class DedupStrategy:
    """Defines what counts as a duplicate window and how to find duplicates in a batch of segments.

    With ``keep_first``, a window is a duplicate if it occurs in a document with a smaller id.
    Otherwise it is a duplicate if it occurs at least twice anywhere in the corpus.

    With ``long_pieces``, a minimiser is sharded by the position bin of its first occurrence, so
    that a copied passage is shuffled as one segment. Otherwise each minimiser is its own shard.

    ``judge(segments, units, starts, segment_indices)`` receives complete lanes, plus the start
    offset and segment index of each window in them. It returns two masks: the duplicate windows,
    and the unresolved windows that must still be compared with other lanes of the same shard.
    """

    units: type[UnitSequences]
    width: int
    gram: int
    keep_first: bool
    long_pieces: bool
    lane_bytes: int
    judge: Callable[
        [pa.RecordBatch, UnitSequences, np.ndarray, np.ndarray],
        tuple[np.ndarray, np.ndarray],
    ]

    def __post_init__(self):
        if not 1 <= self.gram <= self.width:
            raise ValueError(f"a window of {self.width} has no grams of {self.gram}")


def find_repeated_spans(docs: DataFrame, strategy: DedupStrategy) -> DataFrame:
    """Return the ``DOC_KEY`` and maximal duplicate ``spans`` of each document that has any.

    Spans are sorted half-open intervals ``[start, end)``, measured in the strategy's units.
    """

    def compute_spans() -> DataFrame:
        segments = stage(
            _find_candidate_segments(select_key_and_text(docs), strategy), "pieces"
        )
        match_results = stage(_match_segments(segments, strategy), "verdicts")
        repeats = match_results.where("window IS NULL").select(*DOC_KEY, "start", "end")
        repeats = repeats.unionByName(
            _find_cross_lane_repeats(match_results, strategy).select(*repeats.columns)
        )
        covered_span = struct("start", (col("end") + strategy.width - 1).alias("end"))
        spans = let(sort_array(collect_list(covered_span)), _merge_spans)
        return repeats.groupBy(*DOC_KEY).agg(spans.alias("spans"))

    limit_arrow_batch_size(docs.sparkSession)
    return materialize_job_result(docs.sparkSession, compute_spans, "repeats")


def spans_or_empty(result: Column) -> Column:
    return coalesce(result["spans"], array())


def total_span_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )


def between(
    spans: Column, length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Concatenate ``slice_fn(start, end)`` over all ranges not covered by ``spans``."""

    def slice_gap_before(i: Column) -> Column:
        start = coalesce(get(spans, i - 1).end, lit(0))
        return slice_fn(start, coalesce(get(spans, i).start, length))

    return array_join(transform(index_range(size(spans) + 1), slice_gap_before), "")


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (get(spans, i - 1).end < span.start)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1) | (span.end < get(spans, i + 1).start),
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda a, b: struct(a.start.alias("start"), b.end.alias("end")),
    )


def _find_candidate_segments(docs: DataFrame, strategy: DedupStrategy) -> DataFrame:
    """Return text segments covering every window whose minimiser occurs more than once."""
    sizes = docs.groupBy(*DOC_KEY, octet_length("text").alias("size")).count()
    total_bytes, max_copies = (
        sizes.agg(F.sum("size"), F.max("count")).na.fill(0).first()
    )
    if max_copies > 1:
        docs = _limit_duplicate_rows(docs, strategy)
    estimated_runs = (
        2
        * total_bytes
        / strategy.units.typical_bytes
        / (strategy.width - strategy.gram + 2)
    )
    num_buckets = max(
        math.ceil(estimated_runs / MINIMISERS_PER_BUCKET),
        get_shuffle_partitions(docs.sparkSession),
    )
    num_blocks = max(
        math.ceil(total_bytes / BLOCK_BYTES), get_shuffle_partitions(docs.sparkSession)
    )
    blocks = docs.withColumn(
        "block", pmod(xxhash64(*DOC_KEY), lit(num_blocks))
    ).groupBy("block")

    occurrences = blocks.applyInArrow(
        lambda block: _collect_anchor_occurrences(block, strategy, num_buckets),
        "bucket bigint, block bigint, seen binary",
    )
    routes = occurrences.groupBy("bucket").applyInArrow(
        lambda bucket: _route_repeated_anchors(bucket, strategy),
        "block bigint, routes binary",
    )
    return blocks.cogroup(routes.groupBy("block")).applyInArrow(
        lambda block, block_routes: _extract_segments(
            block, block_routes, strategy, num_buckets
        ),
        f"{_KEY_DDL}, start int, shard bigint, size int, piece binary",
    )


def _limit_duplicate_rows(docs: DataFrame, strategy: DedupStrategy) -> DataFrame:
    """Cap identical rows at two copies, or one with ``keep_first``.

    Identical rows all hash to the same block and cause skew. Extra copies do not affect the result.
    """
    copies_needed = least("count", lit(1 if strategy.keep_first else 2))
    copies = (
        docs.groupBy(*docs.columns)
        .count()
        .withColumn("copy", explode(index_range(copies_needed)))
    )
    return copies.select(*docs.columns)


def _read_block(
    block: pa.Table, strategy: DedupStrategy, num_buckets: int
) -> tuple[pa.Table, UnitSequences, MinimiserRuns, np.ndarray]:
    """Return the block sorted by key, its units, its minimiser runs, and each run's anchor.

    An anchor is a minimiser hashed down to a bucket id and a 32-bit fingerprint.
    """
    block = block.sort_by([(name, "ascending") for name in DOC_KEY])
    units = strategy.units(block["text"].combine_chunks())
    runs = find_minimiser_runs(units, strategy.width, strategy.gram)
    anchors = (mix64(runs.minimiser) % np.uint64(num_buckets << 32)).view(np.int64)
    return block, units, runs, anchors


def _collect_anchor_occurrences(
    block: pa.Table, strategy: DedupStrategy, num_buckets: int
) -> pa.Table:
    """Return a block's distinct anchors, packed into one row per bucket."""
    block, _, runs, anchors = _read_block(block, strategy, num_buckets)
    order = anchors.argsort()
    group_starts = find_run_offsets(anchors[order])[:-1]
    origin = (runs.text if strategy.keep_first else runs.start)[order]
    is_repeated = np.minimum.reduceat(origin, group_starts) != np.maximum.reduceat(
        origin, group_starts
    )
    position_bin = (
        np.minimum.reduceat(runs.start[order], group_starts)
        // _POSITION_BIN_WIDTH
        % _NUM_POSITION_BINS
    )
    distinct_anchors = anchors[order[group_starts]]
    occurrences = np.empty(len(distinct_anchors), _OCCURRENCE_DTYPE)
    occurrences["print"], occurrences["note"] = (
        distinct_anchors & 0xFFFFFFFF,
        2 * position_bin + is_repeated,
    )
    bucket_offsets = find_run_offsets(distinct_anchors >> 32)
    return pa.table(
        {
            "bucket": distinct_anchors[bucket_offsets[:-1]] >> 32,
            "block": pa.repeat(block["block"][0], len(bucket_offsets) - 1),
            "seen": to_binary_array(occurrences, bucket_offsets),
        }
    )


def _route_repeated_anchors(bucket: pa.Table, strategy: DedupStrategy) -> pa.Table:
    """Assign a shard to each repeated anchor in a bucket, returning one row of routes per block."""
    data, offsets = flatten_bytes(bucket["seen"].combine_chunks())
    occurrences = data.view(_OCCURRENCE_DTYPE)
    block_ids = (
        bucket["block"]
        .to_numpy()
        .repeat(np.diff(offsets) // _OCCURRENCE_DTYPE.itemsize)
    )
    order = occurrences["print"].astype(np.int64).argsort()
    group_offsets = find_run_offsets(occurrences["print"][order])
    group_ids = np.empty(len(occurrences), np.int64)
    group_ids[order] = offsets_to_parent_indices(group_offsets)
    repeated = (
        (np.diff(group_offsets) > 1)[group_ids] | (occurrences["note"] % 2 == 1)
    ).nonzero()[0]

    routes = np.empty(len(repeated), _ROUTE_DTYPE)
    routes["anchor"] = (
        np.int64(bucket["bucket"][0].as_py() << 32) | occurrences["print"][repeated]
    )
    if strategy.long_pieces:
        global_bins = (block_ids * _NUM_POSITION_BINS + occurrences["note"] // 2)[order]
        routes["shard"] = np.minimum.reduceat(global_bins, group_offsets[:-1])[
            group_ids[repeated]
        ]
    else:
        routes["shard"] = routes["anchor"]
    block_offsets = find_run_offsets(block_ids[repeated])
    return pa.table(
        {
            "block": block_ids[repeated[block_offsets[:-1]]],
            "routes": to_binary_array(routes, block_offsets),
        }
    )


def _extract_segments(
    block: pa.Table, block_routes: pa.Table, strategy: DedupStrategy, num_buckets: int
) -> pa.Table:
    """Extract a block's routed runs as segments, merging adjacent runs with the same shard."""
    block, units, runs, anchors = _read_block(block, strategy, num_buckets)
    routes = np.frombuffer(b"".join(block_routes["routes"].to_pylist()), _ROUTE_DTYPE)
    route_indices = (
        pc.index_in(anchors, pa.array(routes["anchor"])).fill_null(-1).to_numpy()
    )
    routed_runs = (route_indices >= 0).nonzero()[0]
    shard = routes["shard"][route_indices[routed_runs]]
    doc_indices = runs.text[routed_runs]
    start = runs.start[routed_runs]
    end = runs.end[routed_runs]

    group_offsets = find_run_offsets(
        shard, doc_indices, routed_runs - np.arange(len(routed_runs))
    )
    group_ids = offsets_to_parent_indices(group_offsets)
    segment_offsets = find_run_offsets(
        group_ids,
        (start - start[group_offsets[:-1]][group_ids]) // (2 * _POSITION_BIN_WIDTH),
    )
    first = segment_offsets[:-1]
    last = segment_offsets[1:] - 1
    segments = pa.array(
        units.packed(start[first], end[last] + strategy.width - 1), pa.binary()
    )
    return pa.table(
        {
            **{name: block[name].take(doc_indices[first]) for name in DOC_KEY},
            "start": (start[first] - units.bounds[doc_indices[first]]).astype(np.int32),
            "shard": shard[first],
            "size": pc.binary_length(segments),
            "piece": segments,
        }
    )


def _match_segments(segments: DataFrame, strategy: DedupStrategy) -> DataFrame:
    """Return runs of duplicate windows, plus unresolved windows with their ``window`` text set."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "lane", SORT_PARTITION_BYTES):
            for lane_batch in _batch_lanes_by_size(batch):
                yield from _match_segment_batches(lane_batch, strategy)

    salted = salt_groups(
        segments, "shard", [*DOC_KEY, "start"], strategy.lane_bytes, col("size")
    )
    lane = xxhash64("shard", "part")
    is_split = col("parts") > 1
    with_lanes = salted.select(
        *DOC_KEY, "start", "piece", lane.alias("lane"), is_split.alias("divided")
    )
    return cluster_by_keys(with_lanes, "lane").mapInArrow(
        match_partition,
        f"{_KEY_DDL}, start int, end int, repeat boolean, window binary",
    )


def _batch_lanes_by_size(segments: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield batches of similarly sized lanes, so that ``judge`` can process them in lockstep."""
    lane_offsets = find_run_offsets(segments["lane"].to_numpy())
    sizes = np.diff(flatten_bytes(segments["piece"])[1][lane_offsets])
    order = sizes.argsort()
    counts = np.diff(lane_offsets)
    for chunk in iter_chunk_slices(lengths_to_offsets(sizes[order]), MATCH_BATCH_BYTES):
        yield segments.take(
            concat_ranges(lane_offsets[order[chunk]], counts[order[chunk]])
        )


def _match_segment_batches(
    segments: pa.RecordBatch, strategy: DedupStrategy
) -> Iterator[pa.RecordBatch]:
    units = strategy.units(segments["piece"])
    starts, segment_indices = find_window_starts(units.bounds, strategy.width)
    is_repeat, is_unresolved = strategy.judge(segments, units, starts, segment_indices)
    shift = segments["start"].to_numpy() - units.bounds[:-1]

    def build_batch(
        first: np.ndarray, counts: np.ndarray | int, windows: pa.Array
    ) -> pa.RecordBatch:
        start = starts[first] + shift[segment_indices[first]]
        return pa.record_batch(
            {
                **{
                    name: segments[name].take(segment_indices[first])
                    for name in DOC_KEY
                },
                "start": start.astype(np.int32),
                "end": (start + counts).astype(np.int32),
                "repeat": is_repeat[first],
                "window": windows,
            }
        )

    run_offsets = find_run_offsets(is_repeat, segment_indices)
    is_repeat_run = is_repeat[run_offsets[:-1]]
    yield build_batch(
        run_offsets[:-1][is_repeat_run],
        np.diff(run_offsets)[is_repeat_run],
        pa.nulls(is_repeat_run.sum(), pa.binary()),
    )
    unresolved = (
        is_unresolved
        & segments["divided"].to_numpy(zero_copy_only=False)[segment_indices]
    ).nonzero()[0]
    if len(unresolved):
        windows = units.packed(starts[unresolved], starts[unresolved] + strategy.width)
        yield build_batch(unresolved, 1, pa.array(windows, pa.binary()))


def _find_cross_lane_repeats(
    match_results: DataFrame, strategy: DedupStrategy
) -> DataFrame:
    """Return the unresolved windows that are duplicated across the lanes of a shard."""
    windows = match_results.where("window IS NOT NULL")
    window_stats = windows.groupBy("window").agg(
        count("*").alias("n"), F.min("doc_id").alias("first")
    )
    repeats = skew_join(
        windows.where("NOT repeat"),
        window_stats.where("n > 1"),
        "window",
        spread_by=[*DOC_KEY, "start"],
    )
    if not strategy.keep_first:
        return repeats
    return repeats.where("first IS NOT NULL AND first IS DISTINCT FROM doc_id")

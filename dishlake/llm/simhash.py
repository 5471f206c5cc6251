"""Near-duplicate detection with SimHash, using a range join on a segment-popcount embedding.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its 32 two-bit
segments. Flipping a bit moves the point by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints.

The range join uses grid-based blocking. The coordinates are divided into bands. Points within
distance d differ in at most d bands, so they share a cell in one of the grids that omit d bands.
Within each cell, candidate pairs are filtered by Manhattan distance and then verified exactly.
There are no false negatives, and each task emits only a spanning forest of its edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from dishlake.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    find_run_offsets,
    iter_chunk_slices,
    union_sets,
    rebatch_by_key,
)
from dishlake.llm.corpus import (
    DOC_KEY,
    join_results,
    limit_arrow_batch_size,
    select_key_and_text,
    stage,
)
from dishlake.llm.groups import (
    cluster_by_keys,
    replicate_into_tiles,
    with_connected_components,
)
from dishlake.llm.minimisers import WordSequences
from dishlake.operators.joins import skew_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
MAX_TILE_POINTS = 512

_NUM_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555555555555555
# Probability that two random segments have the same popcount: 1/4^2 + 1/2^2 + 1/4^2.
_SEGMENT_COLLISION_PROBABILITY = 3 / 8
# Shuffling a point costs about as much as comparing this many pairs.
_PAIRS_PER_ROW = 200
_CACHE_CHUNK_BYTES = 1 << 18


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return the ``DOC_KEY`` columns and the 64-bit SimHash ``fingerprint`` of each row.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles, with A-Z
    lower-cased. A text with fewer than ``shingle_words`` words is a single shingle, and a text
    without words has fingerprint zero.
    """
    limit_arrow_batch_size(docs.sparkSession)
    schema = "doc_id bigint, text_hash bigint, fingerprint bigint"
    return select_key_and_text(docs).mapInArrow(
        partial(_fingerprint_batches, width=shingle_words), schema
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``DOC_KEY``, ``fingerprint``, ``component`` and ``component_id`` for each input row.

    Fingerprints that differ in at most ``max_distance`` bits are connected, and ``component_id`` is
    the minimum id in the connected component. Null and empty texts are grouped like any other.
    Null ids are ignored, so a group with only null ids has a null ``component_id``. Sharing an id
    does not connect two rows. Other columns are ignored.
    """
    doc_fingerprints = stage(fingerprints(docs, shingle_words), "fingerprints")
    by_fingerprint = doc_fingerprints.groupBy(col("fingerprint").alias("node"))
    nodes = stage(
        by_fingerprint.agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints"
    )
    components = with_connected_components(
        nodes, find_spanning_edges(nodes, max_distance)
    )
    labels = components.selectExpr("node AS fingerprint", "component", "component_id")
    labelled = skew_join(doc_fingerprints, labels, "fingerprint", spread_by=DOC_KEY)
    return labelled.select(*doc_fingerprints.columns, "component", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns.

    The row with the lowest id is kept, nulls last. Ties are broken by the text hash and then by a
    hash of the whole row. Identical rows are deduplicated to one.
    """
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOC_KEY, "count")
    grouped = find_near_duplicate_groups(docs, shingle_words, max_distance).groupBy(
        "component", *DOC_KEY
    )
    first_per_component = (
        grouped.count().groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    retained_keys = stage(first_per_component.select("first.*"), "survivors")
    unique_docs = join_results(
        docs, retained_keys, where=lambda result: result["count"] == 1
    )
    if retained_keys.where("count > 1").isEmpty():
        return unique_docs
    tied_docs = join_results(
        docs, retained_keys, where=lambda result: result["count"] > 1
    )
    tied_rows = tied_docs.select(struct("*").alias("row"))
    by_doc_key = tied_rows.groupBy(
        "row.doc_id", xxhash64(coalesce("row.text", lit("")))
    )
    deduplicated = by_doc_key.agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    return unique_docs.union(deduplicated.select("row.*"))


def find_spanning_edges(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bands: int | None = None,
    tile_points: int = MAX_TILE_POINTS,
) -> DataFrame:
    """Return edges (``a``, ``b``) that span each component of near-duplicate ``node`` fingerprints.

    More ``bands`` give more and finer grids; the default minimises the estimated cost for the
    input. Neither ``bands`` nor ``tile_points`` affects the connected components.
    """
    if not 0 <= max_distance < _NUM_SEGMENTS:
        raise ValueError(f"the distance must be from 0 to {_NUM_SEGMENTS - 1}")
    bands = bands or _choose_band_count(nodes.count(), max_distance)
    node = col("node")
    low, high = (
        shiftrightunsigned(node, shift).bitwiseAND(_LOW_BITS_MASK) for shift in (0, 1)
    )
    popcounts = low.bitwiseXOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))
    grids = expr(
        f"array({', '.join(f'{mask}L' for mask in _build_grid_masks(bands, max_distance))})"
    )
    exploded = nodes.select(node, explode(grids).alias("grid"))
    cells = exploded.select(
        node, xxhash64("grid", popcounts.bitwiseAND(col("grid"))).alias("cell")
    )
    tiles = cluster_by_keys(
        replicate_into_tiles(cells, "cell", "node", tile_points).select("tile", "node"),
        "tile",
    )
    edges = tiles.mapInArrow(
        partial(_find_tile_edges, limit=max_distance), "a bigint, b bigint"
    )
    return stage(edges, "links")


def _choose_band_count(num_points: int, max_distance: int) -> int:
    def estimate_cost(bands: int) -> float:
        cell_size = num_points * _SEGMENT_COLLISION_PROBABILITY ** (
            _NUM_SEGMENTS * (bands - max_distance) / bands
        )
        return math.comb(bands, max_distance) * (_PAIRS_PER_ROW + cell_size / 2)

    return min(range(max_distance + 1, _NUM_SEGMENTS + 1), key=estimate_cost)


def _build_grid_masks(bands: int, max_distance: int) -> list[int]:
    """Return the bitmask that selects each grid's coordinates, as a signed 64-bit integer."""
    band_masks = [
        sum(3 << 2 * i for i in range(band, _NUM_SEGMENTS, bands))
        for band in range(bands)
    ]
    unsigned_masks = (
        sum(subset) for subset in combinations(band_masks, bands - max_distance)
    )
    return [mask - (mask >> 63 << 64) for mask in unsigned_masks]


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.ascii_lower(batch["text"])
        simhashes = np.zeros(batch.num_rows, np.uint64)
        for chunk in iter_chunk_slices(flatten_bytes(texts)[1], _CACHE_CHUNK_BYTES):
            simhashes[chunk] = _majority_bits(
                *_hash_shingles(WordSequences(texts[chunk]), width)
            )
        yield batch.select(DOC_KEY).append_column(
            "fingerprint", pa.array(simhashes.view(np.int64))
        )


def _hash_shingles(words: WordSequences, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count of each text."""
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    shingles = words.packed(starts, starts + np.minimum(lengths, width).repeat(counts))
    return (
        np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64),
        counts,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    simhashes = np.zeros(len(counts), np.uint64)
    non_empty = counts.nonzero()[0]
    starts = lengths_to_offsets(counts)[non_empty]
    thresholds = counts[non_empty] // 2
    for bit in np.arange(64, dtype=np.uint64):
        votes = np.add.reduceat(hashes >> bit & np.uint64(1), starts)
        simhashes[non_empty] |= (votes > thresholds).astype(np.uint64) << bit
    return simhashes


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        nodes = batch["node"].to_numpy()
        simhashes = nodes.view(np.uint64)
        # Encode the popcounts in unary, so Manhattan distance can be computed as Hamming distance.
        low = simhashes & np.uint64(_LOW_BITS_MASK)
        high = simhashes >> np.uint64(1) & np.uint64(_LOW_BITS_MASK)
        points = (low | high) | (low & high) << np.uint64(1)
        tile_offsets = find_run_offsets(batch["tile"].to_numpy())
        tile_ends = tile_offsets[1:].repeat(np.diff(tile_offsets))
        roots = np.arange(len(nodes))
        left = np.arange(len(nodes))
        for gap in count(1):
            left = left[left + gap < tile_ends[left]]
            if not len(left):
                break
            candidates = left[
                np.bitwise_count(points[left] ^ points[left + gap]) <= limit
            ]
            matches = candidates[
                np.bitwise_count(simhashes[candidates] ^ simhashes[candidates + gap])
                <= limit
            ]
            union_sets(roots, matches, matches + gap)
        is_non_root = nodes != nodes[roots]
        yield pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})

"""Executor-side cosine similarity kernels on bounded tiles of vectors, for ``embedding_dedup``.

Vectors are compared only within the same ``space``, an id for their label and dimension. Two nodes
are linked when their cosine similarity is at least the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from dishlake.llm.arrays import (
    get_list_offsets,
    find_run_offsets,
    mix64,
    union_sets,
    rebatch_by_key,
)


def random_leaves(
    batches: Iterator[pa.RecordBatch], seed: tuple[int, ...], trees: int
) -> Iterator[pa.RecordBatch]:
    """Assign each node to one LSH bucket (``group``) per tree, by ``depth`` random hyperplanes."""
    for batch in batches:
        for dim_batch in _split_batch_by_value(
            batch, np.diff(get_list_offsets(batch["vector"]))
        ):
            vectors = _to_normalised_matrix(dim_batch)
            depths = dim_batch["depth"].to_numpy()
            space_hashes = mix64(dim_batch["space"].to_numpy().view(np.uint64))
            levels = np.arange(depths.max())
            for tree in range(trees):
                rng = np.random.default_rng([*seed, tree])
                sign_bits = (
                    vectors @ rng.standard_normal((len(levels), vectors.shape[1])).T > 0
                )
                leaves = (sign_bits & (levels < depths[:, None])) @ (1 << levels)
                groups = mix64(space_hashes + (leaves * trees + tree).astype(np.uint64))
                yield pa.record_batch(
                    {"group": groups.view(np.int64), "node": dim_batch["node"]}
                )


def local_joins(
    batches: Iterator[pa.RecordBatch], threshold: float, neighbours: int, max_links: int
) -> Iterator[pa.RecordBatch]:
    """Emit each node's top links within a tile, plus its nearest neighbours above its ``floor``.

    If a tile's links may have been truncated, star edges for each connected component are added
    with a null cosine to preserve connectivity.
    """
    for batch in rebatch_by_key(batches, "tile"):
        floors, edges = batch["floor"].to_numpy(), []
        for start, cosines in _iter_tile_cosines(batch):
            size = len(cosines)
            is_linked = cosines >= threshold
            top_idx = (-cosines).argsort(axis=1)[:, : max(max_links, neighbours)]
            scores = np.take_along_axis(cosines, top_idx, axis=1)
            is_candidate = scores >= threshold
            is_candidate[:, :neighbours] |= (
                scores[:, :neighbours] > floors[start : start + size, None]
            )
            edges.append(
                (
                    start + is_candidate.nonzero()[0],
                    start + top_idx[is_candidate],
                    scores[is_candidate],
                )
            )
            if size > max_links and (is_linked.sum(axis=1) >= max_links).any():
                left, right = _build_star_edges(is_linked)
                edges.append((start + left, start + right, np.full(len(left), np.nan)))
        if edges:
            left, right, scores = map(np.concatenate, zip(*edges))
            yield pa.record_batch(
                {
                    "node": batch["node"].take(left),
                    "other": batch["node"].take(right),
                    "cosine": pa.array(scores, mask=np.isnan(scores)),
                }
            )


def tile_link_counts(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Count each node's links to the opposite ``side`` of its tile.

    ``others`` is the number of linked nodes, and ``links`` weights that count by their ``copies``.
    """
    for batch in rebatch_by_key(batches, "tile"):
        sides = batch["side"].to_numpy()
        copies = batch["copies"].to_numpy()
        link_counts, node_counts = np.zeros((2, batch.num_rows), np.int64)
        for start, cosines in _iter_tile_cosines(batch):
            tile = slice(start, start + len(cosines))
            is_opposite_side = sides[tile, None] == -sides[None, tile]
            is_linked = (cosines >= threshold) & is_opposite_side
            link_counts[tile], node_counts[tile] = is_linked @ copies[
                tile
            ], is_linked.sum(axis=1)
        yield pa.record_batch(
            {"node": batch["node"], "links": link_counts, "others": node_counts}
        )


def probe_link_counts(
    batches: Iterator[pa.RecordBatch], probes: pa.RecordBatch, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Count each probe's links to the other nodes in each batch, by brute force."""
    probes_by_space = {
        group["space"][0].as_py(): group
        for group in _split_batch_by_value(probes, probes["space"])
    }
    for batch in batches:
        candidates = batch.filter(np.isin(batch["space"], list(probes_by_space)))
        for group in _split_batch_by_value(candidates, candidates["space"]):
            space_probes = probes_by_space[group["space"][0].as_py()]
            is_linked = (
                _to_normalised_matrix(space_probes) @ _to_normalised_matrix(group).T
                >= threshold
            )
            is_linked &= (
                space_probes["node"].to_numpy()[:, None] != group["node"].to_numpy()
            )
            yield pa.record_batch(
                {"node": space_probes["node"], "links": is_linked.sum(axis=1)}
            )


def _split_batch_by_value(batch: pa.RecordBatch, values) -> Iterator[pa.RecordBatch]:
    values = np.asarray(values)
    order = values.argsort(kind="stable")
    return (
        batch.take(order[start:end])
        for start, end in pairwise(find_run_offsets(values[order]))
    )


def _normalise_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised vectors as a flat float64 array, with per-vector offsets."""
    values = batch["vector"].flatten().to_numpy().astype(np.float64)
    offsets = get_list_offsets(batch["vector"])
    starts, lengths = offsets[:-1], np.diff(offsets)
    # Scaling by a power of two is exact, and prevents overflow or underflow in the sum of squares.
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), starts))[1]
    values = np.ldexp(values, -exponents.repeat(lengths))
    return (
        values / np.sqrt(np.add.reduceat(values * values, starts)).repeat(lengths),
        offsets,
    )


def _to_normalised_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return _normalise_vectors(batch)[0].reshape(batch.num_rows, -1)


def _iter_tile_cosines(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tile's start row and cosine similarity matrix, with ``-inf`` on the diagonal."""
    values, offsets = _normalise_vectors(batch)
    tile_offsets = find_run_offsets(batch["tile"].to_numpy(), batch["space"].to_numpy())
    for start, end in pairwise(tile_offsets.tolist()):
        if end - start > 1:
            vectors = values[offsets[start] : offsets[end]].reshape(end - start, -1)
            cosines = vectors @ vectors.T
            cosines.flat[:: end - start + 1] = -np.inf
            yield start, cosines


def _build_star_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    roots = np.arange(len(adjacency))
    union_sets(roots, *adjacency.nonzero())
    non_roots = (roots != np.arange(len(roots))).nonzero()[0]
    return non_roots, roots[non_roots]

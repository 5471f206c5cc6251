"""NumPy helpers for the Arrow batches that tasks receive.

Variable-length items are stored as one flat array plus ``offsets``: item ``i`` spans
``offsets[i]`` to ``offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd 64-bit number nearest to 2^64 divided by the golden ratio, for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each element belongs to."""
    return np.arange(len(offsets) - 1).repeat(np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``lengths[i]`` consecutive integers starting at ``starts[i]``."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    np.not_equal(keys[0][1:], keys[0][:-1], out=is_boundary[1:-1])
    for key in keys[1:]:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return is_boundary.nonzero()[0]


def iter_chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices of whole items with about ``chunk_size`` elements per slice."""
    return (
        slice(*span)
        for span in pairwise(find_run_offsets(offsets[:-1] // chunk_size).tolist())
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit values."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    return values * GOLDEN_RATIO_64


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each item in a flat array."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(list_array: pa.Array) -> np.ndarray:
    """Return the offsets of an Arrow list array, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(list_array).fill_null(0).to_numpy())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the non-empty words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = get_list_offsets(word_lists)
    is_empty = pc.binary_length(words).to_numpy() == 0
    if not is_empty.any():
        return words, offsets
    return words.filter(~is_empty), offsets - is_empty.nonzero()[0].searchsorted(
        offsets
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def low_byte_mask(num_bytes: np.ndarray | int) -> np.ndarray:
    """Return the mask that keeps the lowest ``num_bytes`` bytes of a uint64."""
    return _LOW_BYTE_MASKS[np.minimum(num_bytes, 8)]


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a fast hash of each word from its length and its first and last eight bytes."""
    data, offsets = flatten_bytes(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    windows = sliding_uint64_view(data)
    mask = low_byte_mask(lengths)
    head = windows[starts] & mask
    tail = windows[np.maximum(starts, offsets[1:] - 8)] & mask
    return mix64(mix64(head) + tail) + lengths.view(np.uint64)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no group spans two batches."""
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(keys.searchsorted(keys[-1]))
        pending_bytes = pending_bytes + batch.nbytes
        has_boundary = last_group_start or (
            pending and pending[-1][key][-1].as_py() != keys[0]
        )
        if has_boundary and pending_bytes >= min_bytes:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
            pending_bytes = 0
            batch = batch[last_group_start:]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of ``left[i]`` and ``right[i]`` in place. A set's root is its minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents

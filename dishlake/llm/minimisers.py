"""Sliding windows over words or bytes, and their minimisers.

A window's minimiser is the minimum hash of the shorter n-grams it contains. It depends only on the
window's content, so identical windows have the same minimiser, and it stays constant over runs
of consecutive windows (Roberts and others, "Reducing storage requirements for biological sequence
comparison", 2004).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dishlake.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    to_list_array,
    concat_ranges,
    split_words,
    hash_words,
)

# Number of windows hashed per chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class ByteSequences:
    """Texts as concatenated sequences of UTF-8 bytes."""

    typical_bytes = 1

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = flatten_bytes(texts)

    def symbols(self) -> np.ndarray:
        return self.data

    def packed(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


class WordSequences:
    """Texts as concatenated sequences of words."""

    typical_bytes = 4

    def __init__(self, texts: pa.Array):
        self.words, self.bounds = split_words(texts.cast(pa.binary()).view(pa.string()))

    def symbols(self) -> np.ndarray:
        return hash_words(self.words)

    def packed(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words of each range, joined by single spaces."""
        joined = pc.binary_join(
            to_list_array(self.words, np.array([0, len(self.words)])), " "
        )
        _, offsets = flatten_bytes(self.words)
        return ByteSequences(joined).packed(
            offsets[starts] + starts, offsets[ends] + ends - 1
        )


UnitSequences = ByteSequences | WordSequences


class MinimiserRuns(NamedTuple):
    """Runs of consecutive windows within a ``text`` that share the same minimiser occurrence."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    minimiser: np.ndarray


def find_window_starts(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of every window that lies within a single text."""
    window_counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], window_counts), np.arange(
        len(window_counts)
    ).repeat(window_counts)


def find_minimiser_runs(
    sequences: UnitSequences, width: int, gram_size: int
) -> MinimiserRuns:
    """Split all windows into minimiser runs. Identical windows are never in the same run."""
    symbols = sequences.symbols()
    offsets = sequences.bounds
    n_windows = max(len(symbols) - width + 1, 0)
    is_run_start = np.zeros(len(symbols) + 1, bool)
    is_run_start[offsets] = is_run_start[
        np.maximum(offsets[1:] - width + 1, offsets[:-1])
    ] = True
    minimisers = [np.empty(0, np.uint64)]
    for chunk_start in range(0, n_windows, _CHUNK_SIZE):
        overlap_start = max(chunk_start - 1, 0)
        chunk_end = min(chunk_start + _CHUNK_SIZE, n_windows)
        chunk = symbols[overlap_start : chunk_end + width - 1].astype(np.uint64)
        gram_hashes = (
            _sliding_reduce(chunk + GOLDEN_RATIO_64, gram_size, _combine_hashes)
            * GOLDEN_RATIO_64
        )
        min_hashes = _sliding_reduce(gram_hashes, width - gram_size + 1, np.minimum)
        has_new_minimiser = (min_hashes[1:] != min_hashes[:-1]) | (
            gram_hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        )
        is_run_start[overlap_start + 1 : chunk_end] |= has_new_minimiser
        minimisers.append(
            min_hashes[chunk_start - overlap_start :].compress(
                is_run_start[chunk_start:chunk_end]
            )
        )

    starts = is_run_start[:n_windows].nonzero()[0]
    ends = np.append(starts, n_windows)[1:]
    text_indices = np.arange(len(offsets) - 1).repeat(
        np.diff(starts.searchsorted(offsets))
    )
    in_bounds = starts + width <= offsets[text_indices + 1]
    return MinimiserRuns(
        text_indices[in_bounds],
        starts[in_bounds],
        ends[in_bounds],
        np.concatenate(minimisers)[in_bounds],
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * GOLDEN_RATIO_64
    combined ^= right
    return combined


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered width."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width += step
    return values

"""Word class tree for a hierarchical softmax over a large vocabulary."""

from __future__ import annotations

from collections import deque
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from dishlake.llm.arrays import lengths_to_offsets

# Chosen so that one class's weights for one feature fill a cache line.
BRANCHING_FACTOR = 16


class ClassTree(NamedTuple):
    """The root-to-leaf path of each word, as ``choices`` of ``class * BRANCHING_FACTOR + branch``.

    ``bounds`` holds the offsets of each word's path in ``choices``. ``priors`` holds, for each
    class, the natural logarithm of the fraction of its probability mass under each branch.
    """

    choices: np.ndarray
    bounds: np.ndarray
    priors: np.ndarray


def build_class_tree(masses: np.ndarray) -> ClassTree:
    """Partition words, in the given order, into nested classes of roughly equal probability mass.

    Frequent words therefore get short paths.
    """
    cumulative = np.concatenate([[0.0], np.cumsum(masses, dtype=np.float64)])
    midpoints = cumulative[:-1] + masses / 2
    paths: list[tuple[int, ...]] = [()] * len(masses)
    priors = []
    queue = deque([(0, len(masses), ())])
    while queue:
        low, high, path = queue.popleft()
        if high - low <= BRANCHING_FACTOR:
            splits = np.arange(low, high + 1)
        else:
            splits = np.unique(
                midpoints.searchsorted(
                    np.linspace(*cumulative[[low, high]], BRANCHING_FACTOR + 1)
                )
            )
        for choice, (start, end) in enumerate(
            pairwise(splits.tolist()), len(priors) * BRANCHING_FACTOR
        ):
            if end - start == 1:
                paths[start] = (*path, choice)
            else:
                queue.append((start, end, (*path, choice)))
        log_probs = np.full(BRANCHING_FACTOR, -np.inf, np.float32)
        log_probs[: len(splits) - 1] = np.log(
            np.diff(cumulative[splits]) / (cumulative[high] - cumulative[low])
        )
        priors.append(log_probs)

    choices = np.fromiter((choice for path in paths for choice in path), np.int32)
    return ClassTree(
        choices,
        lengths_to_offsets(np.array([len(path) for path in paths])),
        np.stack(priors),
    )

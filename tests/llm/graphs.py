"""Brute-force connected components for small graphs."""

from __future__ import annotations

import numpy as np


def compute_component_ids(
    ids: list[int | None], adjacency: np.ndarray
) -> list[int | None]:
    """Return the minimum id in each node's component, given a symmetric adjacency matrix."""
    labels, adjacency = np.arange(len(ids)), adjacency | np.eye(len(ids), dtype=bool)
    while (
        labels != (new_labels := np.where(adjacency, labels, len(ids)).min(axis=1))
    ).any():
        labels = new_labels
    min_ids = {}
    for label, node_id in zip(labels.tolist(), ids):
        if node_id is not None:
            min_ids[label] = min(min_ids.get(label, node_id), node_id)
    return [min_ids.get(label) for label in labels.tolist()]

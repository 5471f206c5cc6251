"""Suffix array construction by Lyndon grouping, without recursion or renaming.

This implements Baier's algorithm ("Linear-time suffix sorting: a new approach for suffix array
construction", CPM 2016), as described by Bertram, Ellert and Fischer ("Lyndon words accelerate
suffix sorting", ESA 2021). A group contains the suffixes that start with the same Lyndon word, its
context, and reserves the suffix array slots that they will fill.

1. Starting from one group per byte, groups are processed in descending order. The previous smaller
   suffix of each member appends the member's context to its own, and so moves up into a new group.
   After this phase, every context is its suffix's longest Lyndon prefix.
2. Groups are emitted in ascending order. Their members are sorted by the suffix that follows the
   context, which belongs to a lower group and is therefore already ranked.

Each suffix is processed once and causes at most one move. The steps for one text are sequential,
so each step is vectorised with NumPy across many short texts. The few suffixes that a step touches
are ordered by sorting, whereas the paper uses buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from dishlake.llm.arrays import (
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)

# Three integers below 2^21 are packed into one sort key.
_BITS = 21
MAX_BYTES = (1 << _BITS) - 1


class _LyndonGroupBatch(NamedTuple):
    """One finalised Lyndon group per text.

    Each of the ``members`` consists of its context, repeated ``repeats`` times, followed by the
    suffix at ``exits``.
    """

    groups: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    repeats: np.ndarray
    exits: np.ndarray


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each text delimited by ``offsets``, as positions in ``data``."""
    if len(data) > MAX_BYTES:
        raise ValueError(f"at most {MAX_BYTES} bytes can be sorted at a time")
    # Ranks are 1-based. The last entry is a sentinel for the empty suffix at the end of every text.
    ranks = np.zeros(len(data) + 1, np.int32)
    suffixes = np.empty(len(data), np.int32)
    for batch in reversed(list(_iter_lyndon_groups(data, np.unique(offsets)))):
        sort_keys = _pack_sort_key(
            batch.groups.repeat(batch.sizes), batch.repeats, ranks.take(batch.exits)
        )
        members = batch.members.take(sort_keys.argsort())
        slots = concat_ranges(batch.groups, batch.sizes)
        suffixes[slots], ranks[members] = members, slots + 1
    return suffixes


def _pack_sort_key(high: np.ndarray, middle: np.ndarray, low: np.ndarray) -> np.ndarray:
    return (high.astype(np.int64) << _BITS | middle) << _BITS | low


def _iter_lyndon_groups(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[_LyndonGroupBatch]:
    """Yield the finalised groups of all texts, in descending order within each text."""
    sentinel = len(data)
    # Unprocessed suffixes form a doubly linked list, in which each context extends to the next node.
    # All of them are in lower groups, so a member's left neighbour is its previous smaller suffix.
    left = np.arange(-1, sentinel, dtype=np.int32)
    right = np.arange(1, sentinel + 2, dtype=np.int32)
    text_starts = offsets[:-1]
    group_ends = offsets[1:]
    left[text_starts], right[group_ends - 1] = sentinel, sentinel
    suffix_groups = _SuffixGroups(data, offsets)
    while len(group_ends):
        groups = suffix_groups.ending_at.take(group_ends)
        members = suffix_groups.members(groups)
        # Members that are adjacent in the list share their previous smaller suffix.
        neighbours = left.take(members)
        is_run_boundary = np.ones(len(members) + 1, bool)
        np.not_equal(neighbours[1:], members[:-1], out=is_run_boundary[1:-1])
        run_offsets = is_run_boundary.nonzero()[0]
        run_starts = run_offsets[:-1]
        run_ends = run_offsets[1:]
        run_lengths = run_ends - run_starts
        parents = neighbours.take(run_starts)
        successors = right.take(members.take(run_ends - 1))
        right[parents], left[successors] = successors, parents
        repeats = (run_ends.repeat(run_lengths) - np.arange(len(members))).astype(
            np.int32
        )
        yield _LyndonGroupBatch(
            groups,
            group_ends - groups,
            members,
            repeats,
            successors.repeat(run_lengths),
        )

        has_parent = parents != sentinel
        suffix_groups.move_up(parents[has_parent], run_lengths[has_parent])
        has_more_groups = groups > text_starts
        text_starts = text_starts[has_more_groups]
        group_ends = groups[has_more_groups]


class _SuffixGroups:
    """Suffix groups, each identified by its first suffix array slot.

    A new group writes its members, in text order, to an append-only log. When a member moves to
    another group, its stale entry stays in the log and is filtered out on read using ``group_of``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        tables = np.zeros((5, len(data) + 1), np.int32)
        self.group_of, self.size, self.ending_at, self.logged_at, self.logged = tables
        self.log = np.empty(2 * len(data), np.int32)
        self.log_length = 0
        keys = np.sort(
            _pack_sort_key(
                offsets_to_parent_indices(offsets), data, np.arange(len(data))
            )
        )
        self._open(keys, np.arange(len(data)))

    def members(self, groups: np.ndarray) -> np.ndarray:
        counts = self.logged.take(groups)
        entries = self.log.take(concat_ranges(self.logged_at.take(groups), counts))
        return entries.compress(self.group_of.take(entries) == groups.repeat(counts))

    def move_up(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Split suffixes into new groups in their old group's top slots, by ascending ``repeats``."""
        keys = _pack_sort_key(self.group_of.take(suffixes), repeats, suffixes)
        keys.sort()
        old_groups = keys >> 2 * _BITS
        run_offsets = find_run_offsets(old_groups)
        groups = old_groups.take(run_offsets[:-1])
        moved_counts = run_offsets[1:] - run_offsets[:-1]
        remaining_sizes = self.size[groups] = self.size.take(groups) - moved_counts
        ends = groups + remaining_sizes
        is_non_empty = remaining_sizes > 0
        self.ending_at[ends[is_non_empty]] = groups[is_non_empty]
        self._open(keys, concat_ranges(ends, moved_counts))

    def _open(self, keys: np.ndarray, slots: np.ndarray) -> None:
        """Create a group for each run of sorted keys that differ only in their suffix position."""
        suffixes = keys & MAX_BYTES
        run_offsets = find_run_offsets(keys >> _BITS)
        run_starts = run_offsets[:-1]
        groups = slots.take(run_starts)
        sizes = run_offsets[1:] - run_starts
        self.group_of[suffixes] = groups.repeat(sizes)
        self.size[groups] = self.logged[groups] = sizes
        self.ending_at[groups + sizes] = groups
        self.logged_at[groups] = self.log_length + run_starts
        self.log[self.log_length : self.log_length + len(keys)] = suffixes
        self.log_length += len(keys)

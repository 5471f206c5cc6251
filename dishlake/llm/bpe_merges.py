"""Split text pieces at forced boundaries and apply vectorized BPE merges to the fragments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from dishlake.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """The ranked BPE merges of a vocabulary.

    A symbol is a byte value, plus 256 if the byte ends a piece and so carries the ``suffix``.
    """

    def __init__(
        self,
        vocab: Mapping[str, int],
        merges: Sequence,
        alphabet: Sequence[str],
        suffix: str,
    ):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._symbol_ids = np.array(
            [vocab[c + end] for end in ("", suffix) for c in alphabet], "i4"
        )
        self._results = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )

        # Every adjacent symbol pair in a token is the join point of a merge that built the token.
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        self._joinable = np.zeros((512, 512), bool)
        for left, right in pairs:
            last_byte = char_to_byte[left[-1]]
            first_byte = char_to_byte[right[0]]
            ends_piece = right[1:] == suffix
            self._joinable[last_byte, first_byte + 256] |= ends_piece
            self._joinable[last_byte, first_byte] |= not (suffix and ends_piece)

        # Store the merge ranks in a hash table with linear probing.
        left_ids, right_ids = (
            np.array([(vocab[a], vocab[b]) for a, b in pairs], np.int32)
            .reshape(-1, 2)
            .T
        )
        self._keys = np.append(_pack_pair_keys(left_ids, right_ids), -1)
        self._bits = len(pairs).bit_length() + 3
        self._table = np.full((1 << self._bits) + len(pairs), -1, np.int32)
        for rank, slot in enumerate(self._slots(self._keys[:-1]).tolist()):
            while self._table[slot] >= 0:
                slot += 1
            self._table[slot] = rank

    def fragments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols of non-empty pieces and a mask of the fragment starts."""
        symbols = data.astype(np.int32)
        symbols[offsets[1:] - 1] += 256
        is_start = np.ones(len(symbols), bool)
        is_start[1:] = ~self._joinable[symbols[:-1], symbols[1:]]
        return symbols, is_start

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of non-empty pieces and the per-piece offsets.

        Each iteration applies the lowest-ranked merge in every fragment. Fragments with no merges
        left are removed from the working set.
        """
        symbols, is_start = self.fragments(data, offsets)
        ids = self._symbol_ids[symbols]
        positions = np.arange(len(symbols), dtype=np.int32)
        # The rank of merging each id with the one before it.
        ranks = np.full(len(ids), _NO_MERGE, np.int32)
        is_stale = ~is_start
        output_ids = np.full(len(ids), -1, np.int32)
        while len(ids):
            stale_idx = is_stale.nonzero()[0]
            ranks[stale_idx] = self._ranks(ids[stale_idx - 1], ids[stale_idx])
            starts = is_start.nonzero()[0]
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(ids))
            )
            is_done = min_ranks == _NO_MERGE
            output_ids[positions[is_done]] = ids[is_done]

            merge_idx = _drop_overlapping_merges(
                ((ranks == min_ranks) & ~is_done).nonzero()[0]
            )
            ids[merge_idx - 1] = self._results[ranks[merge_idx]]
            is_changed = np.zeros(len(ids) + 1, bool)
            is_active = ~is_done
            is_changed[merge_idx - 1] = is_changed[merge_idx + 1] = True
            is_active[merge_idx] = False
            active = is_active.nonzero()[0]
            ids = ids[active]
            positions = positions[active]
            ranks = ranks[active]
            is_start = is_start[active]
            is_stale = is_changed[active] & ~is_start
        return output_ids[output_ids >= 0], lengths_to_offsets(output_ids >= 0)[offsets]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = _pack_pair_keys(left_ids, right_ids)
        slots = self._slots(keys)
        ranks = self._table[slots]
        collisions = ((ranks >= 0) & (self._keys[ranks] != keys)).nonzero()[0]
        while len(collisions):
            slots[collisions] += 1
            probed = ranks[collisions] = self._table[slots[collisions]]
            collisions = collisions[
                (probed >= 0) & (self._keys[probed] != keys[collisions])
            ]
        return np.where(ranks < 0, _NO_MERGE, ranks)


def _pack_pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other merge in an overlapping run, such as "aaaa", starting from the left."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) % 2 == 0]

"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised over many buckets at once.

Multikey quicksort separates the suffixes that differ early. Those still tied at the shallow depth share
a long prefix, which quicksort would compare repeatedly. A blind trie sorts each such group with a
single full comparison per suffix.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridmetrics.llm.batches import lengths_to_offsets, find_run_starts

SHALLOW_DEPTH = 32

_KEY_BYTES = 8
_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def rank_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> np.ndarray:
    """Return the rank of each suffix, ordered by bucket and then by its first ``depth`` bytes.

    Every suffix must have at least ``depth`` bytes. Suffixes in the same bucket that match up to that depth
    share the lowest rank of their group, so ``starts[np.argsort(ranks)]`` gives the suffix array.
    """
    ranks = lengths_to_offsets(np.bincount(buckets))[buckets]
    shallow_depth = min(shallow_depth, depth - 1) // _KEY_BYTES * _KEY_BYTES
    _multikey_quicksort(data, starts, ranks, shallow_depth)

    tied = np.flatnonzero(is_tied(ranks))
    if len(tied):
        tied = tied[np.argsort(ranks[tied])]
        tails = sliding_window_view(data, depth - shallow_depth)[
            starts[tied] + shallow_depth
        ]
        ranks[tied] += _BlindTries(tails, find_run_starts(ranks[tied])).places()
    return ranks


def is_tied(ranks: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the suffixes whose rank is not unique."""
    return np.bincount(ranks)[ranks] > 1


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> None:
    """Refine ``ranks`` in place by the first ``depth`` bytes, using three-way partitioning of each tied group."""
    if not depth or not len(starts):
        return
    keys_by_offset = np.ndarray(len(data) - _KEY_BYTES + 1, ">u8", data, strides=(1,))
    pivots = np.empty(len(starts), np.uint64)
    active = np.flatnonzero(is_tied(ranks))
    matched_bytes = np.zeros(len(active), np.int64)
    while len(active):
        groups = ranks[active]
        keys = keys_by_offset[starts[active] + matched_bytes].astype(np.uint64)
        pivots[groups] = keys
        pivot = pivots[groups]
        below, equal, above = keys < pivot, keys == pivot, keys > pivot
        n_below, n_equal, n_above = (
            np.bincount(groups[mask], minlength=len(starts))[groups]
            for mask in (below, equal, above)
        )
        ranks[active] = groups + n_below * ~below + n_equal * above
        matched_bytes += _KEY_BYTES * equal
        is_unresolved = (n_below * below + n_equal * equal + n_above * above > 1) & (
            matched_bytes < depth
        )
        active = active[is_unresolved]
        matched_bytes = matched_bytes[is_unresolved]


class _BlindTries:
    """One binary Patricia trie per group of rows. Each branch node stores only the bit position it tests.

    Node ``i`` is the leaf for row ``i``, and node ``n + i`` is the branch created by inserting that row. The
    branch's children are in slots ``2i`` and ``2i + 1`` of ``_links``, and the roots start at slot ``2n``.
    """

    def __init__(self, rows: np.ndarray, group_starts: np.ndarray):
        self._rows = rows
        self._n = len(rows)
        self._bits = 8 * rows.shape[1]
        self._links = np.concatenate([np.zeros(2 * self._n, np.int64), group_starts])
        self._tested_bit = np.full(2 * self._n, self._bits)
        self._leaf_of = np.arange(self._n)

        group_sizes = np.diff(group_starts, append=self._n)
        groups = np.arange(len(group_sizes))
        for row_offset in range(1, group_sizes.max()):
            groups = groups[group_sizes[groups] > row_offset]
            self._insert(group_starts[groups] + row_offset, 2 * self._n + groups)

    def places(self) -> np.ndarray:
        """Return each row's rank within its group, i.e. the number of strictly smaller rows."""
        levels, nodes = [], self._links[2 * self._n :]
        while len(branches := nodes[nodes >= self._n]):
            left, right = (
                self._links[2 * (branches - self._n) + side] for side in (0, 1)
            )
            levels.append((branches, left, right))
            nodes = np.concatenate([left, right])

        subtree_sizes = np.bincount(self._leaf_of, minlength=2 * self._n)
        for branches, left, right in reversed(levels):
            subtree_sizes[branches] = subtree_sizes[left] + subtree_sizes[right]
        node_ranks = np.zeros(2 * self._n, np.int64)
        for branches, left, right in levels:
            node_ranks[left] = node_ranks[branches]
            node_ranks[right] = node_ranks[branches] + subtree_sizes[left]
        return node_ranks[self._leaf_of]

    def _insert(self, new_rows: np.ndarray, roots: np.ndarray) -> None:
        """Insert one row per trie: descend to a leaf, compare with it and branch at the first differing bit."""
        leaves = self._links[
            self._descend(new_rows, roots, np.full(len(new_rows), self._bits))
        ]
        byte_idx = (self._rows[new_rows] != self._rows[leaves]).argmax(axis=1)
        diff_bits = self._rows[new_rows, byte_idx] ^ self._rows[leaves, byte_idx]
        differs = diff_bits != 0
        self._leaf_of[new_rows[~differs]] = leaves[~differs]

        new_rows = new_rows[differs]
        bit_idx = (8 * byte_idx + _LEADING_ZEROS[diff_bits])[differs]
        slots = self._descend(new_rows, roots[differs], bit_idx)
        side = self._bit(new_rows, bit_idx)
        self._tested_bit[self._n + new_rows] = bit_idx
        self._links[2 * new_rows + side] = new_rows
        self._links[2 * new_rows + 1 - side] = self._links[slots]
        self._links[slots] = self._n + new_rows

    def _descend(
        self, rows: np.ndarray, roots: np.ndarray, stop_bit: np.ndarray
    ) -> np.ndarray:
        """Return the slot of the first node on each row's path that is a leaf or tests ``stop_bit`` or later."""
        slots, active = roots.copy(), np.arange(len(rows))
        while len(active):
            nodes = self._links[slots[active]]
            should_descend = self._tested_bit[nodes] < stop_bit[active]
            active = active[should_descend]
            nodes = nodes[should_descend]
            slots[active] = 2 * (nodes - self._n) + self._bit(
                rows[active], self._tested_bit[nodes]
            )
        return slots

    def _bit(self, rows: np.ndarray, bit_idx: np.ndarray) -> np.ndarray:
        return self._rows[rows, bit_idx >> 3] >> (7 - (bit_idx & 7)) & 1

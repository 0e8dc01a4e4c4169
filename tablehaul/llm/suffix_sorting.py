"""Deep-shallow sorting of one bucket of suffixes (Manzini and Ferragina, 2004).

Multikey quicksort orders suffixes by their first few bytes. Small groups that remain tied are then sorted with blind
tries, which store only the branching bit positions, so each suffix needs just one full comparison regardless of the
common prefix length. Each step is vectorized across all segments or all tries.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablehaul.llm.support.arrays import mix64, sizes_to_offsets, spans_to_positions
from tablehaul.llm.support.texts import LANE_BYTES, lane_view

SHALLOW_BYTES = 16

# Trie insertion is sequential, so quicksort keeps partitioning groups until they have at most this many suffixes.
TRIE_MEMBERS = 24

_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, group_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes in each group by their first ``depth`` bytes. ``group_offsets`` index into ``suffixes``.

    Returns the suffix array and a mask of the entries that match the previous entry on all ``depth`` bytes.
    """
    order = suffixes.copy()
    tied = np.zeros(len(suffixes), bool)
    starts, ends, prefix_lens = _multikey_quicksort(data, order, group_offsets, depth)
    all_equal = prefix_lens >= depth
    tied[spans_to_positions(starts[all_equal] + 1, ends[all_equal])] = True

    positions = spans_to_positions(starts[~all_equal], ends[~all_equal])
    tries = _BlindTries(data, order[positions], (ends - starts)[~all_equal], depth)
    order[positions], tied[positions] = tries.in_order()
    return order, tied


def _multikey_quicksort(
    data: np.ndarray, order: np.ndarray, group_offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Shallow-sort ``order`` in place. Returns the start, end and common prefix length of each segment still tied."""
    key_view, tied_segments = lane_view(data, ">"), []
    segments = np.stack(
        [
            group_offsets[:-1],
            group_offsets[1:],
            np.zeros(len(group_offsets) - 1, np.int64),
        ]
    )
    while True:
        sizes = segments[1] - segments[0]
        prefix_lens = segments[2]
        done = (prefix_lens >= depth) | (prefix_lens >= SHALLOW_BYTES) & (
            sizes <= TRIE_MEMBERS
        )
        tied_segments.append(segments.compress(done & (sizes > 1), axis=1))
        starts, ends, prefix_lens = segments.compress(~done & (sizes > 1), axis=1)
        if not len(starts):
            return np.concatenate(tied_segments, axis=1)

        sizes = ends - starts
        suffixes = order[spans_to_positions(starts, ends)]
        offsets = sizes_to_offsets(sizes)[:-1]
        keys = key_view[
            suffixes + np.repeat(np.minimum(prefix_lens, depth - LANE_BYTES), sizes)
        ].astype(np.uint64)
        pivot_indices = mix64(starts.view(np.uint64), len(tied_segments)) % sizes.view(
            np.uint64
        )
        pivots = np.repeat(keys[offsets + pivot_indices.view(np.int64)], sizes)
        partitions = []
        for mask, matched_bytes in (
            (keys < pivots, 0),
            (keys == pivots, LANE_BYTES),
            (keys > pivots, 0),
        ):
            ends = starts + np.add.reduceat(mask, offsets, dtype=np.int64)
            order[spans_to_positions(starts, ends)] = suffixes.compress(mask)
            partitions.append(np.stack([starts, ends, prefix_lens + matched_bytes]))
            starts = ends
        segments = np.concatenate(partitions, axis=1)


class _BlindTries:
    """One binary Patricia trie per group of suffixes.

    Node i is the leaf for suffix i, and node n + i is the branch node created when it was inserted. Edge 2x + b points
    from node x to its child for bit b. Each trie's root pointer is stored in an unused child slot of its first leaf.
    Equal suffixes branch at the sentinel ``end`` bit, where every search stops.
    """

    def __init__(
        self, data: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, depth: int
    ):
        self._data = data
        self._suffixes = suffixes
        self._prefixes = sliding_window_view(data, depth)
        self._count, self._end = len(suffixes), 8 * depth
        self._bits = np.full(2 * self._count, self._end)
        self._children = np.empty(4 * self._count, np.int64)
        self._firsts = sizes_to_offsets(sizes)[:-1]
        self._children[2 * self._firsts] = self._firsts
        for rank in range(1, sizes.max(initial=0)):
            group_starts = self._firsts[sizes > rank]
            self._insert(group_starts + rank, 2 * group_starts)

    def in_order(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes in left-to-right leaf order and a mask of those equal to their predecessor."""
        nodes = self._children[2 * self._firsts]
        tied = np.zeros(len(nodes), bool)
        while len(branch_indices := np.flatnonzero(nodes >= self._count)):
            branches = nodes[branch_indices]
            nodes[branch_indices] = self._children[2 * branches]
            nodes = np.insert(
                nodes, branch_indices + 1, self._children[2 * branches + 1]
            )
            tied = np.insert(
                tied, branch_indices + 1, self._bits[branches] == self._end
            )
        return self._suffixes[nodes], tied

    def _insert(self, leaves: np.ndarray, roots: np.ndarray) -> None:
        suffixes = self._suffixes[leaves]
        closest = (
            self._children[
                self._descend(suffixes, roots, np.full(len(leaves), self._end))
            ]
            % self._count
        )
        bits = self._first_difference(suffixes, self._suffixes[closest])
        edges = self._descend(suffixes, roots, bits)
        branches = self._count + leaves
        directions = self._bit(suffixes, np.minimum(bits, self._end - 1))
        self._bits[branches] = bits
        self._children[2 * branches + directions] = leaves
        self._children[2 * branches + 1 - directions] = self._children[edges]
        self._children[edges] = branches

    def _descend(
        self, suffixes: np.ndarray, roots: np.ndarray, bit_limits: np.ndarray
    ) -> np.ndarray:
        """Follow each suffix's bits and return the edge to the first node that branches at or after its bit limit."""
        edges = roots.copy()
        active = np.arange(len(roots))
        while len(active):
            nodes = self._children[edges[active]]
            should_descend = self._bits[nodes] < bit_limits[active]
            active = active[should_descend]
            nodes = nodes[should_descend]
            edges[active] = 2 * nodes + self._bit(suffixes[active], self._bits[nodes])
        return edges

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._data[suffixes + (bits >> 3)] >> (7 - (bits & 7)) & 1

    def _first_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        byte_offsets = (self._prefixes[left] != self._prefixes[right]).argmax(axis=1)
        diff_bits = self._data[left + byte_offsets] ^ self._data[right + byte_offsets]
        return np.where(
            diff_bits == 0, self._end, 8 * byte_offsets + _LEADING_ZEROS[diff_bits]
        )

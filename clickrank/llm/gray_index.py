"""A Gray-order hierarchical index for Hamming joins within a task (Tang et al., EDBT 2015)."""

from collections.abc import Iterator

import numpy as np

GRAY_SHIFTS = (1, 2, 4, 8, 16, 32)

_PAIRS_PER_STEP = 1 << 15


class GrayIndex:
    """A binary tree over distinct 64-bit fingerprints sorted by Gray rank.

    Each node stores bitmasks of the ``ones`` and ``zeros`` common to all its fingerprints. A bit set in one node's ones
    mask and another's zeros mask differs in every pair between them, giving a lower bound on Hamming distance. The
    bound never decreases with depth, so a node pair is pruned as soon as it exceeds the maximum distance.
    """

    def __init__(self, fingerprints: np.ndarray):
        ranks = fingerprints.copy()
        for shift in GRAY_SHIFTS:
            ranks ^= ranks >> shift
        order = np.argsort(ranks)
        self.fingerprints = fingerprints[order]

        levels = list(_iter_levels(ranks[order]))
        self._first, self._last = map(np.concatenate, zip(*levels))
        self._extent = self._last - self._first
        self._child = 2 * np.cumsum(self._extent > 0) - 1
        self._ones = self.fingerprints[self._first]
        self._zeros = ~self._ones
        level_start = len(self._first)
        for first, last in reversed(levels):
            level_start -= len(first)
            nodes = level_start + np.flatnonzero(last > first)
            for masks in (self._ones, self._zeros):
                masks[nodes] = masks[self._child[nodes]] & masks[self._child[nodes] + 1]

    def close_pairs(
        self, max_distance: int, across: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield size-limited batches of index pairs for fingerprints within Hamming distance ``max_distance``.

        If ``across`` is true, search only pairs between the root's two subtrees.
        """
        stack = [
            (np.array([1]), np.array([2])) if across else (np.array([0]), np.array([0]))
        ]
        while stack:
            left, right = stack.pop()
            differing_bits = (self._ones[left] & self._zeros[right]) | (
                self._zeros[left] & self._ones[right]
            )
            candidates = np.flatnonzero(
                np.bitwise_count(differing_bits) <= max_distance
            )
            if not across:
                candidates = candidates[
                    self._first[left[candidates]] < self._last[right[candidates]]
                ]
            left, right = left[candidates], right[candidates]

            left_extent = self._extent[left]
            right_extent = self._extent[right]
            is_leaf_pair = left_extent + right_extent == 0
            if is_leaf_pair.any():
                yield self._first[left[is_leaf_pair]], self._first[right[is_leaf_pair]]
            expand_left = (left_extent >= right_extent)[~is_leaf_pair]
            left = left[~is_leaf_pair]
            right = right[~is_leaf_pair]
            left = np.where(expand_left, self._child[left], left)
            right = np.where(expand_left, right, self._child[right])
            left = np.concatenate([left, left + expand_left])
            right = np.concatenate([right, right + ~expand_left])
            for start in range(0, len(left), _PAIRS_PER_STEP):
                stack.append(
                    (
                        left[start : start + _PAIRS_PER_STEP],
                        right[start : start + _PAIRS_PER_STEP],
                    )
                )

    def spanning_links(
        self, max_distance: int, across: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return at most one edge per fingerprint, preserving the connected components of ``close_pairs``."""
        all_nodes = np.arange(len(self.fingerprints))
        parent = all_nodes.copy()
        for left, right in self.close_pairs(max_distance, across):
            while (
                roots_differ := _find_roots(parent, left) != _find_roots(parent, right)
            ).any():
                left = parent[left[roots_differ]]
                right = parent[right[roots_differ]]
                merged_roots = np.maximum(left, right)
                np.minimum.at(parent, merged_roots, np.minimum(left, right))
                _find_roots(parent, merged_roots)
        is_non_root = _find_roots(parent, all_nodes) != all_nodes
        return self.fingerprints[is_non_root], self.fingerprints[parent[is_non_root]]


def _iter_levels(ranks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each node's first and last index, level by level. Nodes split on their most significant differing bit."""
    first = np.array([0])
    last = np.array([len(ranks) - 1])
    while len(first):
        yield first, last
        first, last = first[last > first], last[last > first]
        lower_bits = (ranks[first] ^ ranks[last]) >> 1
        for shift in GRAY_SHIFTS:
            lower_bits |= lower_bits >> shift
        split_pos = np.searchsorted(ranks, ranks[last] & ~lower_bits)
        first = np.column_stack([first, split_pos]).ravel()
        last = np.column_stack([split_pos - 1, last]).ravel()


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find roots of ``nodes``, applying path compression to ``parent`` in place."""
    while ((ancestors := parent[parent[nodes]]) != parent[nodes]).any():
        parent[nodes] = ancestors
    return ancestors

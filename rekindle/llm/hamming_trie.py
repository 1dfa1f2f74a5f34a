"""Find pairs of 64-bit codes within a given Hamming distance, using a dual-tree traversal of a binary trie."""

from collections.abc import Iterator

import numpy as np

_PAIR_BATCH_SIZE = 1 << 17


class BinaryTrie:
    """Path-compressed tries over runs of distinct, ascending codes. The run at ``run_starts[i]`` has root ``i``.

    Each node covers a range of codes with a common high-bit prefix, and its children split on the next bit.
    """

    def __init__(self, codes: np.ndarray, run_starts: np.ndarray):
        levels, n_nodes = [], 0
        low = run_starts
        high = np.append(run_starts[1:], len(codes))
        while len(low):
            suffix_mask = _fill_lower_bits(codes[low] ^ codes[high - 1])
            is_internal = suffix_mask > 0
            n_nodes = n_nodes + len(low)
            levels.append(
                (
                    low,
                    ~suffix_mask,
                    np.where(
                        is_internal, n_nodes + 2 * (np.cumsum(is_internal) - 1), -1
                    ),
                )
            )
            low = low[is_internal]
            high = high[is_internal]
            suffix_mask = suffix_mask[is_internal]
            middle = _find_first_above(codes, low, high, codes[low] | suffix_mask >> 1)
            low = np.column_stack([low, middle]).ravel()
            high = np.column_stack([middle, high]).ravel()
        self._first, self._fixed, self._left = map(np.concatenate, zip(*levels))
        self._code = codes[self._first]

    def close_pairs(
        self, nodes_a: np.ndarray, nodes_b: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for codes, one under each paired root, within ``max_distance`` bits.

        A node pair is pruned once the Hamming distance over the bits fixed in both prefixes exceeds ``max_distance``.
        The traversal is depth-first, so memory stays bounded regardless of the number of pairs.
        """
        stack = [(nodes_a, nodes_b)]
        while stack:
            nodes_a, nodes_b = stack.pop()
            diff_bits = (
                (self._code[nodes_a] ^ self._code[nodes_b])
                & self._fixed[nodes_a]
                & self._fixed[nodes_b]
            )
            within_distance = np.bitwise_count(diff_bits) <= max_distance
            nodes_a = nodes_a[within_distance]
            nodes_b = nodes_b[within_distance]
            swap = self._fixed[nodes_a] > self._fixed[nodes_b]
            shallow = np.where(swap, nodes_b, nodes_a)
            deep = np.where(swap, nodes_a, nodes_b)
            left = self._left[shallow]
            is_leaf, is_self = left < 0, shallow == deep
            yield self._first[shallow[is_leaf & ~is_self]], self._first[
                deep[is_leaf & ~is_self]
            ]
            self_left = left[~is_leaf & is_self]
            cross_left = left[~is_leaf & ~is_self]
            cross_deep = deep[~is_leaf & ~is_self]
            nodes_a = np.concatenate(
                [self_left, self_left, self_left + 1, cross_left, cross_left + 1]
            )
            nodes_b = np.concatenate(
                [self_left, self_left + 1, self_left + 1, cross_deep, cross_deep]
            )
            for start in range(0, len(nodes_a), _PAIR_BATCH_SIZE):
                stack.append(
                    (
                        nodes_a[start : start + _PAIR_BATCH_SIZE],
                        nodes_b[start : start + _PAIR_BATCH_SIZE],
                    )
                )


def find_component_roots(
    n_nodes: int, edges: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest index in each node's connected component, using union-find without storing the edges."""
    roots = np.arange(n_nodes)
    for src, dst in edges:
        while (unmerged := roots[src] != roots[dst]).any():
            src = roots[src[unmerged]]
            dst = roots[dst[unmerged]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots


def _fill_lower_bits(bits: np.ndarray) -> np.ndarray:
    """Set every bit below the highest set bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits | bits >> shift
    return bits


def _find_first_above(
    codes: np.ndarray, low: np.ndarray, high: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the index of the first code above each range's limit, using a vectorised binary search.

    Each range must start at or below its limit and end above it.
    """
    high = high - 1
    while (high - low > 1).any():
        middle = (low + high) // 2
        is_above = codes[middle] > limits
        low = np.where(is_above, low, middle)
        high = np.where(is_above, middle, high)
    return high

"""Hash-consed segment trees of term counts, and pairwise sums over all of their terms.

Every group has a complete binary tree over the same term ids. Identical subtrees share one node, within and across
trees, and node 0 of each level is the all-zero subtree. A tree's cost is therefore bounded by its group's number of
terms, and the long tail of rare terms compresses to a few nodes. A pairwise sum traverses both trees together and
evaluates each distinct pair of nodes only once.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Takes one group's counts, other groups' counts and the kinds of those groups; returns a row of costs per entry.
LeafCostFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_CHILD_BITS = 32


class CountTrees:
    """Segment trees for `n_groups` groups over `n_terms` terms, built from positive counts per group and term."""

    def __init__(
        self,
        groups: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        n_groups: int,
        n_terms: int,
    ) -> None:
        height = max(n_terms - 1, 0).bit_length()
        self._n_padding = (1 << height) - n_terms
        positions = groups.astype(np.int64) << height | terms
        order = np.argsort(positions)
        positions, (nodes, leaves) = positions[order], _deduplicate_nodes(counts[order])
        # A leaf stores its count; an internal node packs its two child ids into one integer.
        self.levels = [leaves]
        for _ in range(height):
            starts = np.flatnonzero(np.diff(positions >> 1, prepend=-1))
            nodes, level = _deduplicate_nodes(
                np.add.reduceat(
                    np.where(positions & 1, nodes, nodes << _CHILD_BITS), starts
                )
            )
            positions = positions[starts] >> 1
            self.levels.append(level)
        self.roots = np.zeros(n_groups, np.int64)
        self.roots[positions] = nodes

    def pair_sums(
        self,
        group: int,
        other_groups: np.ndarray,
        kinds: np.ndarray,
        cost_fn: LeafCostFn,
    ) -> np.ndarray:
        """Sum `cost_fn` over all terms, comparing the counts of `group` with those of each of `other_groups`.

        `kinds` assigns each other group a zero-based class. Groups in a class must have the same costs for the same
        counts, because they share intermediate results.
        """
        kinds = kinds.astype(np.int64)
        zeros = np.zeros(len(other_groups), np.int64)
        sums = self._priced(
            len(self.levels) - 1,
            zeros + self.roots[group],
            self.roots[other_groups],
            kinds,
            cost_fn,
        )
        return sums - self._n_padding * cost_fn(zeros, zeros, kinds)

    def _priced(
        self,
        height: int,
        nodes: np.ndarray,
        other_nodes: np.ndarray,
        kinds: np.ndarray,
        cost_fn: LeafCostFn,
    ) -> np.ndarray:
        """Sum the leaf costs under each pair of nodes at one level. Duplicate pairs are computed only once."""
        level = self.levels[height]
        shape = (len(level), len(level), int(kinds.max()) + 1)
        inverse, distinct_pairs = _dictionary_encode(
            np.ravel_multi_index((nodes, other_nodes, kinds), shape)
        )
        nodes, other_nodes, kinds = np.unravel_index(distinct_pairs, shape)
        if not height:
            return cost_fn(level[nodes], level[other_nodes], kinds)[inverse]
        child_sums = self._priced(
            height - 1,
            _unpack_children(level[nodes]),
            _unpack_children(level[other_nodes]),
            np.tile(kinds, 2),
            cost_fn,
        )
        return np.add(*np.split(child_sums, 2))[inverse]


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the values with a hash table, returning the indices and the distinct values."""
    encoded = pa.array(values, pa.int64()).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def _deduplicate_nodes(node_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nodes, level = _dictionary_encode(np.append(0, node_values))
    return nodes[1:], level


def _unpack_children(node_values: np.ndarray) -> np.ndarray:
    """Return all left child ids, followed by all right child ids."""
    return np.concatenate(np.divmod(node_values, 1 << _CHILD_BITS))

"""Hash-consed segment trees of counts, with aggregation over pairs of trees.

A tree has one leaf per term id. Nodes are interned level by level in a hash table, so identical
subtrees are deduplicated within and across trees; node 0 of each level is the all-zero subtree.
Rare terms have few distinct counts, so most of a vocabulary collapses into a small number of nodes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from chartloom.llm.words import run_start_mask
from chartloom.session import register_module_by_value

register_module_by_value(__name__)

_NODE_BITS = 32


def _intern(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance, and each value's index among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def _unpack_pairs(pairs: np.ndarray) -> np.ndarray:
    return np.stack([pairs >> _NODE_BITS, pairs & (1 << _NODE_BITS) - 1])


class CountForest:
    """A forest of `size` trees with 2 ** `height` leaves each, built from the non-zero leaves."""

    def __init__(
        self,
        size: int,
        height: int,
        tree_ids: np.ndarray,
        leaf_ids: np.ndarray,
        counts: np.ndarray,
    ):
        positions = tree_ids.astype(np.int64) << height | leaf_ids
        order = np.argsort(positions)
        positions = positions[order]
        values = counts[order].astype(np.int64)
        # A leaf stores its count; an internal node stores the packed ids of its two children.
        self._levels: list[np.ndarray] = []
        for _ in range(height):
            node_ids = self._add_level(values)
            is_first = run_start_mask(positions >> 1)
            shifted_ids = np.where(positions & 1, node_ids, node_ids << _NODE_BITS)
            values = np.add.reduceat(shifted_ids, np.flatnonzero(is_first))
            positions = positions[is_first] >> 1
        self._roots = np.zeros(size, np.int64)
        self._roots[positions] = self._add_level(values)

    def _add_level(self, values: np.ndarray) -> np.ndarray:
        distinct_values, node_ids = _intern(np.append(0, values))
        self._levels.append(distinct_values)
        return node_ids[1:]

    @property
    def node_count(self) -> int:
        """The number of distinct nodes across all trees."""
        return sum(map(len, self._levels))

    def total(
        self,
        tree_a: int,
        tree_b: int,
        cost_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> int:
        """Sum `cost_fn`(count in `tree_a`, count in `tree_b`) over all leaves.

        Both trees are traversed together, one level at a time. Each distinct pair of nodes is
        evaluated once, and the result is reused wherever else the pair occurs.
        """

        def sum_subtrees(
            level: int, nodes_a: np.ndarray, nodes_b: np.ndarray
        ) -> np.ndarray:
            pairs, pair_indices = _intern(nodes_a << _NODE_BITS | nodes_b)
            nodes_a, nodes_b = self._levels[level][_unpack_pairs(pairs)]
            if not level:
                return cost_fn(nodes_a, nodes_b)[pair_indices]
            child_sums = sum_subtrees(
                level - 1,
                _unpack_pairs(nodes_a).ravel(),
                _unpack_pairs(nodes_b).ravel(),
            )
            return child_sums.reshape(2, -1).sum(axis=0)[pair_indices]

        return int(
            sum_subtrees(
                len(self._levels) - 1, self._roots[[tree_a]], self._roots[[tree_b]]
            )[0]
        )

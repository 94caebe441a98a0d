"""Locality-sensitive hashing (LSH) of vectors into cells by random hyperplanes (Charikar, 2002).

A hyperplane separates two vectors with probability angle / pi, regardless of the other vectors.
The probability that two near-duplicates collide in at least one of several independent hash tables
is therefore known in advance, and the index needs no training.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import acos, ceil, log, log1p, log2, pi

import numpy as np

from chartloom.session import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class CellIndex:
    """An LSH index of `tables` hash tables with 2 ** `bits` cells each. Defaults to one cell."""

    bits: int = 0
    tables: int = 1

    @classmethod
    def planned(
        cls, num_vectors: int, cell_size: int, threshold: float, recall: float
    ) -> CellIndex:
        """Size an index for about `cell_size` vectors per cell and the target `recall`.

        A pair with cosine similarity `threshold` shares a cell with probability at least `recall`.
        At a threshold of 0.98, the table count doubles with every 1,500-fold increase in vectors.
        Falls back to a single cell if it would need at least as many tables as cells per table,
        since such an index saves no work.
        """
        bits = ceil(log2(max(num_vectors / cell_size, 1)))
        collision_prob = (1 - acos(threshold) / pi) ** bits
        if not collision_prob:
            return cls()
        tables = (
            1 if collision_prob == 1 else ceil(log(1 - recall) / log1p(-collision_prob))
        )
        return cls(bits, tables) if tables < 1 << bits else cls()

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id in every table. Cell ids are unique across tables."""
        planes = np.random.default_rng(0).normal(
            size=(unit_vectors.shape[1], self.tables * self.bits)
        )
        hash_bits = (unit_vectors @ planes > 0).reshape(
            len(unit_vectors), self.tables, self.bits
        )
        return hash_bits @ (1 << np.arange(self.bits)) + (
            np.arange(self.tables) << self.bits
        )

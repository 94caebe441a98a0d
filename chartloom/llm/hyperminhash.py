"""HyperMinHash sketches (Yu and Weber, "MinHash in LogLog space", 2020) of sets of 64-bit hashes.

The high bits of a hash select its bucket. Each bucket stores its minimum hash, compressed to a
16-bit register: the position of the leading one bit, and the ten bits that follow it. An empty
bucket is 0.
"""

from __future__ import annotations

import numpy as np

from chartloom.llm.words import hash_ngrams, parent_indices, run_start_mask, mix64
from chartloom.session import register_module_by_value

register_module_by_value(__name__)

BUCKET_BITS = 8
MANTISSA_BITS = 10
BUCKETS = 1 << BUCKET_BITS

# Number of hash bits used after the bucket bits; a double represents them exactly.
_VALUE_BITS = 52


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set. Hashes must be sorted within each set."""
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    flat_indices = parent_indices(offsets).astype(np.int64) * BUCKETS + buckets
    is_bucket_min = run_start_mask(flat_indices)
    min_values = (
        hashes[is_bucket_min] << np.uint64(BUCKET_BITS) >> np.uint64(64 - _VALUE_BITS)
    )
    fraction, exponent = np.frexp((min_values | np.uint64(1)).astype(np.float64))
    leading_zeros = _VALUE_BITS - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, BUCKETS), np.uint16)
    registers.flat[flat_indices[is_bucket_min]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its fixed random probe sequence.

    Two sets then match in any bucket with probability equal to their Jaccard index, however small
    they are (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    """
    probe_hashes = mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe_buckets in np.argsort(probe_hashes, axis=0):
        if not len(rows):
            break
        dense[rows, buckets] = candidates = registers[rows, probe_buckets[buckets]]
        rows = rows[candidates == 0]
        buckets = buckets[candidates == 0]
    return dense


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Return one LSH key per band of `band_size` registers for each sketch."""
    num_bands = BUCKETS // band_size
    bands = _densify(registers)[:, : num_bands * band_size].reshape(
        -1, num_bands, band_size
    )
    band_indices = np.arange(num_bands, dtype=np.uint64)
    return hash_ngrams([band_indices, *np.moveaxis(bands, 2, 0)]).view(np.int64)


def band_size_for(threshold: float, miss_rate: float) -> int:
    """Return the largest band size with a false negative rate <= `miss_rate` at `threshold`."""
    valid_sizes = (
        size
        for size in range(1, BUCKETS + 1)
        if (1 - threshold**size) ** (BUCKETS // size) <= miss_rate
    )
    return max(valid_sizes, default=1)


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum is approximately exponentially distributed. Minima in [2^-i, 2^(1-i))
    collide if they fall in the same one of its 2 ** MANTISSA_BITS subintervals.
    """
    rate = np.divide(sizes, BUCKETS)
    other_rate = np.divide(other_sizes, BUCKETS)
    lower_bounds = 0.5 ** np.arange(1, 33)
    joint_survival = np.exp(-np.multiply.outer(rate + other_rate, lower_bounds))
    interval_sum = (joint_survival - joint_survival**2) @ lower_bounds
    return (
        BUCKETS
        * rate
        * other_rate
        / (rate + other_rate)
        * interval_sum
        / (1 << MANTISSA_BITS)
    )


def estimate_jaccard(
    registers: np.ndarray,
    other_registers: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-corrected Jaccard estimates and occupied bucket counts of non-empty sets."""
    num_occupied = np.count_nonzero(registers | other_registers, axis=-1)
    num_matches = np.count_nonzero(registers == other_registers, axis=-1) - (
        BUCKETS - num_occupied
    )
    return (
        num_matches - expected_collisions(sizes, other_sizes)
    ) / num_occupied, num_occupied

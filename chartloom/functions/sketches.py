"""Locality-sensitive hashing (LSH) keys for fuzzy string matching.

Each string gets a few dozen blocking keys, and similar strings almost always share at least one.

Plain q-grams fail on evenly spaced edits: a space after every third letter breaks every 4-gram.
Each *band* therefore filters the string to its own random sample of the alphabet. This randomises
any edit pattern and ignores edits to unsampled characters. The band key is the minimum hash
(MinHash) of the filtered string's q-grams, which are gapped q-grams of the original. They span two
or three words, so strings that share only one word rarely collide.

Very short strings have too few characters to sample. They are keyed by every sufficiently long
subsequence instead, which produces no false negatives.
"""

from __future__ import annotations

import re
from hashlib import blake2b
from itertools import combinations
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from chartloom.session import register_module_by_value

register_module_by_value(__name__)

_SHORTEST = 9

# Fraction of the alphabet sampled by each band.
_SHARE = 0.4

# Use the longest q-grams that give a pair at the threshold this collision probability per band.
_BAND_COLLISION_PROBABILITY = 0.1
_MAX_QGRAM_LENGTH = 8

# That probability assumes random edits. This factor, measured on evenly spaced edits, scales it.
_AT_WORST = 0.5

_REPEATED_CHAR_PATTERN = re.compile(r"(.)(?=\1)", re.DOTALL)

# 2 ** 64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = values * _HASH_MULTIPLIER
        values ^= values >> 32
    return values


def _choose_lsh_params(threshold: float, recall: float) -> tuple[int, int]:
    """Return the q-gram length and number of bands for the given threshold and target recall."""

    def collision_probability(q: int) -> float:
        intact_fraction = threshold * (threshold / (2 - threshold)) ** (q - 1)
        return min(intact_fraction / (2 - intact_fraction), 0.5)

    lengths = range(1, _MAX_QGRAM_LENGTH + 1)
    q = max(
        (q for q in lengths if collision_probability(q) >= _BAND_COLLISION_PROBABILITY),
        default=1,
    )
    return q, ceil(log(1 - recall) / log(1 - _AT_WORST * collision_probability(q)))


def _band_keys(texts: list[str], q: int, num_bands: int) -> np.ndarray:
    """Return one row of band keys per string.

    Spaces are removed and repeated characters collapsed, since they carry little information.
    """
    texts = [
        _REPEATED_CHAR_PATTERN.sub("", text.replace(" ", "")) or " " for text in texts
    ]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    alphabet, char_ids = np.unique(code_points, return_inverse=True)
    lengths = np.array(list(map(len, texts)))
    text_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), lengths)
    qth_indices = np.cumsum(lengths) - lengths + np.minimum(q, lengths) - 1
    keys = np.empty((len(texts), num_bands), np.uint64)
    for band in range(num_bands):
        char_hashes = _mix_hashes(alphabet + (band + 1 << 32))[char_ids] >> 32
        # Raise the hash cutoff for strings that would have fewer than q sampled characters.
        cutoffs = np.maximum(
            np.sort(text_ids << 32 | char_hashes)[qth_indices] & 2**32 - 1,
            int(_SHARE * 2**32),
        )
        is_sampled = char_hashes <= cutoffs[text_ids]
        sampled_hashes = char_hashes[is_sampled]
        ends = np.cumsum(np.bincount(text_ids[is_sampled].astype(np.int64)))
        # Wrap around at the end of each string so that every q-gram has full length.
        starts = np.append(0, ends[:-1])
        next_indices = np.arange(1, len(sampled_hashes) + 1)
        next_indices[ends - 1] = starts
        qgram_hashes = sampled_hashes
        for _ in range(q - 1):
            qgram_hashes = (
                qgram_hashes[next_indices] * _HASH_MULTIPLIER + sampled_hashes
            )
        keys[:, band] = np.minimum.reduceat(_mix_hashes(qgram_hashes), starts)
    return keys.view(np.int64)


def _subsequence_keys(text: str, threshold: float) -> list[int]:
    """Hash every subsequence of `text` that is long enough for a match at `threshold`."""
    min_length = ceil(len(text) * threshold / (2 - threshold) - 1e-9)
    subsequences = {
        "".join(chars)
        for n in range(min_length, len(text) + 1)
        for chars in combinations(text, n)
    }
    digests = (
        blake2b(subseq.encode(), digest_size=8).digest()
        for subseq in sorted(subsequences)
    )
    return [int.from_bytes(digest, signed=True) for digest in digests]


def compute_sketch_keys(
    texts: list[str], threshold: float, recall: float
) -> list[list[int]]:
    """Compute the blocking keys for each string; see `sketch_keys`."""
    keys = {
        text: _subsequence_keys(text, threshold)
        for text in {*texts}
        if len(text) <= _SHORTEST
    }
    max_length_ratio = (2 - threshold) / threshold + 1e-9
    if lsh_texts := [
        text for text in {*texts} if len(text) * max_length_ratio >= _SHORTEST + 1
    ]:
        for text, band_keys in zip(
            lsh_texts,
            _band_keys(lsh_texts, *_choose_lsh_params(threshold, recall)).tolist(),
        ):
            keys[text] = keys.get(text, []) + band_keys
    return [keys[text] for text in texts]


def sketch_keys(text: Column | str, threshold: float, recall: float) -> Column:
    """Return an array of blocking keys for a string, treating null as the empty string.

    The keys do not depend on other rows. Pairs exactly at `threshold` share a key with a
    probability of about `recall`, and more similar pairs with a higher one.
    """

    @arrow_udf("array<long>")
    def sketch_keys_udf(texts: pa.Array) -> pa.Array:
        keys = compute_sketch_keys(texts.fill_null("").to_pylist(), threshold, recall)
        return pa.array(keys, pa.list_(pa.int64()))

    # Mark as nondeterministic so Catalyst does not evaluate it in both a filter and an explode.
    return sketch_keys_udf.asNondeterministic()(text)

"""Ratcliff/Obershelp similarity: twice the matching character count divided by the total length.

The measure is not symmetric, so argument order matters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import cache
from itertools import count
from math import ceil

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from chartloom.session import register_module_by_value

register_module_by_value(__name__)

_EARLY_EXIT_INTERVAL = 24

# As in difflib's autojunk, frequent characters are skipped once the second string is this long.
_AUTOJUNK_MIN_LENGTH = 200


def _places(text: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in `text`."""
    position_masks: dict[str, int] = {}
    for position, char in enumerate(text):
        position_masks[char] = position_masks.get(char, 0) | 1 << position
    return position_masks


def _passes_lcs_bound(
    shorter: str, longer: str, position_masks: dict[str, int], threshold: float
) -> bool:
    """Check whether the longest common subsequence (LCS) is long enough to reach `threshold`.

    Uses a bit-parallel algorithm (Hyyrö, 2004) and exits early once the processed prefix
    has too many unmatched characters.
    """
    min_lcs_length = ceil((threshold - 1e-9) * (len(shorter) + len(longer)) / 2)
    unmatched_mask = (1 << len(longer)) - 1
    for start in range(0, len(shorter), _EARLY_EXIT_INTERVAL):
        for char in shorter[start : start + _EARLY_EXIT_INTERVAL]:
            match_mask = unmatched_mask & position_masks.get(char, 0)
            unmatched_mask = (unmatched_mask + match_mask) | (
                unmatched_mask - match_mask
            )
        prefix_length = min(start + _EARLY_EXIT_INTERVAL, len(shorter))
        window_end = min(prefix_length + len(longer) - min_lcs_length, len(longer))
        lcs_length = (~unmatched_mask & ((1 << window_end) - 1)).bit_count()
        if lcs_length + len(shorter) - prefix_length < min_lcs_length:
            return False
    return True


def _mask_frequent_chars(right: str, left: str) -> str:
    """Replace frequent (autojunk) characters in `right` with a placeholder absent from `left`."""
    if len(right) < _AUTOJUNK_MIN_LENGTH:
        return right
    placeholder = next(code for code in count() if chr(code) not in left)
    max_freq = len(right) // 100 + 1
    frequent_chars = (char for char, freq in Counter(right).items() if freq > max_freq)
    return right.translate(dict.fromkeys(map(ord, frequent_chars), placeholder))


def _count_matching_chars(left: str, right: str) -> int:
    """Count the characters in the longest common substring, then repeat on either side of it.

    Finds the same matching blocks as `difflib.SequenceMatcher`, breaking ties by earliest position
    in `left`, then in `right`. Each block costs one substring search per character rather than
    one step per pair of equal characters.
    """
    match_count = 0
    stack = [(left, right, _mask_frequent_chars(right, left))]
    while stack:
        a, b, masked_b = stack.pop()
        a_start = size = 0
        for i in range(len(a)):
            if a[i - size : i + 1] in masked_b:
                a_start, size = i - size, size + 1
        b_start = masked_b.index(a[a_start : a_start + size])
        a_end, b_end = a_start + size, b_start + size
        while a_start and b_start and a[a_start - 1] == b[b_start - 1]:
            a_start, b_start = a_start - 1, b_start - 1
        while a_end < len(a) and b_end < len(b) and a[a_end] == b[b_end]:
            a_end, b_end = a_end + 1, b_end + 1
        if a_start == a_end:
            continue
        match_count += a_end - a_start
        if a_start and b_start:
            stack.append((a[:a_start], b[:b_start], masked_b[:b_start]))
        if a_end < len(a) and b_end < len(b):
            stack.append((a[a_end:], b[b_end:], masked_b[b_end:]))
    return match_count


def _similarity_ratios(
    left_texts: list[str | None], right_texts: list[str | None], threshold: float
) -> list[float | None]:
    get_position_masks = cache(_places)

    @cache
    def is_candidate(shorter: str, longer: str) -> bool:
        return _passes_lcs_bound(shorter, longer, get_position_masks(longer), threshold)

    @cache
    def compute_ratio(left: str | None, right: str | None) -> float | None:
        if left is None or right is None:
            return None
        if left == right:
            return 1.0
        if len(left) > _EARLY_EXIT_INTERVAL and not is_candidate(
            *sorted((left, right), key=len)
        ):
            return None
        ratio = 2 * _count_matching_chars(left, right) / (len(left) + len(right))
        return ratio if ratio >= threshold else None

    return list(map(compute_ratio, left_texts, right_texts))


def similarity_udf(threshold: float = 0.0) -> Callable[..., Column]:
    """Build the Arrow UDF used by `similarity`."""

    def compute_ratios(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            _similarity_ratios(
                left_texts.to_pylist(), right_texts.to_pylist(), threshold
            ),
            pa.float64(),
        )

    return arrow_udf(compute_ratios, DoubleType())


def similarity(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Return the similarity of two strings from 0 to 1, or null if it is below `threshold`.

    The LCS length is an upper bound on the matching character count and far cheaper to compute,
    so most long pairs below `threshold` are pruned before the full comparison.
    """
    # Mark as nondeterministic so Catalyst does not evaluate it in both a filter and a projection.
    return similarity_udf(threshold).asNondeterministic()(left, right)

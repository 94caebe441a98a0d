"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), in pure Spark SQL.

Every k-gram of words gets a rolling hash. The minimum of each window of w consecutive hashes is
selected along with its position, taking the rightmost on a tie. Two texts that share a passage of
w + k - 1 words are therefore guaranteed to share a fingerprint within it, while a passage shorter
than k words never produces one. About 2 / (w + 1) of the hashes are selected.

All steps are column expressions with cost linear in the text length, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    concat,
    concat_ws,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from chartloom.llm.frames import named, text_of

# Words are runs of letters, marks and digits. Each kana or ideograph is a separate word.
_UNSPACED = r"\x{3040}-\x{30ff}\x{3400}-\x{9fff}"
_WORD = rf"[a-z0-9[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]]++|[{_UNSPACED}]"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is used within a loop."""
    return transform(array(value), lambda x: func(x))[0]


@dataclass(frozen=True)
class Winnowing:
    """Winnowing over k-grams of `k` words, with `window` hashes per window.

    Case, spacing and punctuation are ignored.
    """

    k: int = 5
    window: int = 8

    def __post_init__(self):
        if not 1 <= self.k <= 32 or self.window < 1:
            raise ValueError("k must be from 1 to 32, and the window 1 or more")

    @property
    def guarantee(self) -> int:
        """The minimum length, in words, at which a shared passage is always detected."""
        return self.window + self.k - 1

    def _gram_hashes(self, words: Column) -> Column:
        """Hash each k-gram with a rolling polynomial hash over GF(2).

        The recurrence is h' = (h ^ out << (k - 1)) << 1 ^ in. SQL has no scan over an array, so it
        is unrolled for each position.
        """

        def hash_all_grams(word_hashes: Column) -> Column:
            def hash_gram(start: Column) -> Column:
                terms = (word_hashes[start + offset] for offset in range(self.k))
                return reduce(
                    lambda acc, term: shiftleft(acc, 1).bitwiseXOR(term), terms
                )

            return transform(sequence(lit(0), size(word_hashes) - self.k), hash_gram)

        padding = array_repeat(lit(0).cast("long"), self.k - size(words))
        return _evaluate_once(
            concat(transform(words, lambda word: xxhash64(word)), padding),
            hash_all_grams,
        )

    def _select(self, hashes: Column) -> Column:
        """Select the sliding-window minima in log2(w) passes, doubling the span up to a window."""

        def merge_spans(positions: Column, step: int) -> Column:
            count = greatest(size(positions) - step, lit(1))
            return zip_with(
                F.slice(positions, lit(1), count),
                F.slice(positions, -count, count),
                lambda left, right: when(hashes[left] < hashes[right], left).otherwise(
                    right
                ),
            )

        min_positions = sequence(lit(0), size(hashes) - 1)
        span = 1
        while span < self.window:
            step = min(span, self.window - span)
            min_positions = _evaluate_once(
                min_positions, lambda positions: merge_spans(positions, step)
            )
            span = span + step
        return transform(
            array_distinct(min_positions),
            lambda position: struct(
                position.alias("position"), hashes[position].alias("hash")
            ),
        )

    def fingerprints(self, text: Column) -> Column:
        """Return an array of (position, hash) in text order, with zero-based word positions.

        A text that is null or has no words gives an empty array. Fewer than k words are treated as
        a single k-gram, and fewer than `window` k-grams as a single window.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD), 0)
        return _evaluate_once(
            words,
            lambda tokens: when(
                size(tokens) > 0,
                _evaluate_once(self._gram_hashes(tokens), self._select),
            ).otherwise(array()),
        )


def add_fingerprints(
    documents: DataFrame,
    winnowing: Winnowing = Winnowing(),
    text_column: str = "text",
    output_column: str = "fingerprints",
) -> DataFrame:
    """Add the `Winnowing.fingerprints` of each full text, keeping all rows including duplicates."""
    return documents.withColumn(
        output_column, winnowing.fingerprints(text_of(text_column))
    )


def fingerprint_index(
    documents: DataFrame,
    winnowing: Winnowing = Winnowing(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one (id, position, hash) row per fingerprint; join on `hash` to find shared passages."""
    fingerprints = winnowing.fingerprints(text_of(text_column))
    return documents.select(named(id_column), inline(fingerprints))


def resemblance(left: Column, right: Column) -> Column:
    """Return the Jaccard index of two documents' fingerprint hashes, or 1 if both are empty."""
    left_hashes = left["hash"]
    right_hashes = right["hash"]
    jaccard = try_divide(
        size(array_intersect(left_hashes, right_hashes)),
        size(array_union(left_hashes, right_hashes)),
    )
    return coalesce(jaccard, lit(1.0))


def format_fingerprints(fingerprints: Column) -> Column:
    """Format fingerprints as space-separated `position:hash` pairs in hexadecimal."""
    formatted = transform(
        fingerprints,
        lambda fp: concat_ws(":", F.hex(fp["position"]), F.hex(fp["hash"])),
    )
    return array_join(formatted, " ")

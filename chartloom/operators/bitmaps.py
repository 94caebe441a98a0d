"""Sparse bitmaps of row sets, with union and sum aggregations.

Rows are identified by a contiguous, zero-based `position`. A bitmap maps each 64-bit word's index
to its bits and omits empty words, so sparse sets stay small. Sums over a set use a bit-sliced index
with one bitmap per binary digit (O'Neil and Quass, 1997), so they take a few bit counts per word,
regardless of how many rows the word represents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_WORD = "int(position div 64) as word"
_BIT = "shiftleft(1L, int(position % 64))"


def collect(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each key's positions into a `bitmap`."""
    words = df.groupBy(*keys, expr(_WORD)).agg(expr(f"bit_or({_BIT}) as bits"))
    bitmap = "map_from_entries(collect_list(struct(word, bits))) as bitmap"
    return words.groupBy(*keys).agg(expr(bitmap))


def union(bitmap: str) -> Column:
    """Return an aggregate expression that unions bitmaps. Intended for small groups."""
    bitwise_or = "(word, one, other) -> coalesce(one, 0L) | coalesce(other, 0L)"
    return expr(f"""aggregate(collect_list({bitmap}), cast(map() as map<int, long>),
                      (so_far, more) -> map_zip_with(so_far, more, {bitwise_or}))""")


def build_bit_slices(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Build per-key bit slices of the positive integer `columns`, by word and binary digit."""

    def slice_sql(column: str) -> str:
        set_bit = f"(bits, row) -> bits | row.bit * getbit(row.{column}, digit)"
        return f"""transform(sequence(0, length(bin(array_max(held.{column}))) - 1),
                             digit -> aggregate(held, 0L, {set_bit})) as {column}"""

    word_rows = expr(
        f"collect_list(struct({_BIT} as bit, {', '.join(columns)})) as held"
    )
    words = df.groupBy(*keys, expr(_WORD)).agg(word_rows)
    sorted_words = f"sort_array(collect_list(struct(word, {', '.join(map(slice_sql, columns))}))) as words"
    bit_slices = words.groupBy(*keys).agg(expr(sorted_words))
    return bit_slices.select(*keys, *(f"words.{column}" for column in columns))


def total(bitmap: str, bit_slices: str) -> Column:
    """Sum a column from `build_bit_slices` over the rows in `bitmap`."""
    terms = f"""transform({bit_slices}[word.key],
        (bits, digit) -> shiftleft(bigint(bit_count(bits & word.value)), digit))"""
    return expr(
        f"""aggregate(map_entries({bitmap}), 0L,
                      (so_far, word) -> aggregate({terms}, so_far, (sum, term) -> sum + term))"""
    )

"""Candidate generation for all text searches: join probes to index rows on `bucket`.

Candidate pairs are then filtered with a few bitwise operations on their character profiles. Skewed
buckets are split across tasks, and are never truncated or skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, broadcast, expr, inline
from pyspark.sql.types import LongType, StructField, StructType

from chartloom.operators.keyed import lookup_join
from chartloom.operators.search import Search
from chartloom.operators.tiles import salt_skewed_keys
from chartloom.session import register_module_by_value, get_parallelism

register_module_by_value(__name__)

# Above this length, edit distance filtering costs more than it saves and segments are unselective.
LONG_TEXT_THRESHOLD = 64

# For an artist with this few titles, further blocking by key costs more than it saves.
SMALL_BLOCK_THRESHOLD = 32

# Bitmask columns for which of 64 character classes occur at least once, twice and three times.
CHAR_PROFILE_FIELDS = ("once", "twice", "thrice")

# Profile-based upper bound on the number of characters that text a shares with text b.
_MAX_COMMON_CHARS_SQL = """{a}.length - bit_count({a}.once & ~{b}.once)
    - bit_count({a}.twice & ~{b}.twice) - bit_count({a}.thrice & ~{b}.thrice)"""


@arrow_udf(StructType([StructField(name, LongType()) for name in CHAR_PROFILE_FIELDS]))
def _compute_char_profiles(texts: pa.Array) -> pa.Array:
    strings = texts.fill_null("").to_pylist()
    char_classes = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32) % 64
    row_indices = np.repeat(
        np.arange(len(strings)), np.fromiter(map(len, strings), np.int64)
    )
    counts = np.bincount(row_indices * 64 + char_classes, minlength=64 * len(strings))
    bitmasks = [
        np.packbits(counts > n, bitorder="little").view(np.int64) for n in range(3)
    ]
    return pa.StructArray.from_arrays(bitmasks, CHAR_PROFILE_FIELDS)


def with_char_profile(texts: DataFrame) -> DataFrame:
    """Add the `CHAR_PROFILE_FIELDS` of `text`. The UDF avoids interpreted SQL per character."""
    return texts.select("*", inline(array(_compute_char_profiles("text"))))


def join_on_buckets(
    probes: DataFrame,
    index: DataFrame,
    index_bytes: int,
    search: Search,
    salt_by: str = "item",
    family: str | None = None,
) -> DataFrame:
    """Join `probes` (aliased `p`) to `index` (aliased `i`) on `bucket`.

    `family` is a SQL expression valid on both sides. Pairs with equal values are excluded at no
    per-pair cost: each probe is joined to its bucket's families, then to other families' members.
    """
    can_broadcast = index_bytes <= search.broadcast_bytes

    def with_join_hint(df: DataFrame) -> DataFrame:
        # Spark's size estimate ignores the probes' fan-out, so it might broadcast them.
        return broadcast(df) if can_broadcast else df.hint("merge")

    def split_buckets(df: DataFrame, key_sql: str) -> DataFrame:
        return df.withColumn("bucket", expr(f"xxhash64(bucket, {key_sql})"))

    if family:
        families = with_join_hint(
            index.selectExpr("bucket", f"{family} as met").distinct()
        )
        probes = lookup_join(probes, families, ["bucket"], "inner").filter(
            f"({family} = met) is not true"
        )
        probes = split_buckets(probes, "met")
        index = split_buckets(index, family)
    if not can_broadcast:
        salted = salt_skewed_keys(
            probes, index, ["bucket"], salt_by, search.texts_per_tile
        )
        probes, index = (split_buckets(df, "tile") for df in salted)
    return probes.alias("p").join(
        with_join_hint(index).alias("i"), expr("p.bucket = i.bucket")
    )


def profile_overlap_condition(search: Search) -> str:
    """Return a SQL predicate for pairs whose character profiles overlap enough to match."""
    min_common = search.fewest_common("p.length", "i.length")
    return " and ".join(
        f"{_MAX_COMMON_CHARS_SQL.format(a=a, b=b)} >= {min_common}"
        for a, b in ("ip", "pi")
    )


def candidate_condition(column: str, pair_filter: str, search: Search) -> str:
    """Return a SQL predicate for profiled text pairs that pass `pair_filter` and may be similar."""
    max_edits = search.drops_between("p.length", "i.length")
    predicates_by_cost = (
        profile_overlap_condition(search),
        pair_filter,
        f"(i.length > {LONG_TEXT_THRESHOLD} or levenshtein(p.{column}, i.{column}, {max_edits}) >= 0)",
    )
    return " and ".join(predicates_by_cost)


def repartition_texts(texts: DataFrame) -> DataFrame:
    """Repartition texts evenly before fan-out, since a skewed block arrives in few partitions."""
    return texts.repartition(get_parallelism(texts.sparkSession), "block", "item")


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs without size-based coalescing, as they are small but costly to process."""
    return pairs.repartition(
        get_parallelism(pairs.sparkSession), *pairs.columns
    ).distinct()

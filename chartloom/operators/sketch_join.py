"""Sketch-based candidate generation, which finds nearly all similar spellings using far fewer rows.

Whatever its length, a name has the same few dozen keys on the probe side and the index side (see
`functions.sketches`), so no separate probe keys are built. Most artists have few titles, and those
titles are sketched only when they probe the block of an artist with many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from chartloom.functions.sketches import sketch_keys
from chartloom.operators.buckets import (
    SMALL_BLOCK_THRESHOLD,
    LONG_TEXT_THRESHOLD,
    CHAR_PROFILE_FIELDS,
    repartition_texts,
    join_on_buckets,
    profile_overlap_condition,
    with_char_profile,
)
from chartloom.operators.keyed import lookup_join
from chartloom.operators.search import Search
from chartloom.operators.staging import stage_with_metrics
from chartloom.session import run_concurrently, get_parallelism


class _SketchIndex:
    """Staged entries (item, block, small_block) with the character profile and keys of `item.<field>`.

    Texts are compared within their block. In a small block, all texts share the single key of the
    empty string.
    """

    def __init__(self, entries: DataFrame, field: str, search: Search):
        self._field = field
        self._text = f"item.{field}"
        self._search = search
        self.rows, metrics = stage_with_metrics(
            self._keyed(repartition_texts(entries)),
            size="coalesce(sum(size(keys) * (60L + octet_length(string(item)))), 0)",
        )
        self._size = metrics["size"]

    def _keyed(self, entries: DataFrame) -> DataFrame:
        sketch_input = expr(f"if(small_block, '', {self._text})")
        search = self._search
        keys = sketch_keys(sketch_input, search.threshold, search.recall)
        texts = with_char_profile(
            entries.withColumns({"text": col(self._text), "keys": keys})
        )
        return texts.selectExpr(
            "item", "block", "keys", "length(text) as length", *CHAR_PROFILE_FIELDS
        )

    def pairs(self, guests: DataFrame | None = None) -> DataFrame:
        """Return distinct candidate pairs of items (one < other) that share a sketch key.

        `guests` are probe-only entries, compared with the indexed entries but not with each other.
        """

        def explode_buckets(df: DataFrame) -> DataFrame:
            exploded_df = df.selectExpr("* except (keys)", "explode(keys) as key")
            return exploded_df.selectExpr(
                "* except (block, key)", "xxhash64(block, key) as bucket"
            )

        probe_df = self.rows.withColumn("guest", lit(False))
        if guests is not None:
            probe_df = probe_df.unionByName(
                self._keyed(guests).withColumn("guest", lit(True))
            )
        joined_df = join_on_buckets(
            explode_buckets(probe_df),
            explode_buckets(self.rows),
            self._size,
            self._search,
        )
        is_ordered = f"(p.guest or p.{self._text} > i.{self._text})"
        return self._close(
            joined_df.filter(
                f"{profile_overlap_condition(self._search)} and {is_ordered}"
            )
        )

    def _close(self, candidates: DataFrame) -> DataFrame:
        """Filter pairs by edit distance, deduplicating first as similar texts share dozens of keys."""
        pairs = candidates.selectExpr(
            "least(p.item, i.item) as one",
            "greatest(p.item, i.item) as other",
            f"{self._search.drops_between('p.length', 'i.length')} as drops",
        ).repartition(get_parallelism(candidates.sparkSession), "one", "other")
        # Aggregating the bound keeps Catalyst from pushing the filter down into the join.
        distinct_pairs = pairs.groupBy("one", "other").agg(
            F.min("drops").alias("drops")
        )
        left = f"one.{self._field}"
        right = f"other.{self._field}"
        is_candidate = f"length({left}) > {LONG_TEXT_THRESHOLD} or levenshtein({left}, {right}, drops) >= 0"
        return distinct_pairs.filter(is_candidate).drop("drops")


def find_sketch_candidates(
    spellings: DataFrame, artists: DataFrame, search: Search
) -> DataFrame:
    """Return candidate pairs of `spellings` as structs (one < other), covering nearly all matches.

    `artists` has one `item` (titles, artist) per artist. For each pair of similar artists, the
    titles of the one with fewer titles probe the other's block.
    """

    def build_block_exprs(artist_col: str) -> tuple[str, str]:
        return (
            f"{artist_col}.artist as block",
            f"{artist_col}.titles <= {SMALL_BLOCK_THRESHOLD} as small_block",
        )

    def match_artists() -> DataFrame:
        entries = artists.selectExpr("item", "0 as block", "false as small_block")
        pairs = _SketchIndex(entries, "artist", search).pairs()
        return pairs.selectExpr("one.artist as block", "other as host")

    def build_title_index() -> _SketchIndex:
        enriched_df = lookup_join(
            spellings, artists.selectExpr("item.artist", "item as own"), ["artist"]
        )
        item_expr = f"struct({', '.join(spellings.columns)}) as item"
        return _SketchIndex(
            enriched_df.selectExpr(item_expr, *build_block_exprs("own")),
            "track",
            search,
        )

    block_mapping, title_index = run_concurrently(
        spellings.sparkSession, match_artists, build_title_index
    )
    probe_df = lookup_join(title_index.rows, block_mapping, ["block"], "inner")
    return title_index.pairs(probe_df.selectExpr("item", *build_block_exprs("host")))

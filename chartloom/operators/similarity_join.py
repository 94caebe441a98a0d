"""Fuzzy matching of songs on both track and artist name.

A *spelling* is a distinct (track, artist). Joining spellings rather than rows avoids skew:
a song that appears in a third of all rows costs no more than any other.

The join has two levels. Distinct artists are matched first. Titles are then matched with the
artist as the blocking key, and titles of a similar artist with fewer titles also probe that
block. This avoids all-pairs comparison both for artists with very many titles and for titles
with very many artists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chartloom.functions.similarity import similarity
from chartloom.operators.buckets import SMALL_BLOCK_THRESHOLD
from chartloom.operators.keyed import lookup_join
from chartloom.operators.near_texts import TextIndex
from chartloom.operators.search import Search
from chartloom.operators.sketch_join import find_sketch_candidates
from chartloom.operators.staging import stage, stage_with_count
from chartloom.session import run_concurrently

NAME_COLUMNS = ["track", "artist"]


def _build_artist_items(spellings: DataFrame) -> DataFrame:
    """Return one `item` struct per distinct artist, with the title count as its first field."""
    title_counts = spellings.groupBy("artist").agg(expr("count(1) as titles"))
    return title_counts.selectExpr("struct(titles, artist) as item")


class _ArtistBlocks:
    """Blocking for a set of spellings: one block of all artists, and one block of titles per artist."""

    def __init__(self, spellings: DataFrame, search: Search):
        self._spellings, self._search = spellings, search
        self._items, self._count = stage_with_count(_build_artist_items(spellings))

    def index(self) -> TextIndex:
        return TextIndex(self._entries(self._items), "artist", self._search)

    def title_index(self, artist_items: DataFrame | None = None) -> TextIndex:
        """Index the titles of `artist_items` (all artists by default), with one block per artist."""
        block_mapping = (self._items if artist_items is None else artist_items).select(
            "item.artist", "item"
        )
        return TextIndex(
            self.titles(self._spellings, block_mapping), "track", self._search
        )

    def indexes(self) -> list[TextIndex]:
        return run_concurrently(self._items.sparkSession, self.index, self.title_index)

    def visits(self, index: TextIndex, spellings: DataFrame) -> DataFrame:
        """Return (artist, indexed item) candidate pairs for the artists in probe-side `spellings`."""
        return index.partners(self._entries(_build_artist_items(spellings))).select(
            "own.artist", "found"
        )

    def titles(self, spellings: DataFrame, block_mapping: DataFrame) -> DataFrame:
        """Convert spellings to entries in the blocks that `block_mapping` assigns to their artist."""
        return lookup_join(
            spellings, block_mapping.toDF("artist", "host"), ["artist"], "inner"
        ).selectExpr(
            f"struct({', '.join(spellings.columns)}) as item",
            "host.artist as block",
            f"host.titles <= {SMALL_BLOCK_THRESHOLD} as small_block",
            f"host.titles > {self._search.crowded_block} as crowded",
        )

    def _entries(self, items: DataFrame) -> DataFrame:
        large_block_expr = f"{self._count > self._search.crowded_block} as crowded"
        return items.selectExpr(
            "item", "0 as block", "false as small_block", large_block_expr
        )


def _verify_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    scores = {
        f"{name}_similarity": similarity(f"first.{name}", f"second.{name}", threshold)
        for name in NAME_COLUMNS
    }
    return pairs.withColumns(scores).dropna(subset=list(scores))


def _self_join_candidates(spellings: DataFrame, search: Search) -> DataFrame:
    """Return the candidate pairs (one, other) within `spellings`."""
    if search.recall < 1:
        return find_sketch_candidates(spellings, _build_artist_items(spellings), search)
    artists = _ArtistBlocks(spellings, search)
    artist_index, title_index = artists.indexes()
    smaller_to_larger = artist_index.pairs().select("one.artist", "other")
    return title_index.pairs(guests=artists.titles(spellings, smaller_to_larger))


def _cross_candidates(
    known: DataFrame, new_spellings: DataFrame, search: Search
) -> DataFrame:
    """Return candidate pairs between a few new spellings and many known ones.

    Only the titles of candidate artists are indexed.
    """
    artists = _ArtistBlocks(known, search)
    block_mapping = stage(artists.visits(artists.index(), new_spellings))
    candidate_artists = block_mapping.selectExpr("found as item").distinct()
    return artists.title_index(candidate_artists).partners(
        artists.titles(new_spellings, block_mapping)
    )


def find_similar_spellings(
    spellings: DataFrame,
    search: Search,
    pair_filter: str = "true",
    known: DataFrame | None = None,
) -> DataFrame:
    """Return all ordered pairs of distinct spellings where both similarities meet the threshold.

    `spellings` has one row per (track, artist) and is read several times, so it should be
    staged. The result has the two rows as structs `first` and `second`, with
    track_similarity and artist_similarity. `pair_filter` is a SQL predicate on the two structs
    that selects which pairs to score.

    `known` holds additional spellings that have already been compared with each other. The search
    does not cover pairs within `known`, or pairs with the same value in a `family` column.
    """
    if known is None:
        pairs = _self_join_candidates(spellings, search)
    else:
        self_join_pairs, cross_pairs = run_concurrently(
            spellings.sparkSession,
            lambda: _self_join_candidates(spellings, search),
            lambda: _cross_candidates(known, spellings, search),
        )
        pairs = self_join_pairs.union(cross_pairs)
    symmetric_pairs = pairs.selectExpr(
        "stack(2, one, other, other, one) as (first, second)"
    )
    return _verify_pairs(symmetric_pairs.filter(pair_filter), search.threshold)


def find_similar_across(
    known: DataFrame, probe_df: DataFrame, search: Search
) -> DataFrame:
    """Like `find_similar_spellings`, with `first` from `known` and `second` from `probe_df`.

    Exact matches are included. Probing costs more per spelling than indexing, so `probe_df`
    should be the smaller side.
    """
    artists = _ArtistBlocks(known, search)
    artist_index, title_index = artists.indexes()
    pairs = title_index.partners(
        artists.titles(probe_df, artists.visits(artist_index, probe_df))
    )
    return _verify_pairs(
        pairs.selectExpr("found as first", "own as second"), search.threshold
    )

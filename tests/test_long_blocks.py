"""Tests that the q-gram index is built only for artists with many long titles."""

from itertools import permutations
from random import Random

import pytest

from chartloom.operators import near_texts
from chartloom.operators.long_texts import GramIndex
from chartloom.operators.search import Search
from chartloom.operators.similarity_join import find_similar_spellings
from tests.by_hand.merging import matches
from tests.support import make_df, collect_sorted_tuples
from tests.test_similarity_join import NAME_SCHEMA, titles


@pytest.mark.parametrize("broadcast_bytes", [0, 64 << 20])
def test_artist_with_few_long_titles_matches_without_qgram_index(
    spark, monkeypatch, broadcast_bytes
):
    rng, rows, indexed_artists = Random(1), [], []
    for artist, title_count in (("the orchestra", 6), ("string quartet", 2)):
        long_titles = titles(rng, [65, 90] * (title_count // 2))
        tracks = (
            long_titles + [title[2:] for title in long_titles] + titles(rng, [20] * 33)
        )
        rows += [(track, artist) for track in tracks] + [(long_titles[0], artist + "s")]

    def record_indexed_artists(texts, *args):
        indexed_artists.extend(
            collect_sorted_tuples(texts.select("item.artist").distinct())
        )
        return GramIndex(texts, *args)

    monkeypatch.setattr(near_texts, "GramIndex", record_indexed_artists)
    search = Search(0.85, broadcast_bytes=broadcast_bytes, few_long_texts=5)
    matches_df = find_similar_spellings(make_df(spark, rows, NAME_SCHEMA), search)
    expected = [
        (*left, *right) for left, right in permutations(rows, 2) if matches(left, right)
    ]
    assert indexed_artists == [("the orchestra",)]
    assert collect_sorted_tuples(matches_df.select("first.*", "second.*")) == sorted(
        expected
    )
    assert len(expected) == 24

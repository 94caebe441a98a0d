"""Test that the per-cell join finds every pair and shuffles only names and similar pairs."""

from dataclasses import replace
from itertools import permutations, product
from random import Random

import pytest

from chartloom.operators.search import Search
from chartloom.operators.similarity_join import (
    find_similar_across,
    find_similar_spellings,
)
from tests.by_hand.merging import matches
from tests.support import make_df, collect_sorted_tuples
from tests.test_large_index import spy_on_writes, large_search, rows_shuffled
from tests.test_similarity_join import NAME_SCHEMA


def make_shared_suffix_names(count, alphabet="abcdefghijklmnop"):
    """Generate random names with a common suffix so that they all share buckets."""
    rng = Random(count)
    return sorted(
        {"".join(rng.choices(alphabet, k=9)) + " music club" for _ in range(count)}
    )


def test_names_with_shared_words_are_not_shuffled_per_collision(spark, monkeypatch):
    rows = [("song", artist) for artist in make_shared_suffix_names(300)]
    left_rows, right_rows = rows[::2], rows[::3]
    shuffle_counts = spy_on_writes(monkeypatch, rows_shuffled)
    input_dfs = make_df(spark, left_rows, NAME_SCHEMA), make_df(
        spark, right_rows, NAME_SCHEMA
    )
    pairs_df = find_similar_across(*input_dfs, large_search(0.85))
    expected = [pair for pair in product(left_rows, right_rows) if matches(*pair)]
    assert collect_sorted_tuples(pairs_df.select("first", "second")) == expected
    total_shuffled = sum(shuffle_counts) + rows_shuffled(pairs_df)
    assert len(left_rows) < total_shuffled < 16 * (len(left_rows) + len(right_rows))


@pytest.mark.parametrize("crowded_block", [0, 10_000])
def test_tiled_join_finds_all_pairs_except_within_same_family(spark, crowded_block):
    tracks = make_shared_suffix_names(45, "abc") + [
        track[1:] for track in make_shared_suffix_names(20, "abc")
    ]
    rows = [
        (track, artist, [None, 1, 2][i % 3])
        for i, (artist, track) in enumerate(
            product(["band", "choir"], sorted(set(tracks)))
        )
    ]
    search = Search(0.85, broadcast_bytes=0, crowded_block=crowded_block)
    spellings_df = make_df(spark, rows, f"{NAME_SCHEMA}, family bigint")
    pairs_df = find_similar_spellings(spellings_df, replace(search, texts_per_cell=30))
    expected = [
        (*left[:2], *right[:2])
        for left, right in permutations(rows, 2)
        if (left[2] is None or left[2] != right[2]) and matches(left[:2], right[:2])
    ]
    names_df = pairs_df.select(
        "first.track", "first.artist", "second.track", "second.artist"
    )
    assert collect_sorted_tuples(names_df) == sorted(expected) and len(expected) > 200

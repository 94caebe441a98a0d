"""Tests that titles ineligible for any family are filtered out before being exploded into cores."""

from random import Random

from chartloom.operators.families import with_families
from tests.support import collect_sorted_tuples
from tests.test_chart_lookup import disable_auto_broadcast
from tests.test_families import make_spellings_df
from tests.test_large_index import spy_on_writes, rows_shuffled
from tests.test_similarity_join import titles


def test_artists_with_few_titles_are_filtered_before_shuffle(spark, monkeypatch):
    tracks = titles(Random(1), [30] * 2000)
    names = [(track, f"band {index // 50}") for index, track in enumerate(tracks)]
    shuffled_row_counts = spy_on_writes(monkeypatch, rows_shuffled)
    with disable_auto_broadcast(spark):
        assert (
            "family"
            not in with_families(make_spellings_df(spark, names), 0.85, 64).columns
        )
    assert 0 < sum(shuffled_row_counts) < len(names) / 10


def test_skips_core_generation_for_titles_sharing_only_first_half(spark, monkeypatch):
    prefix_only_titles = [
        f"live at the hall {track}" for track in titles(Random(2), [17] * 500)
    ]
    series = [f"symphony no. {number} in c minor" for number in range(100, 170)]
    spellings_df = make_spellings_df(
        spark, [(track, "orchestra") for track in prefix_only_titles + series]
    )
    shuffled_row_counts = spy_on_writes(monkeypatch, rows_shuffled)
    members_df = with_families(spellings_df, 0.85, 64).filter("family is not null")
    assert collect_sorted_tuples(members_df.select("track")) == [
        (track,) for track in series
    ]
    assert 0 < sum(shuffled_row_counts) < 30 * len(prefix_only_titles + series)

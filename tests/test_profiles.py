"""Tests for the character-frequency profiles used to prefilter candidate text pairs."""

from collections import Counter

from tests.support import collect_sorted_tuples
from tests.test_large_index import spy_on_writes
from tests.test_physical_plans import explained
from tests.test_similarity_join import build_text_index


def profile(text):
    counts = Counter(ord(character) % 64 for character in text)
    bitmasks = (
        sum(1 << bit for bit in counts if counts[bit] > threshold)
        for threshold in range(3)
    )
    return tuple(mask - (mask >> 63 << 64) for mask in bitmasks)


def test_profiles_are_computed_without_higher_order_functions(spark, monkeypatch):
    texts = ["", "a", "banana???", "é🎵🎵 \0", "хамибот", "la " * 300]
    written_dfs = spy_on_writes(monkeypatch, lambda df: df)
    build_text_index(spark, texts)
    (staged_df,) = written_dfs
    profiles_df = staged_df.select("item.track", "once", "twice", "thrice")
    assert collect_sorted_tuples(profiles_df) == sorted(
        (text, *profile(text)) for text in texts
    )
    assert "lambdafunction" not in explained(staged_df)

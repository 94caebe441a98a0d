"""Tests that the similarity join does not repartition names before shuffling by cell and tile."""

import re
from random import Random

from chartloom.operators.similarity_join import find_similar_across
from tests.support import make_df, collect_sorted_tuples
from tests.test_large_index import spy_on_writes, large_search
from tests.test_physical_plans import explained
from tests.test_similarity_join import NAME_SCHEMA, titles


def test_large_index_and_probe_rows_are_shuffled_only_for_join(spark, monkeypatch):
    artists = titles(Random(1), [30] * 50)
    index_rows, probe_rows = (
        [("song", artist + suffix) for artist in artists] for suffix in ("", "s")
    )
    plans = spy_on_writes(monkeypatch, explained)
    input_dfs = make_df(spark, index_rows, NAME_SCHEMA), make_df(
        spark, probe_rows, NAME_SCHEMA
    )
    matches_df = find_similar_across(*input_dfs, large_search(0.85))
    assert collect_sorted_tuples(matches_df.select("first", "second")) == sorted(
        zip(index_rows, probe_rows)
    )
    assert not re.search(r"hashpartitioning\((block#\w+|0), item#", "".join(plans))

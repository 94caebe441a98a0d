"""Test that numeric spelling keys are unique and that assigning them shuffles names only once."""

import re
from random import Random

from pyspark.sql.functions import length

from chartloom.plans import unify
from tests.support import make_df, collect_sorted_tuples
from tests.test_large_index import spy_on_writes
from tests.test_physical_plans import explained
from tests.test_similarity_join import NAME_SCHEMA, titles


def bytes_shuffled(rows):
    rows.collect()
    sizes = re.findall(
        r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w)", explained(rows)
    )
    return sum(float(size) * 1024 ** "BKMG".index(unit) for size, unit in sizes)


def test_key_assignment_shuffles_names_once(spark, monkeypatch):
    names = [(track, "band") for track in titles(Random(1), [400] * 500)]
    shuffle_sizes = spy_on_writes(monkeypatch, bytes_shuffled)
    spellings_df, _ = unify._keyed_spellings(make_df(spark, names, NAME_SCHEMA))
    assert collect_sorted_tuples(spellings_df.select("track", "artist")) == sorted(
        names
    )
    assert 400 * 500 < sum(shuffle_sizes) < 1.5 * 400 * 500


def test_key_collision_retries_with_new_seed(spark, monkeypatch):
    monkeypatch.setattr(unify, "_spelling_key", lambda seed: length("track") * seed)
    names = [("a", "band"), ("bb", "band"), ("a", "band")]
    spellings_df, _ = unify._keyed_spellings(make_df(spark, names, NAME_SCHEMA))
    assert collect_sorted_tuples(spellings_df) == [(1, "a", "band"), (2, "bb", "band")]

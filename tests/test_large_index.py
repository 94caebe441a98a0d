"""Tests that an index too large to broadcast gives the same matches without shuffling probes."""

import re
from functools import partial
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from chartloom.operators import classes
from chartloom.operators.search import Search
from chartloom.operators.similarity_join import (
    find_similar_across,
    find_similar_spellings,
)
from chartloom.operators.staging import holding
from chartloom.plans import matching
from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.test_physical_plans import explained
from tests.test_queries import REFERENCE_QUERIES, QUERIES
from tests.test_similarity_join import NAME_SCHEMA, titles

large_search = partial(Search, broadcast_bytes=0, crowded_block=0)

MATCHING_QUERIES = [
    "link_videos_to_catalog",
    "video_track_metrics_load",
    "duplicate_clusters",
    "fuzzy_duplicate_pairs",
    "clean_chart_records",
    "spelling_classes",
    "unified_dataset_refresh",
    "video_duplicate_merge",
    "full_run_enhanced",
    "match_new_chart_rows",
    "song_chart_history",
    "full_run_basic",
    "full_run_extended",
    "unified_dataset",
    "chart_distribution",
    "merge_lineage",
]


def spy_on_writes(monkeypatch, callback):
    """Return a list that accumulates `callback(df)` for each DataFrame written to Parquet."""
    results = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        results.append(callback(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return results


def rows_shuffled(rows):
    rows.collect()
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", explained(rows))
    return sum(map(float, counts))


def shuffles_a_text_per_bucket(rows):
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", explained(rows))
    return any(
        "item#" in columns and "bucket#" in columns for columns in exchange_inputs
    )


@pytest.mark.parametrize("name", MATCHING_QUERIES)
def test_query_returns_expected_rows_without_shuffling_probes(
    spark, monkeypatch, odd_dir, odd_tables, name
):
    query = partial(QUERIES[name], spark, odd_dir)
    expected = (
        REFERENCE_QUERIES[name](odd_tables)
        if name in REFERENCE_QUERIES
        else collect_dicts(query())
    )
    for module in (classes, matching):
        monkeypatch.setattr(module, "Search", large_search)
    shuffle_flags = spy_on_writes(monkeypatch, shuffles_a_text_per_bucket)
    result_df = query()
    assert not any(shuffle_flags) and not shuffles_a_text_per_bucket(result_df)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("across", [True, False])
def test_shuffled_rows_per_name_character_are_bounded(spark, monkeypatch, across):
    artists = titles(Random(1), [36] * 300)
    names, variants = (
        [("song", artist + suffix) for artist in artists] for suffix in ("", "s")
    )
    shuffle_counts = spy_on_writes(monkeypatch, rows_shuffled)
    if across:
        input_dfs = make_df(spark, names, NAME_SCHEMA), make_df(
            spark, variants, NAME_SCHEMA
        )
        matches_df = find_similar_across(*input_dfs, large_search(0.85))
    else:
        df = make_df(spark, names + variants, NAME_SCHEMA)
        matches_df = find_similar_spellings(
            df, large_search(0.85), "first.artist < second.artist"
        )
    assert collect_sorted_tuples(matches_df.select("first", "second")) == sorted(
        zip(names, variants)
    )
    assert 600 < sum(shuffle_counts) + rows_shuffled(matches_df) < 3 * 36 * 600


def test_config_override_is_restored_by_outermost_context_even_on_error(spark):
    config_key = "spark.sql.requireAllClusterKeysForCoPartition"
    with pytest.raises(LookupError), holding(spark, config_key, "false"):
        with holding(spark, config_key, "false"):
            pass
        assert spark.conf.get(config_key) == "false"
        raise LookupError
    assert spark.conf.get(config_key) == "true"

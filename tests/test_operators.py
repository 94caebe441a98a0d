"""Tests for the keyed, ordering, as-of and staging operators."""

import json
from datetime import date
from itertools import accumulate
from random import Random
from threading import Barrier

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from chartloom import files
from chartloom.operators import keyed, ordering, staging
from chartloom.operators.as_of import lookup_as_of
from chartloom.operators.staging import (
    stage,
    stage_with_metrics,
    stage_result,
    temporary_stages,
)
from chartloom.operators.tiles import salt_skewed_keys
from chartloom.plans import competition
from chartloom.plans.catalog_upserts import upsert_artists
from chartloom.plans.competition import release_competition
from chartloom.queries import get_reference_sql
from chartloom.schemas import ARTISTS, CATALOG_PAYLOADS, TRACKS
from chartloom.session import run_concurrently
from chartloom.sources.catalog import extract_artist_rows, parse_catalog_responses
from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def sliced(spark):
    """Return a session with AQE coalescing disabled, so small shuffles keep multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return session


def test_first_and_last_by_key_return_entire_rows(spark):
    df = make_df(
        spark,
        [("a", 2, None), ("a", 1, "x"), ("b", 5, "y")],
        "key string, seq bigint, value string",
    )
    assert collect_sorted_tuples(
        keyed.first_by_key(df, ["key"], ["seq"], n="count(1)")
    ) == [("a", 1, "x", 2), ("b", 5, "y", 1)]
    assert collect_sorted_tuples(keyed.last_by_key(df, ["key"], ["seq"])) == [
        ("a", 2, None),
        ("b", 5, "y"),
    ]


def test_insert_if_absent_always_adds_null_keys(spark):
    batch_df = make_df(
        spark,
        [(1, "old"), (2, "new"), (3, "new"), (4, None), (5, None)],
        "seq bigint, key string",
    )
    existing_df = make_df(spark, [("old",), ("old",), (None,)], "key string")
    assert collect_sorted_tuples(
        keyed.get_rows_to_insert(batch_df, existing_df, ["key"], ["seq"]).select("seq")
    ) == [(2,), (4,), (5,)]


def test_lookup_against_aggregate_uses_skew_join(sliced):
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        sliced.conf.set(f"spark.sql.{name}", value)
    df = sliced.range(0, 30_000, 1, 8).selectExpr(
        "xxhash64(id) as load", "if(id < 25000, 0, id) as key"
    )
    joined_df = keyed.lookup_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("at_most", [None, 500])
def test_rows_are_numbered_without_gaps(sliced, at_most):
    numbers = Random(1).sample(range(10_000), 500)
    df = make_df(sliced, [(n,) for n in numbers], "n bigint")
    numbered_df = ordering.number_rows(
        df, [desc("n")], "place", start=10, at_most=at_most
    )
    assert collect_sorted_tuples(numbered_df.select("place", "n")) == list(
        enumerate(sorted(numbers, reverse=True), start=10)
    )
    assert ordering.number_rows(df.filter("n < 0"), ["n"], "place").isEmpty()


def test_value_at_rank_is_exact(sliced):
    df = make_df(sliced, [(n // 3,) for n in range(300)] + [(0,)] * 200, "n bigint")
    assert [ordering.value_at_rank(df, "n", rank) for rank in (203, 204, 501)] == [
        0,
        1,
        None,
    ]


def test_running_totals_continue_across_partitions(sliced):
    sizes = {"hot": 400, "cold": 3, None: 60}
    df = make_df(
        sliced,
        [(group, n) for group, size in sizes.items() for n in range(size)],
        "name string, n bigint",
    )
    expected = [
        dict(name=name, n=n, total=total)
        for name, size in sizes.items()
        for n, total in enumerate(accumulate(range(size)))
    ]
    assert_same_rows(
        ordering.running_total(df, ["name"], ["n"], "n", "total"), expected
    )


@pytest.mark.parametrize(
    "forward, expected", [(False, [None, "x", "x", "y"]), (True, ["x", "x", "y", None])]
)
def test_as_of_lookup_backward_and_forward(spark, forward, expected):
    history_df = make_df(
        spark,
        [(1, date(2025, 1, 2), "x"), (1, date(2025, 1, 4), "y")],
        "key bigint, day date, value string",
    )
    lookup_keys_df = make_df(
        spark,
        [(1, date(2025, 1, day)) for day in (1, 2, 2, 3, 5)],
        "key bigint, day date",
    )
    assert [
        row[2]
        for row in collect_sorted_tuples(
            lookup_as_of(lookup_keys_df, history_df, ["key"], "day", forward)
        )
    ] == expected


@pytest.mark.parametrize("most_genres, per_tile", [(0, 500), (1, 500), (0, 1)])
def test_competition_subset_and_per_genre_strategies_agree(
    warehouse, most_genres, per_tile
):
    expected = run_sql(
        warehouse.source, get_reference_sql("release_competition_features")
    ).to_pylist()
    tracks_df = warehouse.read(TRACKS)
    artists_df = warehouse.read(ARTISTS)
    assert_same_rows(
        release_competition(tracks_df, artists_df, most_genres, per_tile), expected
    )


def test_bitmap_join_avoids_pairwise_growth_for_artists_with_many_genres(
    spark, monkeypatch
):
    join_counts = {}
    join_bitmaps = competition._bitmaps_met

    def join_and_count(*args):
        joined_df = join_bitmaps(*args)
        join_counts[size] = join_counts.get(size, 0) + joined_df.count()
        return joined_df

    monkeypatch.setattr(competition, "_bitmaps_met", join_and_count)
    for size in (300, 1_200):
        rng = Random(size)
        genres = [{*map(str, rng.sample(range(150), 10))} for _ in range(size)]
        rows = [
            (i, json.dumps([*genre_set]), i % 101) for i, genre_set in enumerate(genres)
        ]
        artists_df = make_df(spark, rows, "id bigint, genres string, popularity bigint")
        date_expr = "date '2025-06-01' + int(id % 2) as release_date"
        result_df = release_competition(
            artists_df.selectExpr("id", "id as artist_id", date_expr), artists_df
        )
        for track, count, score in collect_sorted_tuples(result_df):
            candidates = (
                other
                for other in range(size)
                if other != track and other % 2 <= track % 2
            )
            weights = [
                100 + other % 101
                for other in candidates
                if genres[track] & genres[other]
            ]
            assert (count, score) == (len(weights), sum(weights) / 100)
    assert join_counts[1_200] < 4.1 * join_counts[300]


def test_salting_splits_skewed_key_and_preserves_join_result(spark):
    left_df = spark.range(30).selectExpr("id % 3 as key", "id as seeker")
    right_df = spark.range(403).selectExpr("if(id < 400, 0L, 1L) as key", "id as offer")
    salted_left_df, salted_right_df = salt_skewed_keys(
        left_df, right_df, ["key"], "offer", rows_per_tile=50
    )
    assert_same_rows(
        salted_left_df.join(salted_right_df, ["key", "tile"]).drop("tile"),
        collect_dicts(left_df.join(right_df, "key")),
    )
    buckets = collect_dicts(salted_right_df.groupBy("key", "tile").count())
    assert len(buckets) == 9 and max(bucket["count"] for bucket in buckets) < 75


def test_staging_uses_shared_checkpoint_dir(spark):
    staged_df, metrics = stage_with_metrics(spark.range(4), total="sum(id)")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert metrics == {"total": 6} and len(collect_dicts(staged_df)) == 4
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in staged_df.inputFiles()
    )


def test_only_temporary_stages_are_removed(spark):
    outer_df = stage(spark.range(1))
    with temporary_stages(spark):
        (inner_df,) = run_concurrently(spark, lambda: stage(outer_df))
    assert [files.exists(spark, df.inputFiles()[0]) for df in (outer_df, inner_df)] == [
        True,
        False,
    ]


def test_staged_result_outlives_intermediate_stages(spark):
    intermediates = []

    def compute():
        intermediates.append(stage(spark.range(3)))
        return intermediates[0].selectExpr("sum(id)")

    with temporary_stages(spark):
        result_df = stage_result(spark, compute)
        assert (
            not files.exists(spark, intermediates[0].inputFiles()[0])
            and result_df.first()[0] == 3
        )
    assert not files.exists(spark, result_df.inputFiles()[0])


def test_artist_upsert_join_and_single_task_strategies_agree(warehouse):
    snapshots_df = extract_artist_rows(
        parse_catalog_responses(warehouse.read(CATALOG_PAYLOADS))
    )
    records_df = snapshots_df.selectExpr("*", "struct(fetched_at, response_id) as seq")
    join_based_df, single_task_df = (
        upsert_artists(records_df, warehouse.read(ARTISTS), 100, limit).changes
        for limit in (0, 10_000)
    )
    assert_same_rows(join_based_df, collect_dicts(single_task_df))


def test_concurrent_actions_do_not_share_job_properties(spark):
    barrier = Barrier(2)

    def describe_job(name):
        spark.sparkContext.setJobDescription(name)
        barrier.wait(timeout=30)
        return spark.sparkContext.getLocalProperty("spark.job.description")

    assert run_concurrently(
        spark, lambda: describe_job("a"), lambda: describe_job("b")
    ) == ["a", "b"]


def test_only_small_inputs_are_repartitioned(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "100% of the rows")
    spark.range(10_000).coalesce(1).write.parquet(path)
    df = spark.read.parquet(path)
    assert (
        staging.repartition_small_input(df)
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    monkeypatch.setattr(staging, "ROW_GROUP_BYTES", 1_000)
    assert staging.repartition_small_input(df) is df

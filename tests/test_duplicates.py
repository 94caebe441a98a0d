"""Test deduplication and connected components against reference implementations on random graphs."""

from random import Random

import pytest

from chartloom.operators.components import connected_components, resolve_roots
from chartloom.operators.duplicates import (
    DedupCandidates,
    MatchGraph,
    remove_duplicates,
)
from chartloom.plans import unify
from chartloom.schemas import CHART_DATA, YOUTUBE_VIDEOS
from tests.by_hand import cleaning
from tests.by_hand.merging import (
    find_root,
    find_connected_components,
    find_removed_duplicates,
)
from tests.support import (
    assert_same_rows,
    make_df,
    group_rows,
    collect_dicts,
    collect_sorted_tuples,
    values,
)

ROW_SCHEMA = "id bigint, spelling bigint, score bigint"
LINK_SCHEMA = "spelling bigint, partner bigint"


def make_random_case(seed, families, row_count):
    """Generate scored rows and match edges for families of six spellings.

    Edges are not necessarily symmetric or transitive.
    """
    rng = Random(seed)
    edges = {
        (6 * family + src, 6 * family + dst)
        for family in range(families)
        for src in range(6)
        for dst in range(6)
    }
    edges = {
        (src, dst) for src, dst in sorted(edges) if src != dst and rng.random() < 0.35
    }
    ids = sorted(rng.sample(range(-50, 10 * row_count), row_count))
    return (
        [
            (row_id, rng.randrange(6 * families), rng.choice([1, 2, 2, 3, 3, 3, 4]))
            for row_id in ids
        ],
        edges,
    )


def assert_matches_reference(spark, rows, edges, task_limit):
    ids, spellings, scores = zip(*rows)
    removals = find_removed_duplicates(
        spellings, scores, lambda src, dst: src == dst or (src, dst) in edges
    )
    expected = {
        ids[removed_idx]: ids[winner_idx]
        for removed_idx, winner_idx in removals.items()
    }

    scored_df = make_df(spark, rows, ROW_SCHEMA)
    graph = MatchGraph.of(make_df(spark, sorted(edges), LINK_SCHEMA), task_limit)
    result = remove_duplicates(DedupCandidates.by_score(scored_df, max(scores)), graph)
    assignments = collect_dicts(result.assign(scored_df))
    survivor_by_id = dict(collect_sorted_tuples(result.heirs()))

    assert sorted((row["id"], row["removed_by"]) for row in assignments) == [
        (row_id, expected.get(row_id)) for row_id in ids
    ]
    assert sorted(values(collect_dicts(result.survivors()), "id")) == [
        row_id for row_id in ids if row_id not in expected
    ]
    assert all(
        survivor_by_id.get(row["taker"], row["taker"]) == find_root(expected, row["id"])
        for row in assignments
    )


def test_deduplicates_components_within_task_limit(spark):
    assert_matches_reference(
        spark, *make_random_case(1, families=150, row_count=3_000), task_limit=100_000
    )


def test_deduplicates_components_exceeding_task_limit(spark):
    assert_matches_reference(
        spark, *make_random_case(2, families=12, row_count=300), task_limit=25
    )


def test_deduplicates_hot_key_without_max_score_row(spark):
    rows = [(row_id, 0, 1 + row_id // 900) for row_id in range(0, 2_000, 2)] + [
        (1_001, 1, 3),
        (1_501, 2, 4),
    ]
    assert_matches_reference(
        spark, sorted(rows), {(0, 1), (1, 0), (1, 2)}, task_limit=50
    )


def test_matching_is_not_transitive(spark):
    df = make_df(spark, [(1, 1), (2, 2), (3, 3), (4, 2)], "id bigint, spelling bigint")
    graph = MatchGraph.of(make_df(spark, [(1, 2), (2, 1), (2, 3), (3, 2)], LINK_SCHEMA))
    assignments_df = remove_duplicates(DedupCandidates.by_order(df, 3), graph).assign(
        df
    )
    assert collect_sorted_tuples(assignments_df.select("id", "removed_by")) == [
        (1, None),
        (2, 1),
        (3, None),
        (4, 1),
    ]


def test_dataset_matches_reference_without_small_input_optimizations(
    warehouse, odd_tables, monkeypatch
):
    monkeypatch.setattr(unify, "BROADCAST_IDS", 0)
    charts_df = warehouse.read(CHART_DATA)
    videos_df = warehouse.read(YOUTUBE_VIDEOS)
    unification = unify.Unification(charts_df, videos_df, task_limit=60)
    assert_same_rows(unification.dataset, cleaning.unified_dataset(odd_tables))
    assert_same_rows(unification.lineage(), cleaning.merge_lineage(odd_tables))


@pytest.mark.parametrize("edges_per_task", [10_000, 40])
def test_connected_components(spark, edges_per_task):
    rng = Random(3)
    chain = [(node, node + 1) for node in range(200)]
    star = [(1_000, 1_000 + leaf) for leaf in range(100)]
    edges = (
        chain
        + star
        + [(rng.randint(2_000, 2_200), rng.randint(2_000, 2_200)) for _ in range(100)]
    )
    actual = collect_dicts(
        connected_components(
            make_df(spark, edges, LINK_SCHEMA), edges_per_task=edges_per_task
        )
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(actual) == len(expected)
    assert all(
        set(values(rows, "node")) == expected[component_id]
        for component_id, rows in group_rows(actual, "component").items()
    )


def test_resolves_pointer_chains_to_roots(spark):
    pointers_df = make_df(
        spark, [(node, node + 1) for node in range(20)] + [(50, 51)], LINK_SCHEMA
    )
    assert dict(collect_sorted_tuples(resolve_roots(pointers_df))) == dict.fromkeys(
        range(20), 20
    ) | {50: 51}

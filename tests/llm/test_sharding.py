"""Tests for sharding against a sequential reference implementation of consistent hashing."""

from bisect import bisect_left
from collections import Counter

import pytest

from chartloom.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import group_rows, collect_dicts, collect_sorted_tuples, values


def reference_shards(ring, positions):
    nodes, node_shards = (column.tolist() for column in ring.nodes())
    remaining_capacity = ring.capacities(len(positions))
    assignments = {}
    for max_probes in (1, len(nodes)):
        for position in sorted(set(positions) - assignments.keys()):
            start = bisect_left(nodes, position)
            candidates = (
                node_shards[node % len(nodes)]
                for node in range(start, start + max_probes)
            )
            if (
                shard := next(
                    (shard for shard in candidates if remaining_capacity[shard]), None
                )
            ) is not None:
                assignments[position] = shard
                remaining_capacity[shard] -= 1
    return assignments


def assert_contiguous_slots(rows):
    for shard_rows in group_rows(rows, "shard").values():
        assert sorted(values(shard_rows, "slot")) == list(range(len(shard_rows)))


@pytest.mark.parametrize(
    "ring", [HashRing(8), HashRing(5, virtual_nodes=1), HashRing(7, 4, slack=0.1)]
)
def test_overflow_keys_go_to_next_shard_with_capacity(spark, ring):
    sharded_df = assign_shards(spark.range(1003), ring, "id")
    rows = collect_dicts(sharded_df.selectExpr("*", "xxhash64(id) as position"))
    expected = reference_shards(ring, values(rows, "position"))
    assert {row["position"]: row["shard"] for row in rows} == expected
    assert (
        max(Counter(expected.values()).values())
        < (1 + ring.slack) * 1003 / ring.shards + 1
    )
    assert_contiguous_slots(rows)


def test_adding_shard_reassigns_few_keys(spark):
    before, after = (
        set(
            collect_sorted_tuples(
                assign_shards(spark.range(9000), HashRing(num_shards), "id").drop(
                    "slot"
                )
            )
        )
        for num_shards in (8, 9)
    )
    assert 1000 <= len(before - after) < 1600


def test_sharding_with_hot_key_is_balanced_and_deterministic(spark):
    rows = (
        [(7, "copy")] * 200
        + [(None, text) for text in EDGE_CASE_TEXTS]
        + [(n,) for n in range(99)]
    )
    docs_df = with_conflicting_columns(table(spark, rows))
    first_run, second_run = (
        collect_dicts(assign_shards(docs_df.repartition(n), HashRing(8)))
        for n in (1, 7)
    )
    assert sorted(first_run, key=repr) == sorted(second_run, key=repr)
    assert sorted(Counter(values(first_run, "shard")).values()) == [38] + [39] * 7
    assert set(values(first_run, "rank") + values(first_run, "_place")) == {"own"}
    assert_contiguous_slots(first_run)


def test_written_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(table(spark, enumerate("abc")), HashRing(8))
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    assert (
        collect_sorted_tuples(written_df) == collect_sorted_tuples(sharded_df)
        and written_df.count() == 3
    )


def test_handles_empty_input_and_rejects_empty_ring(spark):
    assert assign_shards(table(spark, []), HashRing(8)).collect() == []
    with pytest.raises(ValueError):
        HashRing(0)

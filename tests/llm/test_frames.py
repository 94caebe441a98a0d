"""Test matching documents by id and text, with and without a broadcast join."""

import pytest

from chartloom.llm import frames
from chartloom.operators.staging import stage
from tests.llm.support import table, with_conflicting_columns


@pytest.mark.parametrize(
    "limit, join", [(0, "SortMergeJoin"), (1000, "BroadcastHashJoin")]
)
def test_broadcast_and_sort_merge_joins_match_same_documents(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    matched_rows = [(1, "a"), (1, "a"), (None, "b"), (2, None)]
    unmatched_rows = [(1, "b"), (None, None)]
    keys = table(spark, matched_rows).select(frames.document_key("doc_id", "text"))
    documents = with_conflicting_columns(table(spark, matched_rows + unmatched_rows))
    unmatched_df = frames.match_documents(
        documents, keys, "left_anti", "doc_id", "text"
    )
    assert (
        sorted((row[:2] for row in unmatched_df.collect()), key=repr) == unmatched_rows
    )
    assert join in unmatched_df._jdf.queryExecution().executedPlan().toString()
    assert unmatched_df.columns == documents.columns


@pytest.mark.parametrize("limit", [0, 1000])
def test_reused_join_avoids_shuffle_with_or_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    documents = stage(table(spark, [(1, "a"), (1, "b"), (7, "c"), (None, "d")]))
    joined = frames.join_for_reuse(documents, spark.range(3).toDF("doc_id"), "doc_id")
    assert sorted(row[:2] for row in joined.collect()) == [(1, "a"), (1, "b")]
    assert (
        "hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
    )

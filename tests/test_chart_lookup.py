"""Tests that spelling and cleaned-name lookups do not shuffle the name columns of chart rows."""

import re

from chartloom.operators.staging import holding
from chartloom.queries.cleaning import clean_chart_records
from tests.by_hand import cleaning
from tests.support import assert_same_rows
from tests.test_large_index import spy_on_writes
from tests.test_physical_plans import explained


def disable_auto_broadcast(spark):
    """Return a context manager that disables size-based automatic broadcast joins."""
    return holding(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


def shuffles_column(df, column):
    return bool(re.search(rf"\) Exchange\nInput .*\b{column}#", explained(df)))


def test_chart_names_are_shuffled_only_for_distinct(
    spark, monkeypatch, odd_dir, odd_tables
):
    shuffle_flags = spy_on_writes(
        monkeypatch, lambda df: shuffles_column(df, "track_name")
    )
    with disable_auto_broadcast(spark):
        cleaned_df = clean_chart_records(spark, odd_dir)
        assert sum(shuffle_flags) == 1 and not shuffles_column(cleaned_df, "track_name")
        assert_same_rows(cleaned_df, cleaning.clean_chart_records(odd_tables))


def test_only_deduplicated_rows_are_recleaned(spark, odd_dir):
    plan = explained(clean_chart_records(spark, odd_dir))
    tree = plan.partition("\n\n")[0]
    assert tree.rindex("ArrowEvalPython") < tree.index("LeftSemi")
    assert plan.count("remastered") == 1

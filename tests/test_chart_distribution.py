"""Tests that counting records per chart does not shuffle chart rows before the merge."""

from collections import Counter

from chartloom.queries.cleaning import chart_distribution
from tests.by_hand import cleaning
from tests.support import collect_sorted_tuples, values
from tests.test_chart_lookup import disable_auto_broadcast, shuffles_column


def test_chart_records_are_counted_without_shuffling_names(spark, odd_dir, odd_tables):
    records = [
        row for row in cleaning.unified_dataset(odd_tables) if row["source"] == "chart"
    ]
    with disable_auto_broadcast(spark):
        counts_df = chart_distribution(spark, odd_dir)
        assert not shuffles_column(counts_df, "track_name")
        assert dict(collect_sorted_tuples(counts_df)) == Counter(
            values(records, "chart_name")
        )

"""Test that a song's chart history is partially aggregated before the shuffle."""

from datetime import date, timedelta

from chartloom.plans.reports import song_history
from tests.support import make_df, collect_sorted_tuples
from tests.test_large_index import rows_shuffled

SONG_SCHEMA = "source string, source_id bigint, track_name string, artist_name string"
FINAL_KEY_SCHEMA = "final_source string, final_id bigint"
ENTRY_SCHEMA = f"{FINAL_KEY_SCHEMA}, fate string, chart_name string, chart_date string, position bigint"


def test_chart_entries_are_aggregated_before_shuffle(spark):
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(60)]
    entries = [(f"chart {i}", str(day), 3 + i) for i in range(20) for day in days]
    entries += [(None, None, None), ("chart 0", "2025-02-30", 0), entries[0]]
    history_df = song_history(
        make_df(
            spark,
            [("chart", 1, "song", "band"), ("youtube", 1, "clip", "band")],
            SONG_SCHEMA,
        ),
        make_df(
            spark,
            [("chart", 1, "duplicate", *entry) for entry in entries],
            ENTRY_SCHEMA,
        ),
        make_df(spark, [("youtube", 1, 7)], f"{FINAL_KEY_SCHEMA}, view_count bigint"),
    )
    assert 0 < rows_shuffled(history_df) < 20
    assert collect_sorted_tuples(history_df) == [
        ("chart", 1, "song", "band", 1203, 20, 3, 60, days[0], days[-1], 0, 0),
        ("youtube", 1, "clip", "band", 0, 0, None, 0, None, None, 1, 7),
    ]

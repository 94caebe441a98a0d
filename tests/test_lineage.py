"""Tests that chart row lineage is computed without shuffling the name columns."""

import pytest

from chartloom.jobs import cleaning_run
from chartloom.plans import unify
from chartloom.schemas import CHART_DATA
from tests.support import write_input_file, collect_sorted_tuples
from tests.test_chart_lookup import disable_auto_broadcast, shuffles_column


@pytest.mark.parametrize("broadcast_ids", [0, unify.BROADCAST_IDS])
def test_lineage_hash_key_distinguishes_names(blank, monkeypatch, broadcast_ids):
    names = [
        ("ab", "c"),
        ("a", "bc"),
        ("c", "ab"),
        ("AB", "c"),
        ("abc", None),
        (None, "abc"),
    ]
    rows = [
        {"id": row_id, "track_name": track, "artist_name": artist}
        for row_id, (track, artist) in enumerate(names)
    ]
    write_input_file(blank.source, CHART_DATA, rows)
    monkeypatch.setattr(unify, "BROADCAST_IDS", broadcast_ids)
    with disable_auto_broadcast(blank.spark):
        lineage_df = cleaning_run.unify(blank).lineage()
        assert not shuffles_column(lineage_df, "track_name")
        assert collect_sorted_tuples(lineage_df.select("id", "fate", "final_id")) == [
            (0, "kept", 0),
            (1, "kept", 1),
            (2, "kept", 2),
            (3, "duplicate", 0),
            (4, "dropped", None),
            (5, "dropped", None),
        ]

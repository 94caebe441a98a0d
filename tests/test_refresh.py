"""Test that refreshing the unified dataset processes only new rows and matches a full rebuild."""

from pathlib import Path

import pytest

from chartloom.jobs.cleaning_run import refresh_dataset, save_dataset
from chartloom.schemas import (
    CHART_DATA,
    CLEANED_MUSIC_DATA,
    DATASET_CHANGES,
    YOUTUBE_VIDEOS,
    ddl,
)
from chartloom.settings import Settings
from chartloom.sources.warehouse import Warehouse
from tests.by_hand import cleaning
from tests.support import (
    assert_same_rows,
    write_input_file,
    sort_rows,
    collect_sorted_tuples,
)


def make_batch(warehouse, table, rows):
    row_values = [[row.get(column) for column in table.columns] for row in rows]
    return warehouse.spark.createDataFrame(row_values, ddl(table.columns))


def make_chart_row(row_id, track, **extra_fields):
    return dict(id=row_id, track_name=track, artist_name="Band", **extra_fields)


def make_video_row(row_id, video_id, track, views):
    return dict(id=row_id, video_id=video_id, title=f"Band - {track}", view_count=views)


def collect_songs(df, *extra_columns):
    return collect_sorted_tuples(
        df.selectExpr("track_name", "coalesce(view_count, 0)", *extra_columns)
    )


def test_incremental_runs_skip_processed_rows_and_match_full_rebuild(blank, odd_tables):
    charts = sort_rows(odd_tables.chart_data, "id")
    videos = sort_rows(odd_tables.youtube_videos, "id")
    for batch_index in range(2):
        for table, rows in ((CHART_DATA, charts), (YOUTUBE_VIDEOS, videos)):
            batch_rows = rows[
                batch_index * len(rows) // 2 : (batch_index + 1) * len(rows) // 2
            ]
            blank.append(table, make_batch(blank, table, batch_rows))
        dataset, counts = save_dataset(blank)
        # Corrupt the files loaded so far so that any attempt to reread them fails.
        for table in (CHART_DATA, YOUTUBE_VIDEOS):
            for path in Path(blank.target, table.name).glob("*-append/**/*.parquet"):
                path.write_text("not a Parquet file")
    assert_same_rows(dataset, cleaning.unified_dataset(odd_tables))
    (expected,) = cleaning.cleaning_run_report(odd_tables)
    assert counts.items() <= expected.items()


def test_refresh_tracks_changes_and_searches_only_new_spellings(blank, monkeypatch):
    write_input_file(
        blank.source,
        CHART_DATA,
        [make_chart_row(1, "Summer Nights"), make_chart_row(2, "Winter")],
    )
    videos = [
        ("a", "Summer Night", 10),
        ("b", "Blue Morning", 20),
        ("c", "Blue Mornings", 30),
    ]
    write_input_file(
        blank.source,
        YOUTUBE_VIDEOS,
        [make_video_row(n, *row) for n, row in enumerate(videos, 1)],
    )
    assert refresh_dataset(blank).report["added"] == 3
    before = collect_songs(blank.read(CLEANED_MUSIC_DATA))

    blank.append(
        CHART_DATA,
        make_batch(blank, CHART_DATA, [make_chart_row(3, "Winter", position=1)]),
    )
    updates = [
        make_video_row(4, "a", "Summer Night", 11),
        make_video_row(5, "b", "Red Evening", 40),
    ]
    blank.upsert(YOUTUBE_VIDEOS, make_batch(blank, YOUTUBE_VIDEOS, updates))

    def fail_on_dataset_replace(table, df):
        if table is CLEANED_MUSIC_DATA:
            raise InterruptedError
        return Warehouse.replace(blank, table, df)

    report = refresh_dataset(blank).report
    expected_counts = dict(added=3, removed=2, changed=1, kept=0)
    assert report == dict(expected_counts, spellings_searched=1, replaced=True)
    assert collect_songs(blank.read(DATASET_CHANGES), "change") == [
        ("Blue Morning", 20, "removed"),
        ("Blue Mornings", 30, "added"),
        ("Red Evening", 40, "added"),
        ("Summer Nights", 11, "changed"),
        ("Winter", 0, "added"),
        ("Winter", 0, "removed"),
    ]

    written_files = {*Path(blank.target).rglob("*.parquet")}
    after = collect_songs(blank.read(CLEANED_MUSIC_DATA))
    report = refresh_dataset(blank).report
    assert (report["kept"], report["spellings_searched"], report["replaced"]) == (
        4,
        0,
        False,
    )
    assert {*Path(blank.target).rglob("*.parquet")} == written_files and after != before

    blank.append(
        CHART_DATA, make_batch(blank, CHART_DATA, [make_chart_row(4, "Autumn")])
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(blank, "replace", fail_on_dataset_replace)
        refresh_dataset(blank)
    assert collect_songs(blank.read(CLEANED_MUSIC_DATA)) == after
    assert refresh_dataset(blank).report["added"] == 1


def test_refresh_detects_table_rewrite_backfilled_ids_and_threshold_change(blank):
    rows = [
        make_chart_row(5, "Summer Nights"),
        make_chart_row(6, "Summer Nights"),
        make_chart_row(7, "Summer Night"),
    ]
    write_input_file(blank.source, CHART_DATA, rows)

    def run_refresh(settings=Settings()):
        searched_count = refresh_dataset(blank, settings).report["spellings_searched"]
        return searched_count, sorted(
            row.source_id for row in blank.read(CLEANED_MUSIC_DATA).collect()
        )

    assert run_refresh() == (None, [5])
    blank.rewrite(CHART_DATA, lambda df: df.filter("id > 5"))
    assert run_refresh() == (0, [6])
    blank.append(
        CHART_DATA, make_batch(blank, CHART_DATA, [make_chart_row(1, "Summer Night")])
    )
    assert run_refresh(Settings(similarity_threshold=0.99)) == (None, [1, 6])

"""Test warehouse table reads, writes and schema migrations."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from chartloom import schemas
from chartloom.jobs.maintenance import migrate_videos, set_up_catalog
from chartloom.schemas import YOUTUBE_VIDEOS as VIDEOS
from chartloom.sources import warehouse as warehouses
from chartloom.sources.warehouse import Warehouse
from tests.support import (
    make_df,
    write_input_file,
    collect_dicts,
    collect_sorted_tuples,
)


def videos(warehouse, *rows):
    return make_df(warehouse.spark, rows, "id bigint, video_id string, title string")


def content(warehouse):
    return collect_sorted_tuples(
        warehouse.read(VIDEOS).select("id", "video_id", "title")
    )


def test_missing_directory_raises_but_missing_table_reads_as_empty(blank):
    with pytest.raises(FileNotFoundError):
        Warehouse(blank.spark, f"{blank.source}/typo")
    assert (
        not blank.exists(VIDEOS) and content(blank) == [] and blank.next_id(VIDEOS) == 1
    )
    assert dict(blank.read(VIDEOS).dtypes) == VIDEOS.columns


def test_appends_and_upserts_accumulate_without_modifying_source(
    blank, monkeypatch, tmp_path
):
    monkeypatch.setattr(warehouses, "UPSERTS_BETWEEN_CHECKS", 3)
    write_input_file(
        blank.source,
        VIDEOS,
        [dict(id=1, video_id="a", title="old"), dict(id=2, video_id="b", title="old")],
    )
    assert blank.append(VIDEOS, videos(blank, (3, "c", "added"))) == 1
    blank.upsert(VIDEOS, videos(blank, (4, "a", "first"), (5, "c", "first")))
    blank.upsert(VIDEOS, videos(blank, (6, "a", "second")))
    assert content(blank) == [(2, "b", "old"), (5, "c", "first"), (6, "a", "second")]
    assert blank.superseded(VIDEOS) == []

    blank.upsert(VIDEOS, videos(blank, (7, "b", "third")))
    assert content(blank) == [(5, "c", "first"), (6, "a", "second"), (7, "b", "third")]
    assert len(blank.superseded(VIDEOS)) == 4
    assert content(Warehouse(blank.spark, blank.source)) == [
        (1, "a", "old"),
        (2, "b", "old"),
    ]

    blank.export(str(tmp_path / "copy"), VIDEOS)
    assert content(Warehouse(blank.spark, str(tmp_path / "copy"))) == content(blank)


def test_reads_partitioned_source_table(blank):
    videos(blank, (1, "a", "old")).write.partitionBy("video_id").parquet(
        blank.source_path(VIDEOS)
    )
    blank.append(VIDEOS, videos(blank, (2, "b", "added")))
    assert content(blank) == [(1, "a", "old"), (2, "b", "added")]


@pytest.mark.parametrize(
    "write", [Warehouse.replace, Warehouse.append, Warehouse.upsert]
)
def test_failed_write_leaves_table_unchanged(blank, write):
    blank.replace(VIDEOS, videos(blank, (1, "a", "kept")))
    with pytest.raises(Exception, match="youtube_videos.title must not be null"):
        write(
            blank,
            VIDEOS,
            videos(blank, (2, "b", "fine"), (3, "c", None)).repartition(2),
        )
    assert content(blank) == [(1, "a", "kept")]
    blank.append(VIDEOS, videos(blank, (2, "b", "later")))
    assert content(blank) == [(1, "a", "kept"), (2, "b", "later")]


def test_read_ignores_files_without_success_marker(blank):
    blank.append(VIDEOS, videos(blank, (1, "a", "half written")))
    next(Path(blank.target).rglob("*-append/_SUCCESS")).unlink()
    assert content(blank) == []


def test_next_id_skips_ids_referenced_by_foreign_keys(blank):
    write_input_file(blank.source, schemas.TRACKS, [dict(id=3, artist_id=40)])
    write_input_file(blank.source, schemas.PREDICTIONS, [dict(id=1, track_id=90)])
    assert (blank.next_id(schemas.ARTISTS), blank.next_id(schemas.TRACKS)) == (41, 91)


def charts(warehouse, *rows):
    rows = make_df(
        warehouse.spark, rows, "id bigint, chart_date string, response_id bigint"
    )
    return rows.selectExpr("*", "'song' as track_name", "'band' as artist_name")


def test_read_with_day_filter_prunes_partitions(blank):
    table = schemas.CHART_DATA
    days = ["2025-06-01", "2025-06-02", "2025-06-03", "", "soon", None]
    write_input_file(
        blank.source,
        table,
        [dict(id=-1, chart_date=days[0]), dict(id=-2, chart_date=days[1])],
    )
    blank.append(table, charts(blank, *((n, day, n) for n, day in enumerate(days))))
    blank.append(table, charts(blank, (6, days[2], 6)))
    for response_id in (7, 8):
        blank.upsert(
            table, charts(blank, (0, days[0], response_id), (1, days[1], response_id))
        )
    assert collect_sorted_tuples(
        blank.read(table).filter("id between 0 and 5").select("id", "chart_date")
    ) == (list(enumerate(days)))

    # Corrupt all other day partitions so that any attempt to scan them fails.
    for path in Path(blank.target).rglob("stored_day=*/*.parquet"):
        if not path.parent.name.endswith((days[0], days[2])):
            path.write_text("not a Parquet file")
    pruned_df = blank.read(
        table, provenance=True, days=[date(2025, 6, 1), date(2025, 6, 3)]
    )
    assert collect_sorted_tuples(pruned_df.select("id", "response_id")) == [
        (-1, None),
        (0, 8),
        (2, 2),
        (6, 6),
    ]
    assert re.search(
        r"PartitionFilters: \[stored_day", pruned_df._jdf.queryExecution().toString()
    )
    assert blank.read(table, days=[]).isEmpty()


@pytest.mark.parametrize("lost", ["*-append/*/*.parquet", "*.ids", "*.loaded/_SUCCESS"])
def test_next_id_and_loaded_responses_use_metadata_or_fall_back_to_scan(blank, lost):
    table = schemas.CHART_DATA
    blank.append(table, charts(blank, (9, "2025-06-01", 1), (4, "2025-06-02", 2)))
    blank.append(table, charts(blank, (5, "2025-06-02", 3)))
    for path in list(Path(blank.target, table.name).glob(lost)):
        path.unlink()
    assert blank.next_id(table) == 10 and collect_sorted_tuples(
        blank.loaded(table)
    ) == [(1,), (2,), (3,)]


def test_next_id_is_recomputed_when_source_changes(blank):
    for max_id in (3, 8):
        write_input_file(blank.source, VIDEOS, [dict(id=max_id)])
        assert blank.next_id(VIDEOS) == max_id + 1


def test_migration_adds_only_missing_columns_and_is_idempotent(blank):
    legacy_columns = {
        name: dtype
        for name, dtype in VIDEOS.columns.items()
        if name not in ("subscriber_count", "description")
    }
    write_input_file(
        blank.source,
        replace(VIDEOS, columns=legacy_columns),
        [dict(id=1, video_id="a", title="t", channel_id="c")],
    )
    assert migrate_videos(blank) == ["subscriber_count", "description"]
    assert migrate_videos(blank) == []
    assert collect_sorted_tuples(
        blank.read(VIDEOS).select(
            "channel_id", "subscriber_count", "description", "view_count"
        )
    ) == [("c", 0, None, None)]
    assert blank.exists(schemas.YOUTUBE_SEARCH_RESULTS)


def test_catalog_setup_creates_only_missing_tables(blank):
    write_input_file(
        blank.source, schemas.ARTISTS, [dict(id=1, name="A", normalized_name="a")]
    )
    (stats,) = collect_dicts(set_up_catalog(blank))
    assert stats.pop("artists_count") == 1 and set(stats.values()) == {0}
    assert {path.name for path in Path(blank.target).iterdir()} == {
        t.name for t in schemas.CATALOG_TABLES
    } - {"artists"}

"""Tests for job outputs, idempotency, restarts and handling of missing or corrupt input."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from chartloom import schemas
from chartloom.jobs import daily, derived_tables, maintenance
from chartloom.jobs.catalog_ingest import ingest_catalog, load_artists
from chartloom.jobs.chart_ingest import append_charts, insert_absent_charts
from chartloom.jobs.intake import screen_responses
from chartloom.jobs.social_ingest import load_readings
from chartloom.jobs.video_ingest import ingest_videos
from chartloom.queries import REPORT_DATE
from chartloom.sources.warehouse import Warehouse
from tests.by_hand import catalog, loading, responses
from tests.support import (
    Tables,
    assert_same_rows,
    write_input_file,
    latest_report,
    collect_dicts,
    collect_sorted_tuples,
    values,
)

VIDEO_TABLES = (
    schemas.YOUTUBE_VIDEOS,
    schemas.YOUTUBE_TRENDING,
    schemas.YOUTUBE_SEARCH_RESULTS,
)
CATALOGUE = (schemas.ARTISTS, schemas.TRACKS, schemas.AUDIO_FEATURES)


def snapshot(warehouse, *tables):
    return {
        table.name: sorted(collect_dicts(warehouse.read(table)), key=repr)
        for table in tables
    }


def fetch_day(response):
    return response["fetched_at"].date()


def with_separate_target(warehouse):
    return Warehouse(warehouse.spark, warehouse.source, f"{warehouse.target}-other")


def test_failed_responses_are_quarantined_once_and_unmodified(warehouse, odd_tables):
    for _ in range(2):
        screen_responses(warehouse)
    for payload_table, quarantine_table in schemas.QUARANTINE_TABLES.items():
        failed = [
            row
            for row in responses.screened(odd_tables, payload_table.name)
            if row["verdict"] != "usable"
        ]
        assert_same_rows(warehouse.read(quarantine_table), failed)


@pytest.mark.parametrize(
    "load, by_hand",
    [
        (append_charts, loading.chart_ingest_append),
        (insert_absent_charts, loading.chart_ingest_if_absent),
    ],
)
def test_chart_load_assigns_ids_in_fetch_order_and_is_idempotent(
    warehouse, odd_tables, load, by_hand
):
    expected = by_hand(odd_tables)
    load(warehouse)
    first = latest_report(warehouse, "chart_ingest")
    load(warehouse)
    second = latest_report(warehouse, "chart_ingest")
    assert (first["saved"], second["saved"]) == (sum(values(expected, "is_new")), 0)
    if load is insert_absent_charts:
        assert second["duplicates"] == first["saved"] + first["duplicates"]
    assert_same_rows(warehouse.read(schemas.CHART_DATA), expected)


def test_chart_load_reports_skip_reasons(blank):
    # Synthetic response bodies.
    entry = '{"name": "Song", "artist": {"name": "Band"}, "@attr": {"rank": "%s"}}'
    chart = '{"tracks": {"track": [%s]}}'
    cases = [
        (200, chart % (entry % "1"), None),
        (200, "{}", None),
        (None, None, "no_reply"),
        (503, chart % "{}", "http_error"),
        (200, chart[:9], "bad_json"),
        (200, '{"error": 29}', "api_error"),
        (200, chart % '{"name": "Song"}', "incomplete_list"),
        (200, chart % (entry % "first"), "incomplete_list"),
    ]
    request = dict(
        collector="basic", endpoint="lastfm_global", fetched_at=datetime(2025, 6, 1)
    )
    rows = [
        dict(
            request,
            response_id=response_id,
            http_status=status,
            body=body,
            verdict=verdict,
        )
        for response_id, (status, body, verdict) in enumerate(cases)
    ]
    write_input_file(blank.source, schemas.CHART_PAYLOADS, rows)

    report = append_charts(blank).report
    assert report == {"saved": 1, "skipped_responses": Counter(values(rows, "verdict"))}
    quarantined_df = blank.read(schemas.QUARANTINE_TABLES[schemas.CHART_PAYLOADS])
    skipped = [row for row in rows if row["verdict"]]
    assert_same_rows(quarantined_df.select("response_id", "verdict"), skipped)


def test_responses_are_not_reloaded_after_deduplication(warehouse):
    append_charts(warehouse)
    maintenance.deduplicate_chart_history(warehouse)
    assert append_charts(warehouse).report["saved"] == 0
    assert set(
        values(
            collect_dicts(maintenance.deduplicate_chart_history(warehouse)),
            "duplicates_removed",
        )
    ) == {0}


def test_video_load_is_idempotent(warehouse, odd_tables):
    report = ingest_videos(warehouse, "enhanced").report
    assert report["quota_used"] == sum(
        values(responses.quota_report(odd_tables), "used_quota")
    )
    ingest_videos(warehouse, "enhanced")
    assert_same_rows(
        warehouse.read(schemas.YOUTUBE_VIDEOS).drop("tags"),
        loading.video_ingest_full(odd_tables),
    )
    for table, reference_fn in zip(
        VIDEO_TABLES[1:], (responses.trending_rows, responses.search_result_rows)
    ):
        rows = [
            row for row in reference_fn(odd_tables) if row["collector"] == "enhanced"
        ]
        expected = [
            dict(row, id=n, created_at=row["fetched_at"], relevance_score=None)
            for n, row in enumerate(rows, 1)
        ]
        assert_same_rows(warehouse.read(table), expected)


def test_incremental_daily_loads_match_batch_load(warehouse):
    tables = (schemas.CHART_DATA, *VIDEO_TABLES[:2], schemas.COLLECTION_LOG)
    days = sorted(
        values(
            collect_dicts(daily.collect_days(warehouse, last=date(2025, 6, 2))),
            "collection_date",
        )
    )
    incremental = with_separate_target(warehouse)
    for day in [*days, days[0]]:
        daily.collect_days(incremental, day, day)
    assert len(days) == 3 and snapshot(incremental, *tables) == snapshot(
        warehouse, *tables
    )


def test_failed_day_does_not_block_later_days(warehouse, monkeypatch):
    def append_or_fail(target, scope, endpoints):
        if "2025-05-31" in scope:
            raise OSError("store offline")
        return append_charts(target, scope, endpoints)

    monkeypatch.setattr(daily, "append_charts", append_or_fail)
    log_df = daily.collect_days(warehouse, last=date(2025, 6, 1))
    assert collect_sorted_tuples(
        log_df.selectExpr("day(collection_date)", "total_records > 0", "failure")
    ) == [
        (1, True, None),
        (31, None, "OSError: store offline"),
    ]


def test_corrupt_files_are_logged_and_other_days_are_loaded(blank, odd_tables):
    table = schemas.CHART_PAYLOADS
    expected = list(loading.daily_collection(odd_tables))
    days = sorted(row["collection_date"] for row in expected if row["chart_records"])[
        :2
    ]
    for day in days:
        write_input_file(
            blank.source,
            table,
            (r for r in odd_tables.chart_payloads if fetch_day(r) == day),
        )
    write_input_file(
        blank.source,
        table,
        (r for r in odd_tables.chart_payloads if fetch_day(r) not in days),
    )
    write_input_file(blank.source, table, [])
    write_input_file(blank.source, schemas.VIDEO_PAYLOADS, odd_tables.video_payloads)

    # Truncate one file, and corrupt the row data of another while leaving its footer intact.
    truncated, corrupted = paths = [
        Path(blank.source_path(table), f"part-{n}.parquet") for n in (0, 1)
    ]
    original_bytes = {path: path.read_bytes() for path in paths}
    truncated.write_bytes(original_bytes[truncated][:500])
    corrupted.write_bytes(b"PAR1" + bytes(40) + original_bytes[corrupted][44:])

    log_df = daily.collect_days(blank)
    assert_same_rows(
        log_df.filter("failure is null").select(
            "collection_date", "chart_records", "video_records"
        ),
        [
            dict(row, chart_records=0) if row["collection_date"] in days else row
            for row in expected
        ],
    )
    assert sorted(values(collect_dicts(log_df), "failure")) == [
        f"damaged rows: file:{corrupted}",
        f"no complete Parquet file: file:{truncated}",
    ]

    for path in paths:
        path.write_bytes(original_bytes[path])
    assert_same_rows(
        daily.collect_days(blank), [dict(row, failure=None) for row in expected]
    )
    assert blank.read(schemas.CHART_DATA).count() == sum(
        values(expected, "chart_records")
    )


def test_small_file_with_corrupt_footer_is_not_treated_as_empty(blank, odd_tables):
    table = schemas.CHART_PAYLOADS
    for rows in (odd_tables.chart_payloads[:1], [], odd_tables.chart_payloads):
        write_input_file(blank.source, table, rows)

    # Zero out the footer, keeping its length field and the magic bytes at both ends of the file.
    corrupted = Path(blank.source_path(table), "part-0.parquet")
    original = corrupted.read_bytes()
    footer_length = int.from_bytes(original[-8:-4], "little")
    corrupted.write_bytes(
        original[: -8 - footer_length] + bytes(footer_length) + original[-8:]
    )

    log_rows = collect_dicts(daily.collect_days(blank))
    assert values(log_rows, "failure") == [
        f"no complete Parquet file: file:{corrupted}"
    ]
    expected = sum(values(loading.daily_collection(odd_tables), "chart_records"))
    assert blank.read(schemas.CHART_DATA).count() == expected


def test_repeated_artist_upsert_preserves_ids_and_values(warehouse, odd_tables):
    assigned_ids = {
        (row["spotify_id"], row["name"]): row["artist_id"]
        for row in collect_dicts(load_artists(warehouse).artist_ids)
    }
    first_snapshot = snapshot(warehouse, schemas.ARTISTS)
    load_artists(warehouse)
    assert snapshot(warehouse, schemas.ARTISTS) == first_snapshot

    stored = {row["id"]: row for row in first_snapshot["artists"]}
    reference_artists = catalog.stored_artists(odd_tables)
    last_applied = {}
    for record in catalog.artist_detail_rows(odd_tables):
        artist_id = assigned_ids[record["spotify_id"], record["name"]]
        assert (
            stored[artist_id]["normalized_name"]
            == catalog.upsert_artist(reference_artists, record)["normalized_name"]
        )
        last_applied[artist_id] = record["fetched_at"]
    assert all(
        stored[artist_id]["updated_at"] == time
        for artist_id, time in last_applied.items()
    )
    assert min(set(stored) - set(values(odd_tables.artists, "id"))) > max(
        values(odd_tables.tracks, "artist_id")
    )


def test_catalog_load_recovers_from_interruption_between_table_writes(
    warehouse, monkeypatch
):
    tables = (*CATALOGUE, schemas.CATALOG_RUNS, schemas.CATALOG_RUN_CHANGES)
    report = ingest_catalog(warehouse)
    interrupted = with_separate_target(warehouse)

    def upsert_or_fail(table, rows):
        if table is schemas.AUDIO_FEATURES:
            raise InterruptedError
        return Warehouse.upsert(interrupted, table, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(interrupted, "upsert", upsert_or_fail)
        ingest_catalog(interrupted)
    assert ingest_catalog(interrupted) == report
    assert snapshot(interrupted, *tables) == snapshot(warehouse, *tables)


def test_catalog_load_processes_only_new_runs_in_date_range(spark, samples):
    warehouse = Warehouse(spark, str(samples / "sf0.001"))
    runs = catalog.catalog_run_summary(Tables.read(warehouse.source))
    starts = sorted(values(runs, "collection_time"))
    first_day_runs = sum(start.date() == starts[0].date() for start in starts)
    assert (
        ingest_catalog(warehouse, last=starts[0].date())["runs"]
        == first_day_runs
        < len(starts)
    )
    ids = collect_sorted_tuples(
        warehouse.read(schemas.TRACKS).select("id", "spotify_id")
    )
    assert ingest_catalog(warehouse)["runs"] == len(starts) - first_day_runs
    assert set(ids) <= set(
        collect_sorted_tuples(warehouse.read(schemas.TRACKS).select("id", "spotify_id"))
    )


def test_social_readings_are_upserted_into_daily_metrics(blank):
    def make_reading(track_id, hour, views, **extra_fields):
        base_fields = dict(
            platform="tiktok",
            collected_date=REPORT_DATE,
            created_at=datetime(2025, 6, 30, hour),
        )
        return dict(base_fields, track_id=track_id, view_count=views, **extra_fields)

    write_input_file(
        blank.source,
        schemas.SOCIAL_METRICS,
        [make_reading(track, 12, 10, id=track) for track in (1, 2, 3)],
    )
    write_input_file(
        blank.source,
        schemas.SOCIAL_READINGS,
        [
            make_reading(track, hour, 99, reading_id=track)
            for track, hour in ((2, 18), (3, 6), (4, 6))
        ],
    )
    for _ in range(2):
        load_readings(blank)
        stored = collect_sorted_tuples(
            blank.read(schemas.SOCIAL_METRICS).selectExpr(
                "track_id", "view_count", "least(id, 4)"
            )
        )
        assert stored == [(1, 10, 1), (2, 99, 2), (3, 10, 3), (4, 99, 4)]


def test_readings_landed_after_purge_are_still_read(blank):
    def write_readings(*id_date_pairs):
        base_fields = dict(
            track_id=1, platform="tiktok", created_at=datetime(2025, 6, 30)
        )
        rows = [
            dict(base_fields, reading_id=key, collected_date=day)
            for key, day in id_date_pairs
        ]
        write_input_file(blank.source, schemas.SOCIAL_READINGS, rows)

    def read_stored_ids():
        return sorted(
            values(collect_dicts(blank.read(schemas.SOCIAL_READINGS)), "reading_id")
        )

    write_readings((1, REPORT_DATE), (2, date(2020, 1, 1)))
    maintenance.purge_expired(blank, REPORT_DATE)
    write_readings((3, REPORT_DATE), (4, date(2020, 1, 1)))
    assert read_stored_ids() == [1, 3, 4]
    for _ in range(2):
        maintenance.purge_expired(blank, REPORT_DATE)
        assert read_stored_ids() == [1, 3]


def test_backfill_changes_only_actual_outcome(warehouse, odd_tables):
    maintenance.backfill_outcomes(warehouse)
    assert_same_rows(
        warehouse.read(schemas.PREDICTIONS).drop("actual_outcome"),
        odd_tables.predictions,
    )


def test_rerun_overwrites_features_and_labels(warehouse):
    for _ in range(2):
        feature_count = derived_tables.build_features(warehouse, REPORT_DATE)
        label_count = derived_tables.label_hits(warehouse, REPORT_DATE).count()
    features, labels = (
        collect_dicts(warehouse.read(table))
        for table in (schemas.ENGINEERED_FEATURES, schemas.HIT_LABELS)
    )
    assert len(features) == len(set(values(features, "id"))) == feature_count
    assert [
        (row["label_date"], row["label_criteria"]) for row in labels
    ] == label_count * [
        (REPORT_DATE, "first-week streams in the top 5% and at least 1000000")
    ]

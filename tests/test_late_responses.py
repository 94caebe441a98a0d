"""Tests that late-arriving responses for loaded catalog runs are reported and applied on request."""

import json
from datetime import datetime

from chartloom import schemas
from chartloom.jobs import catalog_landings
from chartloom.jobs.catalog_ingest import ingest_catalog
from chartloom.schemas import CATALOG_PAYLOADS
from tests.support import write_input_file, collect_sorted_tuples


def make_response(response_id, run_id, endpoint, body, landed_day):
    """Build a synthetic response fetched on day `run_id` of June and landed on `landed_day`."""
    request = dict(
        response_id=response_id, run_id=run_id, endpoint=endpoint, request_arg="US"
    )
    fetched_at = datetime(2025, 6, run_id, 9)
    landed_at = datetime(2025, 6, landed_day, 10)
    timestamps = dict(fetched_at=fetched_at, landed_at=landed_at)
    return dict(request, **timestamps, http_status=200, body=json.dumps(body))


def search(response_id, run_id, landed_day, **tracks):
    artists = [dict(id="a", name="Band")]
    items = [
        dict(id=key, name=key, popularity=n, artists=artists)
        for key, n in tracks.items()
    ]
    return make_response(
        response_id, run_id, "popular_search", {"tracks": {"items": items}}, landed_day
    )


def featured(response_id, run_id):
    return make_response(response_id, run_id, "featured", {}, run_id)


def test_late_response_is_reported_on_next_load_and_applied_on_catch_up(blank):
    def read_tracks():
        return collect_sorted_tuples(
            blank.read(schemas.TRACKS).select("name", "popularity")
        )

    def load(**options):
        report = ingest_catalog(blank, **options)
        return (
            report["runs"],
            report["runs_with_late_responses"],
            report["runs_to_reload"],
        )

    on_time_responses = [
        featured(1, 1),
        featured(2, 2),
        featured(3, 3),
        search(4, 3, 3, old=90),
    ]
    write_input_file(blank.source, CATALOG_PAYLOADS, on_time_responses)
    assert load() == (3, 0, 0)

    write_input_file(
        blank.source,
        CATALOG_PAYLOADS,
        [search(5, 2, 5, old=80, missed=75), featured(1, 1)],
    )
    assert load() == (0, 1, 1) and read_tracks() == [("old", 90)]
    late_responses = collect_sorted_tuples(blank.read(schemas.CATALOG_LATE_RESPONSES))
    assert late_responses == [(5, 2, "popular_search", datetime(2025, 6, 5, 10))]
    runs_to_reload = collect_sorted_tuples(
        blank.read(schemas.CATALOG_LATE_RUNS).filter("needs_reload")
    )
    assert runs_to_reload == [(2, 2, 1, 2, 0, 0, True)]

    assert load(catch_up=True) == (2, 1, 1) and read_tracks() == [
        ("missed", 75),
        ("old", 90),
    ]
    payloads_df = blank.read(CATALOG_PAYLOADS)
    runs_df = catalog_landings.refresh_landed_runs(blank, payloads_df)
    assert catalog_landings.detect_stale_runs(blank, payloads_df, runs_df) == (
        0,
        0,
        None,
    )

    write_input_file(blank.source, CATALOG_PAYLOADS, [search(6, 1, 1, backdated=99)])
    payloads_df = blank.read(CATALOG_PAYLOADS)
    runs_df = catalog_landings.refresh_landed_runs(blank, payloads_df)
    assert catalog_landings.detect_stale_runs(blank, payloads_df, runs_df) == (
        1,
        1,
        datetime(2025, 6, 1, 9),
    )


def test_watermarks_update_incrementally_unless_backdated_file_arrives(
    blank, monkeypatch
):
    row_counts = []
    compute_watermarks = catalog_landings._marks

    def record_row_count(payloads):
        row_counts.append(payloads.count())
        return compute_watermarks(payloads)

    def write_and_refresh(*rows):
        write_input_file(blank.source, CATALOG_PAYLOADS, rows)
        runs_df = catalog_landings.refresh_landed_runs(
            blank, blank.read(CATALOG_PAYLOADS)
        )
        return collect_sorted_tuples(
            runs_df.selectExpr("run_id", "day(landed_until)", "landed_rows")
        )

    monkeypatch.setattr(catalog_landings, "_marks", record_row_count)
    assert write_and_refresh(featured(1, 1), featured(2, 3), featured(2, 3)) == [
        (1, 1, 1),
        (3, 3, 2),
    ]
    assert write_and_refresh(search(3, 1, 4)) == [
        (1, 4, 2),
        (3, 3, 2),
    ] and row_counts == [3, 1]
    assert write_and_refresh(featured(4, 2)) == [
        (1, 4, 2),
        (2, 2, 1),
        (3, 3, 2),
    ] and row_counts[2:] == [0, 5]

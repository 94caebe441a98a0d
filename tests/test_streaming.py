"""Test that streams match batch results despite out-of-order rows, duplicates and restarts."""

from functools import partial
from pathlib import Path

import pytest

from chartloom import schemas
from chartloom.plans.chart_batches import ENTRY_KEY
from chartloom.queries import get_reference_sql
from chartloom.sources.warehouse import Warehouse
from chartloom.streaming.charts import stream_charts
from chartloom.streaming.landing import Pace
from chartloom.streaming.social import stream_social_totals
from chartloom.streaming.videos import stream_video_details
from tests.by_hand import loading
from tests.support import (
    assert_same_rows,
    write_input_file,
    sort_rows,
    collect_dicts,
    run_sql,
    values,
)


@pytest.fixture
def feed(blank, monkeypatch):
    """Stream rows newest first with some duplicates, injecting a crash after the first write."""

    def write_and_crash(write, table, df):
        write(blank, table, df)
        raise InterruptedError("crashed before the batch was acknowledged")

    def run_stream(stream, table, rows, timestamp_column):
        rows = sort_rows(rows, timestamp_column)[::-1]
        batch_size = len(rows) // 3
        write_input_file(blank.source, table, rows[:batch_size])
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="crashed before"
        ):
            patch.setattr(blank, "append", partial(write_and_crash, Warehouse.append))
            patch.setattr(blank, "upsert", partial(write_and_crash, Warehouse.upsert))
            stream(blank)
        write_input_file(blank.source, table, rows[batch_size - 5 : 2 * batch_size])
        write_input_file(blank.source, table, rows[2 * batch_size :] + rows[:5])
        stream(blank, Pace(files_per_batch=1))
        assert len(list(Path(blank.target).glob("streams/*/commits/[0-9]"))) == 3

    return run_stream


def test_chart_stream(blank, feed, odd_tables):
    write_input_file(blank.source, schemas.CHART_DATA, odd_tables.chart_data)
    feed(stream_charts, schemas.CHART_PAYLOADS, odd_tables.chart_payloads, "fetched_at")
    charts_df = blank.read(schemas.CHART_DATA, provenance=True)
    ingested_df = charts_df.filter("response_id is not null").select(
        *ENTRY_KEY, "position", "response_id", "created_at"
    )
    assert_same_rows(ingested_df, loading.stream_chart_ingest(odd_tables))
    assert_same_rows(
        charts_df.filter("response_id is null").select(*schemas.CHART_DATA.columns),
        odd_tables.chart_data,
    )
    ids = values(collect_dicts(charts_df), "id")
    assert len(ids) == len(set(ids))


def test_video_stream(blank, feed, odd_tables):
    feed(
        stream_video_details,
        schemas.VIDEO_PAYLOADS,
        odd_tables.video_payloads,
        "fetched_at",
    )
    assert_same_rows(
        blank.read(schemas.LATEST_VIDEO_DETAILS),
        loading.stream_video_upsert(odd_tables),
    )


def test_social_stream(blank, feed, odd_tables, odd_dir):
    feed(
        stream_social_totals,
        schemas.SOCIAL_READINGS,
        odd_tables.social_readings,
        "created_at",
    )
    assert_same_rows(
        blank.read(schemas.SOCIAL_INTERVALS),
        run_sql(odd_dir, get_reference_sql("stream_social_metrics")).to_pylist(),
    )


def test_stream_starts_without_input_files(blank):
    stream_video_details(blank)
    assert blank.read(schemas.LATEST_VIDEO_DETAILS).isEmpty()

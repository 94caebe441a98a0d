"""Streaming aggregation of social readings by platform and collection interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window

from chartloom.operators.keyed import last_by_key
from chartloom.plans.social import READING_ORDER
from chartloom.schemas import SOCIAL_INTERVAL_TRACKS, SOCIAL_INTERVALS, SOCIAL_READINGS
from chartloom.settings import DEFAULTS, Settings
from chartloom.sources.warehouse import Warehouse
from chartloom.streaming.landing import Pace, read_table_stream, run_stream


def stream_social_totals(
    warehouse: Warehouse, pace: Pace = Pace(), settings: Settings = DEFAULTS
) -> None:
    """Update `social_intervals` as readings arrive.

    Counts are cumulative, so only each track's latest reading in an interval can be summed.
    State holds that reading per track, which also avoids skew from a high-volume platform.
    """
    readings = read_table_stream(warehouse, SOCIAL_READINGS, pace).select(
        "platform", "track_id", "view_count", "like_count", *READING_ORDER
    )
    window_start = window("created_at", f"{settings.social_interval_hours} hours")[
        "start"
    ]
    windowed_readings = readings.dropDuplicates(["reading_id"]).withColumn(
        "window_start", window_start
    )
    latest_per_track = last_by_key(
        windowed_readings,
        SOCIAL_INTERVAL_TRACKS.key,
        READING_ORDER,
        readings="count(1)",
    )
    run_stream(
        warehouse,
        "social_totals",
        latest_per_track,
        lambda batch: upsert_interval_tracks(warehouse, batch),
        pace,
    )


def upsert_interval_tracks(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert the changed per-track rows and recompute interval totals for the affected days."""
    warehouse.upsert(SOCIAL_INTERVAL_TRACKS, updates)
    affected_days = updates.selectExpr("collect_set(date(window_start))").first()[0]
    affected_rows = warehouse.read(SOCIAL_INTERVAL_TRACKS, days=affected_days)
    totals = affected_rows.groupBy(*SOCIAL_INTERVALS.key).agg(
        expr("sum(readings) as readings"),
        expr("count(1) as tracks"),
        expr("coalesce(sum(view_count), 0) as total_views"),
        expr("coalesce(sum(like_count), 0) as total_likes"),
    )
    warehouse.upsert(SOCIAL_INTERVALS, totals)

"""Streaming upsert of the latest details for each video."""

from __future__ import annotations

from chartloom.operators.keyed import last_by_key
from chartloom.schemas import LATEST_VIDEO_DETAILS, VIDEO_PAYLOADS
from chartloom.sources import videos
from chartloom.sources.responses import decode
from chartloom.sources.warehouse import Warehouse
from chartloom.streaming.landing import Pace, read_table_stream, run_stream


def stream_video_details(warehouse: Warehouse, pace: Pace = Pace()) -> None:
    """Upsert `latest_video_details`. A late response never overwrites a newer one.

    State holds one id per response and one row per video. Each micro-batch writes only the
    videos it contains.
    """
    payloads = read_table_stream(warehouse, VIDEO_PAYLOADS, pace).filter(
        "endpoint = 'videos'"
    )
    responses = (
        decode(payloads, {"videos": videos.RESPONSE_SCHEMAS["videos"]})
        .drop("body")
        .dropDuplicates(["response_id"])
    )
    details = videos.extract_detail_rows(responses)
    output_columns = [
        column for column in LATEST_VIDEO_DETAILS.columns if column in details.columns
    ]
    latest = last_by_key(
        details.select(*output_columns, *videos.DETAIL_ORDER),
        ["video_id"],
        videos.DETAIL_ORDER,
        first_seen="min(fetched_at)",
        last_seen="max(fetched_at)",
        sightings="count(1)",
    )
    run_stream(
        warehouse,
        "video_details",
        latest,
        lambda batch: warehouse.upsert(LATEST_VIDEO_DETAILS, batch),
        pace,
    )

"""Load trending lists, search results and video details."""

from __future__ import annotations

from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from chartloom.jobs.intake import append_new_response_rows, quarantine, stage_responses
from chartloom.operators.keyed import (
    last_by_key,
    get_rows_to_upsert,
    lookup_join,
    union_all,
)
from chartloom.operators.ordering import number_rows
from chartloom.plans.video_activity import quota_by_endpoint
from chartloom.schemas import (
    VIDEO_PAYLOADS,
    YOUTUBE_SEARCH_RESULTS,
    YOUTUBE_TRENDING,
    YOUTUBE_VIDEOS,
    Table,
)
from chartloom.session import run_concurrently
from chartloom.sources import videos
from chartloom.sources.warehouse import Warehouse

# The lists each collector uses to discover videos, as {target table: row extractor}.
_TRENDING = {YOUTUBE_TRENDING: videos.trending_rows}
_LISTS = {
    "basic": _TRENDING,
    "enhanced": _TRENDING | {YOUTUBE_SEARCH_RESULTS: videos.search_rows},
}

_LOAD_ORDER = ("collected_at", "response_id", "entry_no")


class VideoLoadResult(NamedTuple):
    """A load's input responses, accepted detail rows, and report."""

    responses: DataFrame
    accepted: DataFrame
    report: dict[str, Any]


def ingest_videos(
    warehouse: Warehouse, collector: str, scope: str = "true", exclude: str = "false"
) -> VideoLoadResult:
    """Load one collector's lists and the details of videos listed in the same run.

    `scope` and `exclude` are SQL predicates on the landed rows. Only responses matching `scope` are
    loaded, but a run's other lists and channels are still used, since a run may span midnight.
    Responses matching `exclude` are ignored entirely.
    """
    load_predicate = f"collector = '{collector}' and ({scope})"
    payloads = warehouse.read(VIDEO_PAYLOADS).filter(f"not ({exclude})")
    staged = stage_responses(
        videos.parse_video_responses(_with_run_context(payloads, load_predicate)),
        load_predicate,
    )
    responses = staged.responses.filter(load_predicate)
    accepted = _accepted_details(collector, responses, staged.responses)

    steps = {
        table.name: partial(_append_list, warehouse, table, flatten(responses))
        for table, flatten in _LISTS[collector].items()
    }
    steps[YOUTUBE_VIDEOS.name] = partial(_upsert_videos, warehouse, accepted)
    steps["quarantined"] = partial(quarantine, warehouse, VIDEO_PAYLOADS, responses)
    if collector == "enhanced":
        steps["quota_used"] = partial(_quota_used, responses)
    counts = run_concurrently(warehouse.spark, *steps.values())

    report = dict(zip(steps, counts), skipped_responses=staged.skipped)
    warehouse.write_report("video_ingest", report)
    return VideoLoadResult(responses, accepted, report)


def _with_run_context(payloads: DataFrame, predicate: str) -> DataFrame:
    """Return rows matching `predicate`, plus the other list and channel rows from their runs."""
    runs = payloads.filter(predicate).select("run_id").distinct()
    context_rows = payloads.filter(f"endpoint != 'videos' and not ({predicate})")
    return payloads.filter(predicate).union(
        lookup_join(context_rows, runs, ["run_id"], "left_semi")
    )


def _accepted_details(
    collector: str, responses: DataFrame, run_responses: DataFrame
) -> DataFrame:
    """Return detail rows for listed videos, with the columns the collector stores."""
    join_keys = ["run_id", "video_id"]
    listed = union_all(
        flatten(run_responses).select(*join_keys)
        for flatten in _LISTS[collector].values()
    )
    details = lookup_join(
        videos.extract_detail_rows(responses), listed.distinct(), join_keys, "left_semi"
    )
    if collector == "basic":
        return details.drop("channel_id", "description")
    return videos.with_subscribers(details, run_responses)


def _append_list(warehouse: Warehouse, table: Table, rows: DataFrame) -> int:
    rows = rows.withColumnRenamed("fetched_at", "created_at")
    return append_new_response_rows(
        warehouse, table, rows, ("created_at", "response_id", "position")
    )


def _quota_used(responses: DataFrame) -> int:
    return quota_by_endpoint(responses).selectExpr("coalesce(sum(units), 0)").first()[0]


def _upsert_videos(warehouse: Warehouse, details: DataFrame) -> int:
    """Upsert the latest detail row for each video, assigning it a new id.

    Stored rows loaded from the same or a later response are kept, so reruns and backfills
    produce the same table as a single full load.
    """
    rows = details.withColumnsRenamed(
        {"fetched_at": "collected_at", "item_no": "entry_no"}
    )
    rows = rows.withColumn("tags", to_json("tags"))
    numbered = number_rows(rows, _LOAD_ORDER, "id", warehouse.next_id(YOUTUBE_VIDEOS))
    latest = last_by_key(numbered, ["video_id"], ["id"])
    loaded = warehouse.read(YOUTUBE_VIDEOS, provenance=True).filter(
        "response_id is not null"
    )
    return warehouse.upsert(
        YOUTUBE_VIDEOS, get_rows_to_upsert(latest, loaded, ["video_id"], _LOAD_ORDER)
    )

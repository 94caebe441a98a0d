"""Daily ingestion of the basic collector's store charts, releases and trending videos."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from chartloom.jobs.chart_ingest import append_charts
from chartloom.jobs.video_ingest import ingest_videos
from chartloom.operators.keyed import union_all
from chartloom.operators.staging import stage
from chartloom.schemas import (
    CHART_PAYLOADS,
    COLLECTION_LOG,
    UNREADABLE_FILES,
    VIDEO_PAYLOADS,
)
from chartloom.session import run_concurrently
from chartloom.sources.damage import find_unreadable_files, exclude_unreadable_files
from chartloom.sources.responses import build_date_range_predicate
from chartloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DAILY_ENDPOINTS = ("itunes", "musicbrainz")

_LANDING_TABLES = (CHART_PAYLOADS, VIDEO_PAYLOADS)


def collect_days(
    warehouse: Warehouse, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Load responses fetched from `first` to `last` and return `collection_log` for that range.

    All days are loaded in one batch, which produces the same tables as loading them one by one.
    If the batch fails, the landed files are checked. Unreadable files are excluded, recorded in
    the `unreadable_files` table, and returned as failures with a null date, since their date is
    unknown. The range is then bisected to isolate any days that still fail. Those are logged
    with their error, and the rest are loaded. After fixing the cause, rerun the affected days.
    """
    try:
        days = _days_with_responses(warehouse, first, last)
        log_entries, unreadable = [_load_days(warehouse, days)] if days else [], None
    except Exception:
        log.exception("collection failed; looking for the cause")
        unreadable = stage(
            union_all(
                find_unreadable_files(warehouse, table) for table in _LANDING_TABLES
            )
        )
        readable = exclude_unreadable_files(warehouse, unreadable)
        log_entries = _load_with_bisection(
            readable, _days_with_responses(readable, first, last)
        )
    if log_entries:
        warehouse.upsert(COLLECTION_LOG, union_all(log_entries))
    if unreadable is not None:
        warehouse.replace(UNREADABLE_FILES, unreadable)
    elif warehouse.exists(UNREADABLE_FILES):
        warehouse.rewrite(UNREADABLE_FILES, lambda df: df.filter("false"))

    daily_log = warehouse.read(COLLECTION_LOG).filter(
        f"collection_date between '{first}' and '{last}'"
    )
    file_failures = warehouse.read(UNREADABLE_FILES).selectExpr(
        "concat(failure, ': ', path) as failure"
    )
    return union_all([daily_log, file_failures])


def _days_with_responses(warehouse: Warehouse, first: date, last: date) -> list[date]:
    payloads = union_all(map(warehouse.read, _LANDING_TABLES))
    in_range = payloads.filter("collector = 'basic'").filter(
        build_date_range_predicate(first, last)
    )
    return sorted(
        day for (day,) in in_range.selectExpr("date(fetched_at)").distinct().collect()
    )


def _build_date_spine(spark: SparkSession, days: Sequence[date]) -> DataFrame:
    values = ", ".join(f"date '{day}'" for day in days)
    return spark.sql(f"select * from values {values} as days(collection_date)")


def _load_with_bisection(warehouse: Warehouse, days: Sequence[date]) -> list[DataFrame]:
    try:
        return [_load_days(warehouse, days)] if days else []
    except Exception as error:
        if len(days) == 1:
            log.exception("%s: collection failed", days[0])
            failure = lit(f"{type(error).__name__}: {error}")
            return [
                _build_date_spine(warehouse.spark, days).withColumn("failure", failure)
            ]
    mid = len(days) // 2
    return _load_with_bisection(warehouse, days[:mid]) + _load_with_bisection(
        warehouse, days[mid:]
    )


def _load_days(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    scope = build_date_range_predicate(days[0], days[-1])
    (chart_rows, _), video_result = run_concurrently(
        warehouse.spark,
        lambda: append_charts(warehouse, scope, DAILY_ENDPOINTS),
        lambda: ingest_videos(warehouse, "basic", scope),
    )
    records = [
        _build_date_spine(warehouse.spark, days),
        chart_rows.selectExpr("date(created_at) as collection_date", "1 as chart"),
        video_result.accepted.selectExpr(
            "date(fetched_at) as collection_date", "1 as video"
        ),
    ]
    return (
        union_all(records)
        .groupBy("collection_date")
        .agg(
            expr("count(chart) as chart_records"),
            expr("count(video) as video_records"),
            expr("count(chart) + count(video) as total_records"),
        )
    )

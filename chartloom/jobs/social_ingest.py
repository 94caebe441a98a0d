"""Load the daily `social_metrics` table from raw readings and fetched video statistics."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from chartloom.jobs.derived_tables import link_videos
from chartloom.operators.keyed import get_rows_to_upsert
from chartloom.operators.staging import stage_with_metrics
from chartloom.plans import social
from chartloom.schemas import SOCIAL_METRICS, SOCIAL_READINGS, VIDEO_PAYLOADS
from chartloom.settings import DEFAULTS, Settings
from chartloom.sources import videos
from chartloom.sources.responses import build_date_range_predicate
from chartloom.sources.warehouse import Warehouse

_KEY = list(SOCIAL_METRICS.key)
_PLATFORM_DAY = ["platform", "collected_date"]


class SocialLoadResult(NamedTuple):
    """A load's daily rows with their `readings` count, and a summary of the changes.

    `account` has one row per platform and day, with counts of readings, rows added and replaced,
    and rows and views stored after the load. It is evaluated lazily.
    """

    daily: DataFrame
    account: DataFrame


def _stage_with_days(daily: DataFrame) -> tuple[DataFrame, list[date]]:
    staged, metrics = stage_with_metrics(daily, days="collect_set(collected_date)")
    return staged, metrics["days"]


def load_readings(
    warehouse: Warehouse, start_date: date = date.min, end_date: date = date.max
) -> SocialLoadResult:
    """Upsert readings received from `start_date` to `end_date`, regardless of their event date.

    A stored row is replaced only by a newer reading and keeps its id. The readings are scanned
    once, and only the affected daily partitions are read.
    """
    readings = warehouse.read(SOCIAL_READINGS).filter(
        build_date_range_predicate(start_date, end_date, "created_at")
    )
    aggregated = social.daily_metrics(readings, readings="count(distinct reading_id)")
    daily, days = _stage_with_days(aggregated)
    stored = warehouse.read(SOCIAL_METRICS, provenance=True, days=days)
    upserts = get_rows_to_upsert(daily, stored, _KEY, social.READING_ORDER)
    upserts = warehouse.with_ids(
        SOCIAL_METRICS, upserts.withColumnRenamed("stored_id", "id")
    )
    warehouse.upsert(SOCIAL_METRICS, upserts)

    changes = (
        daily.join(stored.selectExpr(*_KEY, "true as held").distinct(), _KEY, "left")
        .groupBy(_PLATFORM_DAY)
        .agg(
            F.sum("readings").alias("readings"),
            count_if(isnull("held")).alias("rows_added"),
            count("held").alias("rows_replaced"),
        )
    )
    columns = [*_KEY, "view_count"]
    merged = (
        stored.join(upserts, _KEY, "left_anti")
        .select(columns)
        .union(upserts.select(columns))
    )
    totals = merged.groupBy(_PLATFORM_DAY).agg(
        count("*").alias("stored_rows"), F.sum("view_count").alias("stored_views")
    )
    return SocialLoadResult(daily, changes.join(totals, _PLATFORM_DAY))


def load_video_metrics(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each track's daily video totals as its "youtube" rows, and return the totals."""
    details = videos.extract_detail_rows(
        videos.parse_video_responses(warehouse.read(VIDEO_PAYLOADS))
    )
    daily, days = _stage_with_days(
        social.video_metrics(details, link_videos(warehouse, settings))
    )
    stored_ids = (
        warehouse.read(SOCIAL_METRICS, days=days)
        .groupBy(_KEY)
        .agg(F.min("id").alias("id"))
    )
    rows = daily.join(stored_ids, _KEY, "left").withColumn("additional_data", lit("{}"))
    warehouse.upsert(SOCIAL_METRICS, warehouse.with_ids(SOCIAL_METRICS, rows))
    return daily

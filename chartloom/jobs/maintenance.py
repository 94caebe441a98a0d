"""Table maintenance: setup, schema migration, deduplication, retention and backfills."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chartloom import schemas
from chartloom.operators.keyed import first_by_non_null_key
from chartloom.operators.staging import stage
from chartloom.plans import summaries
from chartloom.plans.chart_batches import ENTRY_KEY
from chartloom.plans.labels import resolve_unknown_outcomes
from chartloom.session import map_concurrently
from chartloom.settings import DEFAULTS, Settings
from chartloom.sources.warehouse import Warehouse, get_partition_day


def set_up_catalog(warehouse: Warehouse, settings: Settings = DEFAULTS) -> DataFrame:
    """Create any missing catalog and model tables, and return their statistics."""
    warehouse.create_missing(*schemas.CATALOG_TABLES)
    return summaries.catalog_statistics(warehouse.read, settings.high_popularity)


def migrate_videos(warehouse: Warehouse) -> list[str]:
    """Migrate the video tables to the enhanced collector's schema and return the added columns."""
    added_columns = warehouse.add_missing_columns(schemas.YOUTUBE_VIDEOS)
    warehouse.create_missing(schemas.YOUTUBE_VIDEOS, schemas.YOUTUBE_SEARCH_RESULTS)
    return added_columns


def deduplicate_chart_history(warehouse: Warehouse) -> DataFrame:
    """Keep the first row per chart entry and return those rows with `duplicates_removed`."""
    stored = warehouse.read(schemas.CHART_DATA, provenance=True)
    deduplicated = stage(
        first_by_non_null_key(
            stored, ENTRY_KEY, ["id"], duplicates_removed="count(1) - 1"
        )
    )
    warehouse.replace(schemas.CHART_DATA, deduplicated)
    return deduplicated.select(*schemas.CHART_DATA.columns, "duplicates_removed")


def purge_expired(
    warehouse: Warehouse, as_of: date, settings: Settings = DEFAULTS
) -> dict[schemas.Table, int]:
    """Drop predictions and social rows past retention; return the rewritten row count per table.

    Externally delivered rows are moved into daily partitions by the first purge that sees them.
    After that, whole partitions expire and retained rows are not rewritten again.
    """
    retention_days = {
        schemas.PREDICTIONS: settings.keep_predictions_days,
        schemas.SOCIAL_READINGS: settings.keep_social_days,
        schemas.SOCIAL_METRICS: settings.keep_social_days,
    }

    def purge(table: schemas.Table) -> int:
        return warehouse.expire(table, as_of - timedelta(days=retention_days[table]))

    return map_concurrently(
        warehouse.spark, filter(warehouse.exists, retention_days), purge
    )


def storage_by_day(warehouse: Warehouse, table: schemas.Table) -> DataFrame:
    """Return row and folder counts for each current or former daily partition of a table.

    `folders` counts active folders; `superseded` counts those no longer read and safe to delete.
    `state` is "expired" if the partition has no rows, "untidy" if it needs compaction, "compacted"
    if it has been compacted, and "as written" otherwise.
    """
    partitions = warehouse.day_folders(table)
    live, superseded = (
        Counter(folder.day for folder in group)
        for group in (partitions.live, partitions.outdated)
    )
    states = dict.fromkeys(partitions.rewritten, "compacted") | dict.fromkeys(
        partitions.untidy(), "untidy"
    )
    folder_rows = [
        (day, live[day], superseded[day], states.get(day)) for day in live | superseded
    ]
    folder_stats = warehouse.spark.createDataFrame(
        folder_rows, "listed date, folders bigint, superseded bigint, state string"
    )
    row_counts = (
        warehouse.read(table).groupBy(get_partition_day(table).alias("day")).count()
    )
    return (
        row_counts.join(folder_stats, expr("day <=> listed"), "full")
        .fillna(0)
        .selectExpr(
            "coalesce(day, listed) as day",
            "count as stored_rows",
            "folders",
            "superseded",
            "if(count = 0, 'expired', coalesce(state, 'as written')) as state",
        )
    )


def backfill_outcomes(warehouse: Warehouse) -> DataFrame:
    """Backfill unknown prediction outcomes from the labels and return the updated rows."""
    labels = warehouse.read(schemas.POPULARITY_LABELS)
    backfilled = stage(
        resolve_unknown_outcomes(warehouse.read(schemas.PREDICTIONS), labels)
    )
    warehouse.upsert(schemas.PREDICTIONS, backfilled)
    return backfilled

"""Build the derived tables: features, hit labels, and catalog links."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from chartloom import schemas
from chartloom.operators.staging import stage
from chartloom.plans import features, labels, matching
from chartloom.plans.unify import clean_videos
from chartloom.session import run_concurrently
from chartloom.settings import DEFAULTS, Settings
from chartloom.sources.warehouse import Warehouse


def upsert_dated(
    warehouse: Warehouse, table: schemas.Table, rows: DataFrame, as_of: date
) -> int:
    """Upsert rows with new ids and `created_at` set to the start of `as_of`."""
    timestamped = rows.selectExpr("*", f"timestamp_ntz '{as_of}' as created_at")
    return warehouse.upsert(table, warehouse.with_ids(table, timestamped))


def build_features(warehouse: Warehouse, as_of: date) -> int:
    """Compute and upsert each track's features for its label dates and `as_of`."""
    rows = features.engineered_features(
        tracks=warehouse.read(schemas.TRACKS),
        artists=warehouse.read(schemas.ARTISTS),
        audio=warehouse.read(schemas.AUDIO_FEATURES),
        labels=warehouse.read(schemas.POPULARITY_LABELS),
        readings=warehouse.read(schemas.SOCIAL_READINGS),
        as_of=as_of,
    )
    return upsert_dated(warehouse, schemas.ENGINEERED_FEATURES, rows, as_of)


def label_hits(
    warehouse: Warehouse, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write hit labels dated `as_of` to `hit_labels`, separate from externally supplied labels."""
    entries = warehouse.read(schemas.CHART_ENTRIES)
    rows = labels.hit_labels(warehouse.read(schemas.TRACKS), entries, settings)
    metadata = {
        "label_date": lit(as_of),
        "label_criteria": lit(labels.describe_hit_criteria(settings)),
    }
    upsert_dated(warehouse, schemas.HIT_LABELS, rows.withColumns(metadata), as_of)
    return rows


def link_chart_entries(warehouse: Warehouse) -> DataFrame:
    """Rebuild `linked_chart_entries` from the chart table, reusing the source row ids."""
    inputs = map(warehouse.read, (schemas.CHART_DATA, schemas.TRACKS, schemas.ARTISTS))
    entries = stage(matching.link_charts(*inputs))
    warehouse.replace(
        schemas.LINKED_CHART_ENTRIES, entries.withColumnRenamed("source_id", "id")
    )
    return entries.drop("created_at")


def link_videos(warehouse: Warehouse, settings: Settings = DEFAULTS) -> DataFrame:
    """Match each stored video to its most similar catalog track."""
    videos, catalog = run_concurrently(
        warehouse.spark,
        lambda: clean_videos(warehouse.read(schemas.YOUTUBE_VIDEOS)).rows,
        lambda: matching.catalog_spellings(
            *map(warehouse.read, (schemas.TRACKS, schemas.ARTISTS))
        ),
    )
    return matching.link_videos(videos, catalog, settings.similarity_threshold)

"""Ingestion of catalogue responses into the artist, track and audio feature tables.

Loads are idempotent: all values and IDs derive only from the responses and existing rows, so
rerunning a load, or restarting it between table writes, produces the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, struct

from chartloom.jobs.catalog_landings import (
    refresh_landed_runs,
    get_run_payloads,
    detect_stale_runs,
)
from chartloom.jobs.intake import quarantine, stage_responses
from chartloom.operators.keyed import lookup_join
from chartloom.operators.staging import stage, stage_with_metrics
from chartloom.plans import catalog_runs
from chartloom.plans import catalog_upserts as upserts
from chartloom.plans.catalog_changes import compute_run_changes
from chartloom.schemas import (
    ARTISTS,
    AUDIO_FEATURES,
    CATALOG_PAYLOADS,
    CATALOG_RUN_CHANGES,
    CATALOG_RUNS,
    LANDING_WATERMARK_COLUMNS,
    TRACKS,
)
from chartloom.session import run_concurrently, map_concurrently
from chartloom.settings import DEFAULTS, Settings
from chartloom.sources import catalog
from chartloom.sources.responses import FETCH_ORDER, build_date_range_predicate
from chartloom.sources.warehouse import Warehouse

_TABLES = (ARTISTS, TRACKS, AUDIO_FEATURES)


def _read_responses(warehouse: Warehouse) -> DataFrame:
    return catalog.parse_catalog_responses(warehouse.read(CATALOG_PAYLOADS))


def _with_sequence(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    return df.withColumn("seq", struct(*order_cols))


def load_artists(warehouse: Warehouse) -> upserts.ArtistUpsert:
    """Upsert every artist snapshot in fetch order."""
    snapshots_df = catalog.extract_artist_rows(_read_responses(warehouse))
    result = _artist_changes(warehouse, _with_sequence(snapshots_df, FETCH_ORDER))
    warehouse.upsert(ARTISTS, result.changes)
    return result


def load_tracks(warehouse: Warehouse) -> DataFrame:
    """Upsert individually fetched tracks of existing artists in fetch order; return the changes."""
    fetched_df = catalog.extract_track_rows(_read_responses(warehouse), "track").filter(
        "artist_name is not null"
    )
    tracks_df = stage(_with_sequence(fetched_df, FETCH_ORDER))
    artist_ids_df = upserts.known_artist_ids(tracks_df, warehouse.read(ARTISTS))
    changes_df = _track_changes(warehouse, tracks_df, artist_ids_df)
    warehouse.upsert(TRACKS, changes_df)
    return changes_df


def load_audio_features(warehouse: Warehouse) -> DataFrame:
    """Upsert the latest fetched audio features for each existing track; return the changes."""
    features_df = _with_sequence(
        catalog.extract_audio_feature_rows(_read_responses(warehouse)),
        catalog.ITEM_ORDER,
    )
    changes_df = _feature_changes(warehouse, features_df, warehouse.read(TRACKS))
    warehouse.upsert(AUDIO_FEATURES, changes_df)
    return changes_df


def ingest_catalog(
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    first: date = date.min,
    last: date = date.max,
    replay: bool = False,
    catch_up: bool = False,
) -> dict[str, Any]:
    """Load each new run's chart tracks and new releases with their artists and audio features.

    A run is loaded in full if it started between `first` and `last` and is not yet in
    `catalog_runs`. Its summary is written to that table after all other table writes, and its
    changes are recorded in `catalog_run_changes`. Returns the ingestion report.

    Late-arriving responses for already loaded runs are always reported (see `catalog_landings`).
    With `catch_up` they are also applied: the earliest affected run is reprocessed, along with
    every later loaded run so that newer values take precedence. `replay` reprocesses all runs
    in the date range unconditionally.
    """
    payloads_df = warehouse.read(CATALOG_PAYLOADS)
    landed_runs_df = refresh_landed_runs(warehouse, payloads_df)
    stale_runs = detect_stale_runs(warehouse, payloads_df, landed_runs_df, settings)
    run_filter = f"({replay} or known is null) and {build_date_range_predicate(first, last, 'collection_time')}"
    if catch_up and stale_runs.to_reload:
        run_filter += (
            f" or known and collection_time >= timestamp_ntz '{stale_runs.reload_from}'"
        )
    known_runs_df = warehouse.read(CATALOG_RUNS).selectExpr("run_id", "true as known")
    runs_df, run_payloads_df = get_run_payloads(
        payloads_df,
        landed_runs_df.join(known_runs_df, "run_id", "left").filter(run_filter),
    )
    staged = stage_responses(catalog.parse_catalog_responses(run_payloads_df))
    responses_df = staged.responses
    tracks_df, track_counts = stage_with_metrics(
        catalog_runs.tracks_to_load(responses_df, settings),
        loaded_tracks="count(artist_name)",
        skipped_tracks="count_if(artist_name is null)",
    )
    valid_tracks_df = tracks_df.filter("artist_name is not null")
    run_concurrently(
        warehouse.spark,
        lambda: _save_runs(warehouse, runs_df, valid_tracks_df, responses_df, settings),
        lambda: quarantine(warehouse, CATALOG_PAYLOADS, responses_df),
    )
    watermarks_df = responses_df.groupBy("run_id").agg(count("*").alias("responses"))
    watermarks_df = watermarks_df.join(
        runs_df.select("run_id", *LANDING_WATERMARK_COLUMNS), "run_id"
    )
    summary_df = catalog_runs.summarise_runs(responses_df, tracks_df)
    loaded_run_count = warehouse.upsert(
        CATALOG_RUNS, summary_df.join(watermarks_df, "run_id")
    )
    row_counts = map_concurrently(
        warehouse.spark, _TABLES, lambda table: warehouse.read(table).count()
    )
    report = {
        "runs": loaded_run_count,
        **track_counts,
        "skipped_responses": staged.skipped,
        "runs_with_late_responses": stale_runs.with_late_responses,
        "runs_to_reload": stale_runs.to_reload,
        "caught_up": catch_up,
        "table_rows": {
            table.name: row_count for table, row_count in row_counts.items()
        },
    }
    warehouse.write_report("catalog_ingest", report)
    return report


def _save_runs(
    warehouse: Warehouse,
    runs_df: DataFrame,
    tracks_df: DataFrame,
    responses_df: DataFrame,
    settings: Settings,
) -> None:
    """Upsert artists, tracks, and the audio features fetched in the same run as each track.

    The change log is written first and only once per run, because some of the changes would
    already be applied if it were recomputed after a restart.
    """
    artists_df = tracks_df.selectExpr(
        "seq",
        "fetched_at",
        "artist_spotify_id as spotify_id",
        "artist_name as name",
        "followers",
        "artist_popularity as popularity",
        "genres",
        "image_url",
        "artist_urls as external_urls",
    )
    join_keys = ["run_id", "spotify_id"]
    features_df = catalog_runs.get_run_features(responses_df).join(
        tracks_df.select(*join_keys, "seq"), join_keys
    )
    artist_upsert = _artist_changes(warehouse, artists_df)
    run_changes_df = compute_run_changes(
        runs_df,
        tracks_df,
        artist_upsert.artist_ids,
        features_df,
        warehouse.read,
        settings.high_popularity,
    )
    new_run_changes_df = run_changes_df.join(
        warehouse.read(CATALOG_RUN_CHANGES), "run_id", "left_anti"
    )
    track_changes_df, _ = run_concurrently(
        warehouse.spark,
        lambda: _track_changes(warehouse, tracks_df, artist_upsert.artist_ids),
        lambda: warehouse.append(CATALOG_RUN_CHANGES, new_run_changes_df),
    )
    warehouse.upsert(ARTISTS, artist_upsert.changes)
    warehouse.upsert(TRACKS, track_changes_df)
    warehouse.upsert(
        AUDIO_FEATURES, _feature_changes(warehouse, features_df, track_changes_df)
    )


def _artist_changes(
    warehouse: Warehouse, artists_df: DataFrame
) -> upserts.ArtistUpsert:
    return upserts.upsert_artists(
        artists_df, warehouse.read(ARTISTS), warehouse.next_id(ARTISTS)
    )


def _track_changes(
    warehouse: Warehouse, tracks_df: DataFrame, artist_ids_df: DataFrame
) -> DataFrame:
    existing_df = warehouse.read(TRACKS)
    return upserts.upsert_tracks(
        tracks_df, artist_ids_df, existing_df, warehouse.next_id(TRACKS)
    )


def _feature_changes(
    warehouse: Warehouse, features_df: DataFrame, tracks_df: DataFrame
) -> DataFrame:
    features_df = lookup_join(
        features_df, catalog_runs.stored_track_ids(tracks_df), ["spotify_id"], "inner"
    )
    existing_df = warehouse.read(AUDIO_FEATURES)
    return upserts.replace_audio_features(
        features_df, existing_df, warehouse.next_id(AUDIO_FEATURES)
    )

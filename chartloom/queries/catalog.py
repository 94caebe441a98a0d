"""Queries over collected track catalogue responses and the tables loaded from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartloom.functions.parsing import parse_json
from chartloom.jobs import catalog_ingest as loads
from chartloom.jobs.maintenance import set_up_catalog
from chartloom.operators.keyed import lookup_join
from chartloom.operators.staging import stage
from chartloom.plans import catalog_runs
from chartloom.queries import REPORT_DATE
from chartloom.schemas import (
    ARTISTS,
    AUDIO_FEATURES,
    AUDIO_FEATURE_COLUMNS,
    CATALOG_PAYLOADS,
    TRACKS,
)
from chartloom.sources import catalog
from chartloom.sources.warehouse import Warehouse

_POSITION_COLUMNS = ("run_id", "region", "track_no", "chart_source", "response_id")
_ALBUM_COLUMNS = ("album_name", "release_date")
_ARTIST_COLUMNS = (
    "artist_spotify_id",
    "artist_name",
    "followers",
    "artist_popularity",
    "genres",
)
_STORED_TRACK_COLUMNS = (*_ALBUM_COLUMNS, "duration_ms", "explicit", "popularity")


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(CATALOG_PAYLOADS)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.parse_catalog_responses(_read_payloads(spark, data_dir))


def _stage_run_responses(
    spark: SparkSession, data_dir: str, *more_endpoints: str
) -> DataFrame:
    """Stage the responses needed for a run's crawl, so that the bodies are read only once."""
    endpoints = (*catalog_runs.CRAWLED_ENDPOINTS, *more_endpoints)
    payloads = _read_payloads(spark, data_dir).filter(f"endpoint in {endpoints}")
    return stage(catalog.parse_catalog_responses(payloads))


def _with_stored_id(after: DataFrame, before: DataFrame) -> DataFrame:
    return after.join(before.selectExpr("id", "id as stored_id"), "id", "left")


def _with_record_counts(rows: DataFrame, changes: DataFrame) -> DataFrame:
    return rows.join(changes.select("id", "records"), "id", "left").fillna(
        {"records": 0}
    )


def catalog_track_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every track object in the responses, with album and primary artist details."""
    responses = _read_responses(spark, data_dir)
    source_columns = ("response_id", "item_no", "run_id", "endpoint", "fetched_at")
    track_columns = (
        "spotify_id",
        "name",
        "popularity",
        "duration_ms",
        "explicit",
        "preview_url",
    )
    tracks = catalog.with_artist_details(
        catalog.extract_track_rows(responses), responses
    )
    return tracks.select(
        *source_columns, *track_columns, *_ALBUM_COLUMNS, "album_type", *_ARTIST_COLUMNS
    )


def artist_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dated snapshot for every fetched artist."""
    return catalog.extract_artist_rows(_read_responses(spark, data_dir)).drop(
        "external_urls"
    )


def audio_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetched set of audio features."""
    return catalog.extract_audio_feature_rows(_read_responses(spark, data_dir))


def playlist_chart_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart tracks selected per run and market."""
    tracks = catalog_runs.chart_tracks(_read_responses(spark, data_dir))
    return tracks.select(
        *_POSITION_COLUMNS, "item_no", "spotify_id", "name", "artist_name", "popularity"
    )


def new_release_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks from newly released albums per run and market."""
    tracks = catalog_runs.new_release_tracks(_read_responses(spark, data_dir))
    return tracks.select(
        *_POSITION_COLUMNS,
        "spotify_id",
        "name",
        "artist_name",
        "popularity",
        *_ALBUM_COLUMNS,
        "album_type",
    )


def track_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track search results, flagging tracks that are already stored."""
    stored_tracks = Warehouse(spark, data_dir).read(TRACKS)
    return catalog_runs.search_results(_read_responses(spark, data_dir), stored_tracks)


def track_popularity_history(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each track's daily popularity over the last 30 days."""
    return catalog_runs.popularity_history(_read_payloads(spark, data_dir), as_of)


def catalog_run_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's distinct tracks across all markets, numbered in first-seen order."""
    responses = _stage_run_responses(spark, data_dir, "artist")
    tracks = catalog_runs.with_run_sequence(catalog_runs.get_run_tracks(responses))
    return catalog.with_artist_details(tracks, responses).select(
        "run_id",
        "spotify_id",
        "seq",
        "region",
        "chart_source",
        "name",
        "popularity",
        *_ALBUM_COLUMNS,
        *_ARTIST_COLUMNS,
    )


def catalog_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the markets, tracks and artists of each run."""
    tracks = catalog_runs.get_run_tracks(_stage_run_responses(spark, data_dir))
    return catalog_runs.summarise_runs(_read_payloads(spark, data_dir), tracks)


def artist_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist table after upserting all artist snapshots."""
    warehouse = Warehouse(spark, data_dir)
    before = warehouse.read(ARTISTS)
    changes = loads.load_artists(warehouse).changes
    after = _with_record_counts(
        _with_stored_id(warehouse.read(ARTISTS), before), changes
    )
    return after.withColumn("genres", parse_json("genres", "array<string>")).select(
        "normalized_name",
        "stored_id",
        "spotify_id",
        "name",
        "followers",
        "popularity",
        "genres",
        "image_url",
        "records",
    )


def track_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track table after upserting all fetched tracks by known artists."""
    warehouse = Warehouse(spark, data_dir)
    before = warehouse.read(TRACKS)
    changes = loads.load_tracks(warehouse)
    after = _with_record_counts(
        _with_stored_id(warehouse.read(TRACKS), before), changes
    )
    return after.select(
        "spotify_id",
        "stored_id",
        "name",
        "normalized_name",
        "artist_id",
        *_STORED_TRACK_COLUMNS,
        "preview_url",
        "records",
    )


def audio_features_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table after replacing each track's row with its latest fetched features."""
    warehouse = Warehouse(spark, data_dir)
    actions = loads.load_audio_features(warehouse).select("track_id", "action")
    after = warehouse.read(AUDIO_FEATURES).select("track_id", *AUDIO_FEATURE_COLUMNS)
    return after.join(actions, "track_id", "left").fillna({"action": "kept"})


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all runs and return every track with its artist and audio features."""
    warehouse = Warehouse(spark, data_dir)
    before = warehouse.read(TRACKS)
    loads.ingest_catalog(warehouse)
    artists = warehouse.read(ARTISTS).selectExpr(
        "id as artist_id",
        "normalized_name as artist_key",
        "name as artist_name",
        "followers as artist_followers",
    )
    features = warehouse.read(AUDIO_FEATURES).selectExpr(
        "track_id as id", "true as has_features", "danceability", "tempo"
    )
    tracks = (
        _with_stored_id(warehouse.read(TRACKS), before)
        .join(features, "id", "left")
        .fillna({"has_features": False})
    )
    return lookup_join(tracks, artists, ["artist_id"]).select(
        "spotify_id",
        "stored_id",
        "name",
        "normalized_name",
        *_STORED_TRACK_COLUMNS,
        *artists.columns[1:],
        *features.columns[1:],
    )


def catalog_setup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any missing catalogue tables, then return row counts and summary statistics."""
    return set_up_catalog(Warehouse(spark, data_dir))

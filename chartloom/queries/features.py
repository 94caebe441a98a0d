"""Queries for engineered features, social momentum and hit labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartloom import schemas
from chartloom.jobs import derived_tables
from chartloom.plans import features, social
from chartloom.plans.competition import release_competition
from chartloom.queries import REPORT_DATE
from chartloom.sources.warehouse import Warehouse


def _read_tables(
    spark: SparkSession, data_dir: str, *tables: schemas.Table
) -> list[DataFrame]:
    return list(map(Warehouse(spark, data_dir).read, tables))


def engineered_features_build(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the full feature table for each track's label dates and for `as_of`."""
    warehouse = Warehouse(spark, data_dir)
    derived_tables.build_features(warehouse, as_of)
    return warehouse.read(schemas.ENGINEERED_FEATURES).drop("id", "created_at")


def release_timing_features(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each track's age and release calendar features on its label dates and `as_of`."""
    dates = features.feature_dates(
        *_read_tables(spark, data_dir, schemas.TRACKS, schemas.POPULARITY_LABELS), as_of
    )
    return features.with_timing_features(dates).drop("artist_id", "release_date")


def artist_features(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the follower count, genre diversity and past hits of each track's artist."""
    tracks, artists, labels = _read_tables(
        spark, data_dir, schemas.TRACKS, schemas.ARTISTS, schemas.POPULARITY_LABELS
    )
    feature_rows = features.with_artist_features(
        features.feature_dates(tracks, labels, as_of), tracks, artists, labels
    )
    return feature_rows.select(
        *features.FEATURE_KEY,
        "artist_follower_count",
        "artist_past_hits",
        "artist_genre_diversity",
    )


def audio_combination_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two composite audio features and a tempo category for each track."""
    return features.audio_combinations(
        *_read_tables(spark, data_dir, schemas.AUDIO_FEATURES)
    )


def release_competition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count competing releases in the same genres during each track's release week."""
    return release_competition(
        *_read_tables(spark, data_dir, schemas.TRACKS, schemas.ARTISTS)
    )


def social_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view growth between successive collection dates per track and platform."""
    growth = social.with_growth(
        social.daily_metrics(*_read_tables(spark, data_dir, schemas.SOCIAL_READINGS))
    )
    return growth.select(
        *schemas.SOCIAL_METRICS.key,
        "view_count",
        "previous_date",
        "view_gain",
        "growth_rate",
    )


def social_buzz_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's tracks by social buzz across all platforms."""
    readings, tracks = _read_tables(
        spark, data_dir, schemas.SOCIAL_READINGS, schemas.TRACKS
    )
    return social.buzz_ranking(social.daily_metrics(readings), tracks)


def hit_labels(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Label charted tracks as hits or non-hits based on first-week streams."""
    return derived_tables.label_hits(Warehouse(spark, data_dir), as_of)

"""Build model inputs from the catalogue and assign train, validation and test splits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from chartloom.operators.keyed import first_by_key, last_by_key, lookup_join
from chartloom.schemas import MODEL_INPUT_COLUMNS
from chartloom.settings import DEFAULTS, Settings

_LABEL_COLUMNS = ["label_date", "is_hit", "popularity_score", "streams_first_week"]
_SPLIT_BUCKETS = 1_000_000


def build_track_profiles(
    tracks: DataFrame, artists: DataFrame, audio: DataFrame
) -> DataFrame:
    """Inner join each track to its artist and its latest audio features."""
    track_df = tracks.selectExpr(
        "id as track_id",
        "spotify_id",
        "name as track_name",
        "popularity as spotify_popularity",
        "release_date",
        "duration_ms",
        "explicit",
        "created_at",
        "artist_id",
    )
    artist_df = artists.selectExpr(
        "id as artist_id",
        "name as artist_name",
        "followers as artist_followers",
        "popularity as artist_popularity",
        "genres as artist_genres",
    )
    latest_audio = last_by_key(audio.drop("created_at"), ["track_id"], ["id"]).drop(
        "id"
    )
    return (
        lookup_join(track_df, artist_df, ["artist_id"], "inner")
        .drop("artist_id")
        .join(latest_audio, "track_id")
    )


def get_latest_inputs(profiles: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` model input rows: one per label, or one per unlabelled track."""
    newest_first = desc_nulls_last("created_at"), "track_id"
    latest_profiles = profiles.orderBy(*newest_first).limit(limit)
    inputs = latest_profiles.join(
        labels.select("track_id", *_LABEL_COLUMNS), "track_id", "left"
    )
    return (
        inputs.orderBy(*newest_first, "label_date")
        .limit(limit)
        .select(*MODEL_INPUT_COLUMNS)
    )


def _release_age_condition(date_sql: str, settings: Settings) -> str:
    age_range = (
        f"{settings.min_days_since_release} and {settings.max_days_since_release}"
    )
    return f"(datediff({date_sql}, release_date) between {age_range})"


def _filter_by_release_age(
    df: DataFrame, date_sql: str, settings: Settings
) -> DataFrame:
    recent = df.filter(_release_age_condition(date_sql, settings))
    return recent.selectExpr(
        "*", f"bigint(datediff({date_sql}, release_date)) as days_since_release"
    )


def new_release_condition(as_of: date, settings: Settings = DEFAULTS) -> str:
    """Return the SQL predicate that `new_releases` filters on."""
    return _release_age_condition(f"date '{as_of}'", settings)


def new_releases(
    profiles: DataFrame, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return tracks whose release age on `as_of` is in the range used for training examples."""
    return _filter_by_release_age(profiles, f"date '{as_of}'", settings)


def build_training_examples(
    profiles: DataFrame, labels: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each track to its earliest label in the release age range and assign its `split`.

    Splits use a seeded hash of the track id, so assignments do not depend on row order or
    cluster size, and stay stable as tracks are added.
    """
    labelled = _filter_by_release_age(
        profiles.join(labels.select("track_id", "id", *_LABEL_COLUMNS), "track_id"),
        "label_date",
        settings,
    )
    examples = first_by_key(labelled, ["track_id"], ["label_date", "id"])
    split_hash = f"pmod(xxhash64({settings.seed}L, track_id), {_SPLIT_BUCKETS}) / {_SPLIT_BUCKETS}"
    holdout_share = (
        settings.test_share + (1 - settings.test_share) * settings.validation_share
    )
    return examples.selectExpr(
        *MODEL_INPUT_COLUMNS,
        "days_since_release",
        f"""case when {split_hash} < {settings.test_share} then 'test'
                 when {split_hash} < {holdout_share} then 'validation' else 'train' end as split""",
    )

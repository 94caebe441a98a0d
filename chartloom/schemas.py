"""Explicit schemas for all tables. The library never uses schema inference."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints.

    `key` is the upsert key. `unique` and `foreign_keys` cannot be enforced on files, so they
    are checked by audits. `provenance` columns are stored alongside the data columns and
    identify each row's source record, which makes loads restartable. A `landed` table
    continually receives new files; other tables are delivered once and then modified by jobs.
    If `dated_by` is set, the table is partitioned by day on that column; an upsert never
    changes a row's date partition.
    """

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    defaults: dict[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ("id",)
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: dict[str, Table] = field(default_factory=dict)
    provenance: dict[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    dated_by: str | None = None
    landed: bool = False

    def layout(self, provenance: bool = False) -> dict[str, str]:
        """Return a mapping of column names to types, optionally including provenance columns."""
        return self.columns | self.provenance if provenance else self.columns

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of `df` to match the table's storage schema.

        Missing columns are filled with their default, or null. A null in a required column
        raises an error when an action evaluates it.
        """
        input_columns = set(df.columns)
        select_exprs = []
        for name, data_type in self.layout(provenance=True).items():
            expr = (
                f"`{name}`"
                if name in input_columns
                else self.defaults.get(name, "null")
            )
            expr = f"cast({expr} as {data_type})"
            if name in self.required:
                expr = f"coalesce({expr}, raise_error('{self.name}.{name} must not be null'))"
            select_exprs.append(f"{expr} as `{name}`")
        return df.selectExpr(*select_exprs)


def ddl(schema: dict[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def empty_dataframe(spark: SparkSession, schema: dict[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    null_exprs = (
        f"cast(null as {data_type}) as `{name}`" for name, data_type in schema.items()
    )
    return spark.range(0).filter("false").selectExpr(*null_exprs)


TEXT = "string"
INT = "bigint"
REAL = "double"
FLAG = "boolean"
DATE = "date"
TIME = "timestamp_ntz"

_PROVENANCE_COLUMNS = {"response_id": INT, "entry_no": INT}


def _build_payload_table(name: str, columns: dict[str, str]) -> Table:
    required = tuple(
        column for column in columns if column not in ("http_status", "body")
    )
    return Table(name, columns, required=required, key=("response_id",), landed=True)


_RUN_COLUMNS = {"response_id": INT, "run_id": INT}
_REQUEST_COLUMNS = {"endpoint": TEXT, "request_arg": TEXT}
_RESPONSE_COLUMNS = {
    "fetched_at": TIME,
    "landed_at": TIME,
    "http_status": INT,
    "body": TEXT,
}

CHART_PAYLOADS = _build_payload_table(
    "chart_payloads",
    {
        **_RUN_COLUMNS,
        "collector": TEXT,
        **_REQUEST_COLUMNS,
        "request_limit": INT,
        **_RESPONSE_COLUMNS,
    },
)
VIDEO_PAYLOADS = _build_payload_table(
    "video_payloads",
    {**_RUN_COLUMNS, "collector": TEXT, **_REQUEST_COLUMNS, **_RESPONSE_COLUMNS},
)
CATALOG_PAYLOADS = _build_payload_table(
    "catalog_payloads", {**_RUN_COLUMNS, **_REQUEST_COLUMNS, **_RESPONSE_COLUMNS}
)

PAYLOAD_TABLES = (CHART_PAYLOADS, VIDEO_PAYLOADS, CATALOG_PAYLOADS)

QUARANTINE_TABLES = {
    table: Table(
        f"quarantine/{table.name}", table.columns | {"verdict": TEXT}, key=table.key
    )
    for table in PAYLOAD_TABLES
}

CHART_DATA = Table(
    "chart_data",
    {
        "id": INT,
        "track_name": TEXT,
        "artist_name": TEXT,
        "position": INT,
        "chart_name": TEXT,
        "chart_date": TEXT,
        "additional_info": TEXT,
        "created_at": TIME,
    },
    required=("id", "track_name", "artist_name"),
    provenance=_PROVENANCE_COLUMNS,
    dated_by="chart_date",
)

YOUTUBE_VIDEOS = Table(
    "youtube_videos",
    {
        "id": INT,
        "video_id": TEXT,
        "title": TEXT,
        "channel_title": TEXT,
        "channel_id": TEXT,
        "published_at": TEXT,
        "view_count": INT,
        "like_count": INT,
        "comment_count": INT,
        "subscriber_count": INT,
        "duration": TEXT,
        "description": TEXT,
        "tags": TEXT,
        "category_id": TEXT,
        "thumbnail_url": TEXT,
        "collected_at": TIME,
    },
    required=("id", "video_id", "title"),
    defaults=dict.fromkeys(
        ("view_count", "like_count", "comment_count", "subscriber_count"), "0"
    ),
    key=("video_id",),
    unique=(("video_id",),),
    provenance=_PROVENANCE_COLUMNS,
)

YOUTUBE_TRENDING = Table(
    "youtube_trending",
    {
        "id": INT,
        "video_id": TEXT,
        "position": INT,
        "trending_date": TEXT,
        "region_code": TEXT,
        "category": TEXT,
        "created_at": TIME,
    },
    required=("id",),
    provenance={"response_id": INT},
)

YOUTUBE_SEARCH_RESULTS = Table(
    "youtube_search_results",
    {
        "id": INT,
        "video_id": TEXT,
        "search_query": TEXT,
        "position": INT,
        "relevance_score": REAL,
        "search_date": TEXT,
        "created_at": TIME,
    },
    required=("id",),
    provenance={"response_id": INT},
)

CLEANED_MUSIC_DATA = Table(
    "cleaned_music_data",
    {
        "source": TEXT,
        "source_id": INT,
        "track_name": TEXT,
        "artist_name": TEXT,
        "chart_name": TEXT,
        "chart_position": INT,
        "chart_date": TEXT,
        "view_count": INT,
        "like_count": INT,
        "duration_seconds": INT,
        "original_title": TEXT,
        "original_artist": TEXT,
    },
    key=("source", "source_id"),
)

DATASET_CHANGES = Table(
    "dataset_changes",
    {"change": TEXT, **CLEANED_MUSIC_DATA.columns},
    key=CLEANED_MUSIC_DATA.key,
)

ARTISTS = Table(
    "artists",
    {
        "id": INT,
        "spotify_id": TEXT,
        "name": TEXT,
        "normalized_name": TEXT,
        "followers": INT,
        "popularity": INT,
        "genres": TEXT,
        "image_url": TEXT,
        "external_urls": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
    },
    required=("id", "name", "normalized_name"),
    defaults={"followers": "0", "popularity": "0"},
    unique=(("spotify_id",), ("normalized_name",)),
)

TRACKS = Table(
    "tracks",
    {
        "id": INT,
        "spotify_id": TEXT,
        "name": TEXT,
        "normalized_name": TEXT,
        "artist_id": INT,
        "album_name": TEXT,
        "release_date": DATE,
        "duration_ms": INT,
        "explicit": FLAG,
        "popularity": INT,
        "preview_url": TEXT,
        "external_urls": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
    },
    required=("id", "spotify_id", "name", "normalized_name", "artist_id"),
    defaults={"explicit": "false", "popularity": "0"},
    unique=(("spotify_id",),),
    foreign_keys={"artist_id": ARTISTS},
)

_TRACK_FOREIGN_KEY = {"track_id": TRACKS}

AUDIO_FEATURE_COLUMNS = {
    "danceability": REAL,
    "energy": REAL,
    "key_signature": INT,
    "loudness": REAL,
    "mode": INT,
    "speechiness": REAL,
    "acousticness": REAL,
    "instrumentalness": REAL,
    "liveness": REAL,
    "valence": REAL,
    "tempo": REAL,
    "time_signature": INT,
}

AUDIO_FEATURES = Table(
    "audio_features",
    {"id": INT, "track_id": INT, **AUDIO_FEATURE_COLUMNS, "created_at": TIME},
    required=("id", "track_id"),
    key=("track_id",),
    unique=(("track_id",),),
    foreign_keys=_TRACK_FOREIGN_KEY,
)

CHART_ENTRIES = Table(
    "chart_entries",
    {
        "id": INT,
        "track_id": INT,
        "chart_name": TEXT,
        "position": INT,
        "chart_date": DATE,
        "region_code": TEXT,
        "chart_type": TEXT,
        "streams": INT,
        "created_at": TIME,
    },
    required=("id", "track_id", "chart_name", "position", "chart_date"),
    unique=(("track_id", "chart_name", "chart_date", "region_code"),),
    foreign_keys=_TRACK_FOREIGN_KEY,
)

SOCIAL_COUNT_COLUMNS = (
    "view_count",
    "like_count",
    "comment_count",
    "share_count",
    "video_count",
)
_SOCIAL_DAILY_KEY = ("track_id", "platform", "collected_date")
_SOCIAL_COLUMNS = {
    "track_id": INT,
    "platform": TEXT,
    "platform_track_id": TEXT,
    **dict.fromkeys(SOCIAL_COUNT_COLUMNS, INT),
    "engagement_rate": REAL,
    "collected_date": DATE,
    "additional_data": TEXT,
    "created_at": TIME,
}

SOCIAL_READINGS = Table(
    "social_readings",
    {"reading_id": INT, **_SOCIAL_COLUMNS},
    required=("reading_id", *_SOCIAL_DAILY_KEY, "created_at"),
    key=("reading_id",),
    unique=(_SOCIAL_DAILY_KEY,),
    foreign_keys=_TRACK_FOREIGN_KEY,
    dated_by="collected_date",
    landed=True,
)

SOCIAL_METRICS = Table(
    "social_metrics",
    {"id": INT, **_SOCIAL_COLUMNS},
    required=("id", *_SOCIAL_DAILY_KEY),
    defaults=dict.fromkeys(SOCIAL_COUNT_COLUMNS, "0"),
    key=_SOCIAL_DAILY_KEY,
    unique=(_SOCIAL_DAILY_KEY,),
    foreign_keys=_TRACK_FOREIGN_KEY,
    provenance={"reading_id": INT},
    dated_by="collected_date",
)

POPULARITY_LABELS = Table(
    "popularity_labels",
    {
        "id": INT,
        "track_id": INT,
        "label_date": DATE,
        "is_hit": FLAG,
        "popularity_score": REAL,
        "streams_first_week": INT,
        "streams_first_month": INT,
        "peak_chart_position": INT,
        "chart_weeks": INT,
        "label_criteria": TEXT,
        "created_at": TIME,
    },
    required=("id", "track_id", "label_date", "is_hit"),
    key=("track_id", "label_date"),
    unique=(("track_id", "label_date"),),
    foreign_keys=_TRACK_FOREIGN_KEY,
)

PREDICTIONS = Table(
    "predictions",
    {
        "id": INT,
        "track_id": INT,
        "model_name": TEXT,
        "model_version": TEXT,
        "prediction_date": DATE,
        "predicted_probability": REAL,
        "predicted_value": REAL,
        "confidence_score": REAL,
        "feature_importances": TEXT,
        "actual_outcome": FLAG,
        "created_at": TIME,
    },
    required=("id", "track_id", "model_name", "model_version", "prediction_date"),
    foreign_keys=_TRACK_FOREIGN_KEY,
    dated_by="prediction_date",
)

ENGINEERED_FEATURES = Table(
    "engineered_features",
    {
        "id": INT,
        "track_id": INT,
        "feature_date": DATE,
        "days_since_release": INT,
        "release_day_of_week": INT,
        "release_month": INT,
        "artist_follower_count": INT,
        "artist_past_hits": INT,
        "artist_genre_diversity": REAL,
        "tiktok_growth_rate": REAL,
        "youtube_growth_rate": REAL,
        "social_buzz_score": REAL,
        "energy_valence_ratio": REAL,
        "danceability_energy_product": REAL,
        "tempo_category": TEXT,
        "same_genre_releases_week": INT,
        "artist_competition_score": REAL,
        "created_at": TIME,
    },
    required=("id", "track_id", "feature_date"),
    key=("track_id", "feature_date"),
    unique=(("track_id", "feature_date"),),
    foreign_keys=_TRACK_FOREIGN_KEY,
)

MODEL_EXPERIMENTS = Table(
    "model_experiments",
    {
        "id": INT,
        "experiment_name": TEXT,
        "model_type": TEXT,
        "features_used": TEXT,
        "hyperparameters": TEXT,
        "train_start_date": DATE,
        "train_end_date": DATE,
        "auc_score": REAL,
        "precision": REAL,
        "recall": REAL,
        "f1_score": REAL,
        "rmse": REAL,
        "model_file_path": TEXT,
        "created_at": TIME,
    },
    required=("id", "experiment_name", "model_type"),
    key=("experiment_name",),
    unique=(("experiment_name",),),
)

LINKED_CHART_ENTRIES = replace(CHART_ENTRIES, name="linked_chart_entries")
HIT_LABELS = replace(POPULARITY_LABELS, name="hit_labels")

MODEL_INPUT_COLUMNS = {
    "track_id": INT,
    "spotify_id": TEXT,
    "track_name": TEXT,
    "spotify_popularity": INT,
    "release_date": DATE,
    "duration_ms": INT,
    "explicit": FLAG,
    "artist_name": TEXT,
    "artist_followers": INT,
    "artist_popularity": INT,
    "artist_genres": TEXT,
    **AUDIO_FEATURE_COLUMNS,
    "label_date": DATE,
    "is_hit": FLAG,
    "popularity_score": REAL,
    "streams_first_week": INT,
}

TRAINING_EXAMPLES = Table(
    "training_examples",
    {**MODEL_INPUT_COLUMNS, "days_since_release": INT, "split": TEXT},
    key=("track_id",),
    partition_by=("split",),
)

COLLECTION_LOG = Table(
    "collection_log",
    {
        "collection_date": DATE,
        "chart_records": INT,
        "video_records": INT,
        "total_records": INT,
        "failure": TEXT,
    },
    key=("collection_date",),
)

UNREADABLE_FILES = Table(
    "unreadable_files",
    {"source_table": TEXT, "path": TEXT, "failure": TEXT},
    key=("path",),
)

RUN_CHANGE_COLUMNS = (
    "tracks_added",
    "tracks_updated",
    "artists_added",
    "features_written",
)
CATALOG_SIZE_COLUMNS = (
    "artists_count",
    "tracks_count",
    "audio_features_count",
    "high_popularity_tracks",
)

CATALOG_RUN_CHANGES = Table(
    "catalog_run_changes",
    {
        "run_id": INT,
        "collection_time": TIME,
        **dict.fromkeys(RUN_CHANGE_COLUMNS + CATALOG_SIZE_COLUMNS, INT),
    },
    key=("run_id",),
)

# Per-run landing watermark: the latest landed_at and the row count, including duplicates.
LANDING_WATERMARK_COLUMNS = {"landed_until": TIME, "landed_rows": INT}

CATALOG_LANDINGS = Table(
    "catalog_landings",
    {"run_id": INT, "collection_time": TIME, **LANDING_WATERMARK_COLUMNS},
    key=("run_id",),
)

CATALOG_RUNS = Table(
    "catalog_runs",
    {
        "run_id": INT,
        "collection_time": TIME,
        "regions_processed": INT,
        "tracks_collected": INT,
        "artists_collected": INT,
    },
    key=("run_id",),
    provenance={**LANDING_WATERMARK_COLUMNS, "responses": INT},
)

CATALOG_LATE_RESPONSES = Table(
    "catalog_late_responses",
    {**_RUN_COLUMNS, "endpoint": TEXT, "landed_at": TIME},
    key=("response_id",),
)

LATE_IMPACT_COLUMNS = ("tracks_gained", "tracks_lost", "tracks_changed")

CATALOG_LATE_RUNS = Table(
    "catalog_late_runs",
    {
        **dict.fromkeys(
            ("run_id", "responses", "late_responses", *LATE_IMPACT_COLUMNS), INT
        ),
        "needs_reload": FLAG,
    },
    key=("run_id",),
    provenance={"landed_rows": INT},
)

LATEST_VIDEO_DETAILS = Table(
    "latest_video_details",
    {
        "video_id": TEXT,
        "title": TEXT,
        "channel_title": TEXT,
        "duration": TEXT,
        "view_count": INT,
        "like_count": INT,
        "comment_count": INT,
        "first_seen": TIME,
        "last_seen": TIME,
        "sightings": INT,
    },
    key=("video_id",),
)

_INTERVAL_COLUMNS = {"window_start": TIME, "platform": TEXT}

SOCIAL_INTERVAL_TRACKS = Table(
    "social_interval_tracks",
    {
        **_INTERVAL_COLUMNS,
        "track_id": INT,
        "readings": INT,
        "view_count": INT,
        "like_count": INT,
    },
    key=(*_INTERVAL_COLUMNS, "track_id"),
    dated_by="window_start",
)

SOCIAL_INTERVALS = Table(
    "social_intervals",
    {
        **_INTERVAL_COLUMNS,
        "readings": INT,
        "tracks": INT,
        "total_views": INT,
        "total_likes": INT,
    },
    key=tuple(_INTERVAL_COLUMNS),
)

INPUT_TABLES = (
    *PAYLOAD_TABLES,
    CHART_DATA,
    YOUTUBE_VIDEOS,
    ARTISTS,
    TRACKS,
    AUDIO_FEATURES,
    CHART_ENTRIES,
    SOCIAL_READINGS,
    POPULARITY_LABELS,
    PREDICTIONS,
)

CATALOG_TABLES = (
    ARTISTS,
    TRACKS,
    AUDIO_FEATURES,
    CHART_ENTRIES,
    SOCIAL_READINGS,
    SOCIAL_METRICS,
    POPULARITY_LABELS,
    PREDICTIONS,
    ENGINEERED_FEATURES,
    MODEL_EXPERIMENTS,
)

ALL_TABLES = (
    *INPUT_TABLES,
    *QUARANTINE_TABLES.values(),
    YOUTUBE_TRENDING,
    YOUTUBE_SEARCH_RESULTS,
    CLEANED_MUSIC_DATA,
    DATASET_CHANGES,
    SOCIAL_METRICS,
    ENGINEERED_FEATURES,
    MODEL_EXPERIMENTS,
    LINKED_CHART_ENTRIES,
    HIT_LABELS,
    TRAINING_EXAMPLES,
    COLLECTION_LOG,
    UNREADABLE_FILES,
    CATALOG_LANDINGS,
    CATALOG_RUNS,
    CATALOG_RUN_CHANGES,
    CATALOG_LATE_RESPONSES,
    CATALOG_LATE_RUNS,
    LATEST_VIDEO_DETAILS,
    SOCIAL_INTERVAL_TRACKS,
    SOCIAL_INTERVALS,
)

"""Upserts into the artist, track and audio feature tables.

Each upsert is set-based but equivalent to applying its records sequentially in `seq` order.
The functions return only the changed rows, in the table's schema plus `records`, the number
of records applied to the row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, least

from chartloom.functions.parsing import parse_release_date
from chartloom.functions.text import match_key
from chartloom.operators.keyed import last_by_key, lookup_join, union_all
from chartloom.operators.ordering import fill_missing_ids, number_rows
from chartloom.operators.staging import stage, stage_with_count, stage_with_metrics
from chartloom.schemas import AUDIO_FEATURE_COLUMNS
from chartloom.session import register_module_by_value

register_module_by_value(__name__)

CREDITS_PER_TASK = 20_000

_IDENTITY_COLUMNS = ["spotify_id", "normalized_name"]
_CREDIT_KEY = ["spotify_id", "name"]


class ArtistUpsert(NamedTuple):
    """The changed artist rows, and the `artist_id` of each (spotify_id, name) in the records."""

    changes: DataFrame
    artist_ids: DataFrame


def with_oldest_artist_id(credits: DataFrame, artists: DataFrame) -> DataFrame:
    """Add `artist_id`: the lowest id of an artist with the same Spotify id or normalised name.

    Uses two equi-joins, since a single join with an OR condition would compare every pair.
    """
    for column in _IDENTITY_COLUMNS:
        grouped_artists = artists.filter(f"{column} is not null").groupBy(column)
        credits = lookup_join(
            credits, grouped_artists.agg(expr(f"min(id) as by_{column}")), [column]
        )
    match_columns = [f"by_{column}" for column in _IDENTITY_COLUMNS]
    return credits.withColumn("artist_id", least(*match_columns)).drop(*match_columns)


def _filter_new_artist_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    used_keys: set[tuple[str, str]] = set()

    def register_if_new(credit: dict) -> bool:
        identity_keys = {pair for pair in credit.items() if pair[1] is not None}
        if is_new := used_keys.isdisjoint(identity_keys):
            used_keys.update(identity_keys)
        return is_new

    for batch in batches:
        mask = map(register_if_new, batch.select(_IDENTITY_COLUMNS).to_pylist())
        yield batch.filter(pa.array(mask, pa.bool_()))


def _select_new_artists(
    unmatched: DataFrame, unmatched_count: int, max_task_rows: int
) -> DataFrame:
    """Return the credits to insert: those sharing no identity key with an earlier new artist.

    A credit that is the earliest for both its Spotify id and its normalised name must be a new
    artist, and any other credit sharing either key cannot be. Only chains of renames and name
    collisions leave credits unresolved. Once these are known to fit in one task, they are
    processed sequentially.
    """
    new_artist_dfs = []
    while unmatched_count > max_task_rows:
        ranked = with_oldest_artist_id(
            unmatched, unmatched.selectExpr(*_IDENTITY_COLUMNS, "first_seq as id")
        )
        new_artist_dfs.append(
            stage(ranked.filter("first_seq = artist_id").drop("artist_id"))
        )
        for column in _IDENTITY_COLUMNS:
            unmatched = lookup_join(
                unmatched,
                new_artist_dfs[-1].select(column).dropna(),
                [column],
                "left_anti",
            )
        unmatched, unmatched_count = stage_with_count(unmatched)
    sorted_credits = unmatched.coalesce(1).sortWithinPartitions("first_seq")
    return union_all(
        [
            *new_artist_dfs,
            sorted_credits.mapInArrow(_filter_new_artist_batches, unmatched.schema),
        ]
    )


def upsert_artists(
    records: DataFrame,
    artists: DataFrame,
    first_id: int,
    max_task_rows: int = CREDITS_PER_TASK,
) -> ArtistUpsert:
    """Upsert artist records, matching on Spotify id or normalised name.

    A record updates its oldest match, stored or inserted earlier, and is inserted if it has none.
    A row's Spotify id and normalised name never change. `records` has the columns seq, fetched_at,
    spotify_id, name, followers, popularity, genres (an array), image_url and external_urls.
    """
    incoming = records.selectExpr(
        *_CREDIT_KEY,
        "seq",
        "coalesce(followers, 0) as followers",
        "coalesce(popularity, 0) as popularity",
        "coalesce(to_json(genres), '[]') as genres",
        "image_url",
        "coalesce(external_urls, '{}') as external_urls",
        "fetched_at as updated_at",
    )
    credits = last_by_key(
        incoming,
        _CREDIT_KEY,
        ["seq"],
        applied="count(1)",
        first_seq="min(seq)",
        created_at="min_by(updated_at, seq)",
    )
    credits, metrics = stage_with_metrics(
        with_oldest_artist_id(
            credits.withColumn("normalized_name", match_key("name")), artists
        ),
        unknown="count_if(artist_id is null)",
    )

    immutable_fields = artists.select("id", *_IDENTITY_COLUMNS, "created_at")
    if unmatched_count := metrics["unknown"]:
        unmatched = credits.filter("artist_id is null")
        new_artists = _select_new_artists(
            unmatched.select(*_IDENTITY_COLUMNS, "first_seq", "created_at"),
            unmatched_count,
            max_task_rows,
        )
        inserts = stage(
            number_rows(
                new_artists, ["first_seq"], "id", first_id, unmatched_count
            ).drop("first_seq")
        )
        credits = credits.filter("artist_id is not null").union(
            with_oldest_artist_id(unmatched, inserts)
        )
        immutable_fields = immutable_fields.unionByName(inserts)

    updates = credits.withColumnRenamed("artist_id", "id").drop(
        *_IDENTITY_COLUMNS, "created_at"
    )
    latest = last_by_key(updates, ["id"], ["seq"], records="sum(applied)")
    changes = immutable_fields.join(latest, "id").drop("seq", "first_seq", "applied")
    return ArtistUpsert(changes, credits.select(*_CREDIT_KEY, "artist_id"))


def known_artist_ids(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the `artist_id` of each (spotify_id, name) credit in `tracks` that has a match."""
    credits = (
        tracks.select("artist_spotify_id", "artist_name").toDF(*_CREDIT_KEY).distinct()
    )
    matched = with_oldest_artist_id(
        credits.withColumn("normalized_name", match_key("name")), artists
    )
    return matched.filter("artist_id is not null").drop("normalized_name")


def upsert_tracks(
    records: DataFrame, artist_ids: DataFrame, tracks: DataFrame, first_id: int
) -> DataFrame:
    """Upsert flattened tracks by Spotify id, skipping those whose credit is not in `artist_ids`.

    The latest record supplies the values. A track's artist and normalised name come from its
    stored row, or else from its first record, and never change.
    """
    credit_key = ["artist_spotify_id", "artist_name"]
    incoming = lookup_join(
        records, artist_ids.toDF(*credit_key, "artist_id"), credit_key, "inner"
    ).selectExpr(
        "spotify_id",
        "seq",
        "artist_id",
        "name",
        "album_name",
        "release_date",
        "duration_ms",
        "coalesce(explicit, false) as explicit",
        "coalesce(popularity, 0) as popularity",
        "preview_url",
        "coalesce(external_urls, '{}') as external_urls",
        "fetched_at as updated_at",
    )
    latest = last_by_key(
        incoming,
        ["spotify_id"],
        ["seq"],
        records="count(1)",
        opening="min_by(struct(artist_id, name, updated_at), seq)",
    )
    stored = tracks.selectExpr(
        "spotify_id", "id", "struct(artist_id, normalized_name, created_at) as stored"
    )
    changes = latest.join(stored, "spotify_id", "left").withColumns(
        {
            "artist_id": coalesce("stored.artist_id", "opening.artist_id"),
            "normalized_name": coalesce(
                "stored.normalized_name", match_key("opening.name")
            ),
            "release_date": parse_release_date("release_date"),
            "created_at": expr("if(id is null, opening.updated_at, stored.created_at)"),
        }
    )
    return fill_missing_ids(
        changes.drop("seq", "stored", "opening"), ["created_at", "spotify_id"], first_id
    )


def replace_audio_features(
    records: DataFrame, features: DataFrame, first_id: int
) -> DataFrame:
    """Return each track's latest record from `records` (track_id, seq, fetched_at and features).

    `action` is "added" for a new row, or "replaced" for an existing one, which keeps its id.
    """
    incoming = records.selectExpr(
        "track_id", "seq", *AUDIO_FEATURE_COLUMNS, "fetched_at as created_at"
    )
    latest = last_by_key(incoming, ["track_id"], ["seq"], records="count(1)").drop(
        "seq"
    )
    stored = features.groupBy("track_id").agg(expr("min(id) as id"))
    changes = latest.join(stored, "track_id", "left").selectExpr(
        "*", "if(id is null, 'added', 'replaced') as action"
    )
    return fill_missing_ids(changes, ["track_id"], first_id)

"""Extract tracks, artists and audio features from catalogue service responses.

Every `responses` argument is the output of `parse_catalog_responses`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartloom.operators.keyed import lookup_join
from chartloom.schemas import AUDIO_FEATURE_COLUMNS
from chartloom.sources.responses import (
    FETCH_ORDER,
    REQUEST_KEY,
    select_response_per_request,
    parse,
    usable,
)

ITEM_ORDER = (*FETCH_ORDER, "item_no")

# A field declared as a string retains its raw JSON, which is how external_urls is stored.
_TRACK_SCHEMA = """struct<
    id: string, name: string, popularity: bigint, duration_ms: bigint, explicit: boolean,
    preview_url: string, external_urls: string,
    album: struct<name: string, release_date: string, album_type: string>,
    artists: array<struct<id: string, name: string, external_urls: string>>>"""

_AUDIO_JSON_FIELDS = {
    name: "key" if name == "key_signature" else name for name in AUDIO_FEATURE_COLUMNS
}
_AUDIO_FIELDS_DDL = ", ".join(
    f"{json_field}: {AUDIO_FEATURE_COLUMNS[name]}"
    for name, json_field in _AUDIO_JSON_FIELDS.items()
)

RESPONSE_SCHEMAS = {
    "featured": "playlists struct<items: array<struct<id: string, name: string>>>",
    "playlist_tracks": f"items array<struct<track: {_TRACK_SCHEMA}>>",
    "popular_search": f"tracks struct<items: array<{_TRACK_SCHEMA}>>",
    "search": f"tracks struct<items: array<{_TRACK_SCHEMA}>>",
    "track": _TRACK_SCHEMA,
    "new_releases": "albums struct<items: array<struct<id: string>>>",
    "album_tracks": "items array<struct<id: string>>",
    "artist": """id string, name string, followers struct<total: bigint>, popularity bigint,
        genres array<string>, images array<struct<url: string>>, external_urls string""",
    "audio_features": f"audio_features array<struct<id: string, {_AUDIO_FIELDS_DDL}>>",
}

# Path to the track array in each endpoint's parsed response.
TRACK_ARRAY_PATHS = {
    "playlist_tracks": "playlist_tracks.items.track",
    "popular_search": "popular_search.tracks.items",
    "search": "search.tracks.items",
    "track": "array(track)",
}

_FLAT_TRACK_EXPR = """struct(
    place + 1L as item_no, t.id as spotify_id, t.name as name, t.popularity as popularity,
    t.duration_ms as duration_ms, t.explicit as explicit, t.preview_url as preview_url,
    t.album.name as album_name, t.album.release_date as release_date,
    t.album.album_type as album_type, t.external_urls as external_urls,
    get(t.artists, 0).id as artist_spotify_id, get(t.artists, 0).name as artist_name,
    get(t.artists, 0).external_urls as artist_urls)"""


def parse_catalog_responses(payloads: DataFrame) -> DataFrame:
    """Validate, parse and deduplicate the responses in `catalog_payloads`."""
    return parse(payloads, RESPONSE_SCHEMAS)


def extract_track_lists(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return usable responses with a `tracks` array of flattened tracks that have an ID and name."""
    cases = " ".join(
        f"when '{endpoint}' then {TRACK_ARRAY_PATHS[endpoint]}"
        for endpoint in endpoints
    )
    flat_tracks_expr = (
        f"transform(case endpoint {cases} end, (t, place) -> {_FLAT_TRACK_EXPR})"
    )
    valid_tracks_expr = (
        f"filter({flat_tracks_expr}, t -> t.spotify_id != '' and t.name is not null)"
    )
    return usable(responses, *endpoints).selectExpr(
        *REQUEST_KEY, *FETCH_ORDER, f"coalesce({valid_tracks_expr}, array()) as tracks"
    )


def extract_track_rows(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return one row per track from the given endpoints (default: all endpoints with tracks)."""
    track_lists = extract_track_lists(responses, *(endpoints or TRACK_ARRAY_PATHS))
    return track_lists.selectExpr(*REQUEST_KEY, *FETCH_ORDER, "inline(tracks)")


def with_artist_details(tracks: DataFrame, responses: DataFrame) -> DataFrame:
    """Enrich track rows with the primary artist's details fetched in the same run."""
    artist_details = select_response_per_request(
        usable(responses, "artist"), "artist"
    ).selectExpr(
        "run_id",
        "request_arg as artist_spotify_id",
        "artist.followers.total as followers",
        "artist.popularity as artist_popularity",
        "artist.genres as genres",
        "get(artist.images, 0).url as image_url",
    )
    return lookup_join(tracks, artist_details, ["run_id", "artist_spotify_id"])


def extract_artist_rows(responses: DataFrame) -> DataFrame:
    """Return one timestamped snapshot per usable artist response with a non-null artist name."""
    valid_artists = usable(responses, "artist").filter("artist.name is not null")
    return valid_artists.selectExpr(
        "response_id",
        "run_id",
        "fetched_at",
        "artist.id as spotify_id",
        "artist.name as name",
        "artist.followers.total as followers",
        "artist.popularity as popularity",
        "artist.genres as genres",
        "get(artist.images, 0).url as image_url",
        "artist.external_urls as external_urls",
    )


def extract_audio_feature_rows(responses: DataFrame) -> DataFrame:
    """Return the twelve audio features for each track in the audio features responses."""
    items = usable(responses, "audio_features").selectExpr(
        "*", "posexplode(audio_features.audio_features) as (place, item)"
    )
    return items.filter("item.id is not null").selectExpr(
        "response_id",
        "place + 1L as item_no",
        "run_id",
        "fetched_at",
        "item.id as spotify_id",
        *(
            f"item.{json_field} as {name}"
            for name, json_field in _AUDIO_JSON_FIELDS.items()
        ),
    )

"""Reconstruct the results of each catalogue collector run from its landed responses.

The collector follows links from one response to the next. Here each such step is a join to
the run's responses. The windows below are partitioned by run and market, so their size is
bounded by the lists in individual responses.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from chartloom.operators.keyed import first_by_key, last_by_key, lookup_join, union_all
from chartloom.operators.ordering import running_total
from chartloom.settings import DEFAULTS, Settings
from chartloom.sources import catalog
from chartloom.sources.responses import (
    REQUEST_KEY,
    select_response_per_request,
    build_date_range_predicate,
    usable,
)

# A featured playlist with one of these words in its name counts as a chart.
CHART_KEYWORDS = ("top", "hits", "popular", "viral", "trending", "charts")

# The order in which a run crawls its markets; any others follow alphabetically.
MARKET_ORDER = ("US", "GB", "CA", "AU", "DE", "FR", "JP")

_MARKET_ENDPOINTS = ("featured", "popular_search", "new_releases")
CRAWLED_ENDPOINTS = (*_MARKET_ENDPOINTS, "playlist_tracks", "album_tracks", "track")

_MARKET_PARTITION = "partition by run_id, region"
_OCCURRENCE_COLUMNS = (
    "run_id",
    "region",
    "track_no",
    "chart_source",
    "response_id",
    "fetched_at",
    "track.*",
)


def _market_list_requests(responses: DataFrame) -> DataFrame:
    """Return the ordered requests per run and market: chart playlists, then the popular search."""
    is_chart = f"lower(playlist.name) rlike '{'|'.join(CHART_KEYWORDS)}'"
    playlist_requests = f"""transform(
        filter(coalesce(items, array()), playlist -> {is_chart}),
        playlist -> struct('playlist_tracks' as endpoint, playlist.id as request_arg,
                           concat('Spotify Featured: ', playlist.name) as chart_source))"""
    search_request = """struct('popular_search' as endpoint, request_arg,
                       'Spotify Search Popular' as chart_source)"""
    requests = select_response_per_request(
        usable(responses, "featured"), "featured.playlists.items"
    ).selectExpr(
        "run_id",
        "request_arg as region",
        f"posexplode(array_append({playlist_requests}, {search_request})) as (list_no, list)",
    )
    return requests.select("run_id", "region", "list_no", "list.*")


def chart_tracks(responses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each market's first chart playlist tracks, padded to the limit with popular tracks.

    A market returns no rows if any request that the run needed for it has no usable response.
    """
    limit = settings.chart_tracks_per_market
    is_eligible = (
        f"endpoint = 'playlist_tracks' or track.popularity > {settings.high_popularity}"
    )
    track_lists = select_response_per_request(
        catalog.extract_track_lists(responses, "playlist_tracks", "popular_search"),
        expr(f"filter(tracks, track -> {is_eligible}) as tracks"),
    )
    preceding_window = f"{_MARKET_PARTITION} order by list_no rows between unbounded preceding and 1 preceding"
    is_response_missing = (
        f"tracks is null and (endpoint = 'popular_search' or before < {limit})"
    )
    return (
        lookup_join(_market_list_requests(responses), track_lists, REQUEST_KEY)
        .selectExpr(
            "*",
            f"coalesce(sum(array_size(tracks)) over ({preceding_window}), 0) as before",
        )
        .selectExpr(
            "*", f"bool_or({is_response_missing}) over ({_MARKET_PARTITION}) as failed"
        )
        .filter(f"not failed and before < {limit}")
        .selectExpr(
            "*",
            f"posexplode(slice(tracks, 1, int({limit} - before))) as (place, track)",
        )
        .selectExpr("*", "before + place + 1 as track_no")
        .select(*_OCCURRENCE_COLUMNS)
    )


def new_release_tracks(responses: DataFrame) -> DataFrame:
    """Explode each market's new albums into tracks with their full details.

    A market returns no rows if any of its album or track requests has no usable response.
    """
    albums = select_response_per_request(
        usable(responses, "new_releases"), "new_releases.albums.items"
    ).selectExpr(
        "run_id",
        "request_arg as region",
        "posexplode(items.id) as (album_no, album_id)",
    )
    album_track_ids = select_response_per_request(
        usable(responses, "album_tracks"), "album_tracks.items"
    ).selectExpr(
        "run_id", "request_arg as album_id", "coalesce(items.id, array()) as track_ids"
    )
    track_details = select_response_per_request(
        catalog.extract_track_lists(responses, "track"), "tracks"
    ).selectExpr(
        "run_id",
        "request_arg as track_id",
        "response_id",
        "fetched_at",
        "get(tracks, 0) as track",
    )
    album_tracks = lookup_join(
        albums, album_track_ids, ["run_id", "album_id"]
    ).selectExpr(
        "* except (track_ids)",
        "track_ids is null as no_album",
        "posexplode_outer(track_ids) as (place, track_id)",
    )
    is_response_missing = "no_album or (place is not null and response_id is null)"
    return (
        lookup_join(album_tracks, track_details, ["run_id", "track_id"])
        .selectExpr(
            "*",
            f"bool_or({is_response_missing}) over ({_MARKET_PARTITION}) as failed",
            f"count(track) over ({_MARKET_PARTITION} order by album_no, place) as track_no",
            "'Spotify New Releases' as chart_source",
        )
        .filter("not failed and track is not null")
        .select(*_OCCURRENCE_COLUMNS)
    )


def get_run_tracks(responses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each track's first occurrence per run; `visit` is the crawl order within the run."""
    market_no = f"coalesce(nullif(array_position(array{MARKET_ORDER}, region), 0), {len(MARKET_ORDER) + 1})"
    occurrences = union_all(
        tracks.selectExpr(
            "*",
            f"struct({market_no} as market_no, region, {step} as step, track_no) as visit",
        )
        for step, tracks in enumerate(
            (chart_tracks(responses, settings), new_release_tracks(responses))
        )
    )
    return first_by_key(occurrences, ["run_id", "spotify_id"], ["visit"])


def with_run_sequence(tracks: DataFrame) -> DataFrame:
    """Add `seq`, the 1-based row number within each run, to the output of `get_run_tracks`."""
    return running_total(tracks, ["run_id"], ["visit"], lit(1), "seq")


def tracks_to_load(responses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return `get_run_tracks` with artist details; `seq` orders the rows by run, oldest first."""
    tracks = catalog.with_artist_details(get_run_tracks(responses, settings), responses)
    run_starts = responses.groupBy("run_id").agg(expr("min(fetched_at) as started_at"))
    tracks_with_start = lookup_join(tracks, run_starts, ["run_id"], "inner")
    return tracks_with_start.selectExpr("*", "struct(started_at, run_id, visit) as seq")


def get_run_features(responses: DataFrame) -> DataFrame:
    """Return the latest audio features per run and track."""
    features = catalog.extract_audio_feature_rows(responses)
    return last_by_key(features, ["run_id", "spotify_id"], catalog.ITEM_ORDER)


def summarise_runs(payloads: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return each run's start time and its counts of attempted markets, tracks and artists.

    `tracks` is the output of `get_run_tracks`.
    """
    market = f"if(endpoint in {_MARKET_ENDPOINTS}, request_arg, null)"
    runs = payloads.groupBy("run_id").agg(
        expr("min(fetched_at) as collection_time"),
        expr(f"count(distinct {market}) as regions_processed"),
    )
    collected_counts = tracks.groupBy("run_id").agg(
        expr("count(artist_name) as tracks_collected"),
        expr("count(distinct nullif(artist_spotify_id, '')) as artists_collected"),
    )
    return runs.join(collected_counts, "run_id", "left").fillna(
        0, ["tracks_collected", "artists_collected"]
    )


def stored_track_ids(tracks: DataFrame) -> DataFrame:
    """Map each stored `spotify_id` to its `track_id`, using the lowest id for duplicates."""
    return tracks.groupBy("spotify_id").agg(expr("min(id) as track_id"))


def search_results(responses: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the tracks in search responses, each with its stored track id if it has one."""
    results = catalog.with_artist_details(
        catalog.extract_track_rows(responses, "search"), responses
    )
    return lookup_join(results, stored_track_ids(tracks), ["spotify_id"]).selectExpr(
        "response_id",
        "item_no as position",
        "request_arg as search_query",
        "date(fetched_at) as search_date",
        "spotify_id",
        "name",
        "artist_name",
        "popularity",
        "followers",
        "track_id as stored_track_id",
    )


def popularity_history(payloads: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Return each track's latest popularity per day, and its change, for `days` up to `as_of`."""
    recent_payloads = payloads.filter(
        build_date_range_predicate(as_of - timedelta(days=days - 1), as_of)
    )
    occurrences = catalog.extract_track_rows(
        catalog.parse_catalog_responses(recent_payloads)
    ).dropna(subset="popularity")
    daily_snapshots = last_by_key(
        occurrences.selectExpr(
            "spotify_id",
            "date(fetched_at) as snapshot_date",
            "popularity",
            *catalog.ITEM_ORDER,
        ),
        ["spotify_id", "snapshot_date"],
        catalog.ITEM_ORDER,
        sightings="count(1)",
    )
    track_window = "over (partition by spotify_id order by snapshot_date)"
    return daily_snapshots.drop(*catalog.ITEM_ORDER).selectExpr(
        "*",
        f"lag(snapshot_date) {track_window} as previous_date",
        f"popularity - lag(popularity) {track_window} as popularity_change",
    )

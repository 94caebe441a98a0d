"""Reference implementations of catalog response parsing and row-by-row upserts."""

from datetime import date, datetime, time, timedelta

from chartloom.plans.catalog_runs import CHART_KEYWORDS, MARKET_ORDER
from chartloom.schemas import AUDIO_FEATURE_COLUMNS
from tests.by_hand import text
from tests.by_hand.responses import answers, enumerate_items, member, screened, usable
from tests.support import Tables, group_rows, sort_rows, values

TABLE = "catalog_payloads"


def _extract_tracks(t, response):
    if response["endpoint"] == "playlist_tracks":
        numbered_tracks = [
            (position, member(item, "track"))
            for position, item in enumerate_items(response, "items")
        ]
    else:
        numbered_tracks = (
            [(1, response["doc"])]
            if response["endpoint"] == "track"
            else enumerate_items(response, "tracks", "items")
        )
    for position, track in numbered_tracks:
        if member(track, "id") and member(track, "name") is not None:
            artist = member(
                answers(t, TABLE).get(
                    (response["run_id"], "artist", member(track, "artists", 0, "id"))
                ),
                "doc",
            )
            yield dict(
                response,
                item_no=position,
                spotify_id=track["id"],
                **{
                    name: track.get(name)
                    for name in (
                        "name",
                        "popularity",
                        "duration_ms",
                        "explicit",
                        "preview_url",
                    )
                },
                **{
                    name: member(track, "album", name)
                    for name in ("release_date", "album_type")
                },
                album_name=member(track, "album", "name"),
                artist_spotify_id=member(track, "artists", 0, "id"),
                artist_name=member(track, "artists", 0, "name"),
                followers=member(artist, "followers", "total"),
                artist_popularity=member(artist, "popularity"),
                genres=member(artist, "genres"),
            )


def catalog_track_rows(
    t, endpoints=("playlist_tracks", "popular_search", "search", "track")
):
    return [
        row
        for response in usable(t, TABLE, *endpoints)
        for row in _extract_tracks(t, response)
    ]


def artist_detail_rows(t):
    for response in usable(t, TABLE, "artist"):
        doc = response["doc"]
        if doc.get("name") is not None:
            top_level_fields = {
                name: doc.get(name) for name in ("name", "popularity", "genres")
            }
            nested_fields = dict(
                followers=member(doc, "followers", "total"),
                image_url=member(doc, "images", 0, "url"),
            )
            yield dict(
                response, spotify_id=doc.get("id"), **top_level_fields, **nested_fields
            )


def audio_feature_rows(t):
    return [
        response
        | {name: item.get(name) for name in AUDIO_FEATURE_COLUMNS}
        | dict(item_no=position, spotify_id=item["id"], key_signature=item.get("key"))
        for response in usable(t, TABLE, "audio_features")
        for position, item in enumerate_items(response, "audio_features")
        if member(item, "id") is not None
    ]


def _collect_market_rows(t, endpoint, extract_rows):
    """Yield numbered rows per market, skipping markets where a required response is missing."""
    responses_by_request = answers(t, TABLE)
    for (_, response_endpoint, region), response in responses_by_request.items():
        try:
            rows = (
                extract_rows(response, responses_by_request)
                if response_endpoint == endpoint
                else []
            )
        except KeyError:
            continue
        yield from (
            dict(row, region=region, track_no=track_no)
            for track_no, row in enumerate(rows, start=1)
        )


def playlist_chart_tracks(t):
    def extract_rows(featured_response, responses_by_request):
        rows, run_id = [], featured_response["run_id"]
        for _, playlist in enumerate_items(featured_response, "playlists", "items"):
            name = member(playlist, "name", default="")
            if len(rows) < 30 and any(
                keyword in name.lower() for keyword in CHART_KEYWORDS
            ):
                tracks = _extract_tracks(
                    t,
                    responses_by_request[run_id, "playlist_tracks", playlist.get("id")],
                )
                rows += [
                    dict(track, chart_source=f"Spotify Featured: {name}")
                    for track in tracks
                ]
        popular_tracks = _extract_tracks(
            t,
            responses_by_request[
                run_id, "popular_search", featured_response["request_arg"]
            ],
        )
        rows += [
            dict(track, chart_source="Spotify Search Popular")
            for track in popular_tracks
            if (track["popularity"] or 0) > 70
        ]
        return rows[:30]

    return _collect_market_rows(t, "featured", extract_rows)


def new_release_tracks(t):
    def extract_rows(releases_response, responses_by_request):
        run_id = releases_response["run_id"]
        return [
            dict(track, chart_source="Spotify New Releases")
            for _, album in enumerate_items(releases_response, "albums", "items")
            for _, item in enumerate_items(
                responses_by_request[run_id, "album_tracks", member(album, "id")],
                "items",
            )
            for track in _extract_tracks(
                t, responses_by_request[run_id, "track", member(item, "id")]
            )
        ]

    return _collect_market_rows(t, "new_releases", extract_rows)


def catalog_run_tracks(t):
    def market_sort_key(row):
        return (*MARKET_ORDER, row["region"]).index(row["region"]), row["region"]

    for rows in group_rows(
        [*playlist_chart_tracks(t), *new_release_tracks(t)], "run_id"
    ).values():
        track_groups = group_rows(
            sorted(rows, key=market_sort_key), "spotify_id"
        ).values()
        yield from (
            dict(group[0], seq=seq) for seq, group in enumerate(track_groups, start=1)
        )


def catalog_run_summary(t):
    tracks_by_run = group_rows(catalog_run_tracks(t), "run_id")
    for run_id, rows in group_rows(screened(t, TABLE), "run_id").items():
        markets = {
            r["request_arg"]
            for r in rows
            if r["endpoint"] in ("featured", "popular_search", "new_releases")
        }
        yield dict(
            run_id=run_id,
            collection_time=rows[0]["fetched_at"],
            regions_processed=len(markets),
            tracks_collected=len(values(tracks_by_run[run_id], "artist_name")),
            artists_collected=len(
                set(values(tracks_by_run[run_id], "artist_spotify_id")) - {""}
            ),
        )


def _track_ids_by_spotify_id(t):
    return {track["spotify_id"]: track["id"] for track in t.tracks}


def track_search_results(t):
    track_ids = _track_ids_by_spotify_id(t)
    return [
        dict(
            r,
            position=r["item_no"],
            search_query=r["request_arg"],
            search_date=r["day"],
            stored_track_id=track_ids.get(r["spotify_id"]),
        )
        for r in catalog_track_rows(t, ["search"])
    ]


def track_popularity_history(t):
    observations = [
        r
        for r in catalog_track_rows(t)
        if r["popularity"] is not None
        and date(2025, 6, 1) <= r["day"] <= date(2025, 6, 30)
    ]
    latest_by_track = {}
    for (spotify_id, day), rows in group_rows(
        observations, "spotify_id", "day"
    ).items():
        previous, latest_by_track[spotify_id] = (
            latest_by_track.get(spotify_id),
            rows[-1],
        )
        change = previous and rows[-1]["popularity"] - previous["popularity"]
        yield dict(
            rows[-1],
            snapshot_date=day,
            sightings=len(rows),
            previous_date=previous and previous["day"],
            popularity_change=change,
        )


def stored_artists(t):
    return [
        dict(a, stored_id=a["id"], genres=text.parse_json(a["genres"], list), records=0)
        for a in sort_rows(t.artists, "id")
    ]


def _find_artist(artists, spotify_id, name):
    normalized_name = text.match_key(name)
    return next(
        (
            a
            for a in artists
            if a["normalized_name"] == normalized_name
            or a["spotify_id"] == spotify_id is not None
        ),
        None,
    )


def upsert_artist(artists, record):
    artist = _find_artist(artists, record["spotify_id"], record["name"])
    if artist is None:
        artist = dict(
            stored_id=None,
            spotify_id=record["spotify_id"],
            normalized_name=text.match_key(record["name"]),
            records=0,
        )
        artists.append(artist)
    artist.update(
        name=record["name"],
        followers=record["followers"] or 0,
        popularity=record["popularity"] or 0,
        genres=record["genres"] or [],
        image_url=record.get("image_url"),
        records=artist["records"] + 1,
    )
    return artist


def artist_upsert(t):
    artists = stored_artists(t)
    for record in artist_detail_rows(t):
        upsert_artist(artists, record)
    return artists


def _stored_tracks(t):
    return {
        track["spotify_id"]: dict(track, stored_id=track["id"], records=0)
        for track in t.tracks
    }


def _upsert_track(tracks, record, **insert_only_fields):
    new_track = dict(
        insert_only_fields,
        stored_id=None,
        normalized_name=text.match_key(record["name"]),
        records=0,
    )
    track = tracks.setdefault(record["spotify_id"], new_track)
    raw_release_date = record["release_date"] or ""
    track.update(
        {
            name: record[name]
            for name in (
                "spotify_id",
                "name",
                "album_name",
                "duration_ms",
                "preview_url",
            )
        },
        release_date=text.day(raw_release_date)
        or text.day(raw_release_date + "-01")
        or text.day(raw_release_date + "-01-01"),
        explicit=bool(record["explicit"]),
        popularity=record["popularity"] or 0,
        records=track["records"] + 1,
    )
    return track


def track_upsert(t):
    tracks = _stored_tracks(t)
    artists = stored_artists(t)
    for record in catalog_track_rows(t, ["track"]):
        if record["artist_name"] is not None and (
            artist := _find_artist(
                artists, record["artist_spotify_id"], record["artist_name"]
            )
        ):
            _upsert_track(tracks, record, artist_id=artist["id"])
    return tracks.values()


def audio_features_replace(t):
    track_ids = _track_ids_by_spotify_id(t)
    stored = {row["track_id"]: dict(row, action="kept") for row in t.audio_features}
    fetched = {
        track_ids[row["spotify_id"]]: row
        for row in audio_feature_rows(t)
        if row["spotify_id"] in track_ids
    }
    updates = {
        track_id: dict(
            row, track_id=track_id, action="replaced" if track_id in stored else "added"
        )
        for track_id, row in fetched.items()
    }
    return (stored | updates).values()


def _load_runs(t):
    """Load all runs in order and return the final tracks and per-run statistics."""
    artists = stored_artists(t)
    tracks = _stored_tracks(t)
    artists_by_id = {a["id"]: a for a in artists}
    stored_features = {row["track_id"]: row for row in t.audio_features}
    for track in tracks.values():
        track.update(
            artist=artists_by_id.get(track["artist_id"]),
            features=stored_features.get(track["id"]),
        )

    fetched_features = {
        (row["run_id"], row["spotify_id"]): row for row in audio_feature_rows(t)
    }
    tracks_by_run = group_rows(
        (row for row in catalog_run_tracks(t) if row["artist_name"] is not None),
        "run_id",
    )

    def get_row_counts():
        feature_count = sum(track["features"] is not None for track in tracks.values())
        return len(artists), len(tracks), feature_count

    run_stats = []
    orphan_feature_count = len(t.audio_features) - get_row_counts()[2]
    for run in sort_rows(catalog_run_summary(t), "collection_time", "run_id"):
        counts_before = get_row_counts()
        run_tracks = tracks_by_run[run["run_id"]]
        for row in run_tracks:
            artist_record = dict(
                row,
                spotify_id=row["artist_spotify_id"],
                name=row["artist_name"],
                popularity=row["artist_popularity"],
            )
            track = _upsert_track(
                tracks, row, artist=upsert_artist(artists, artist_record), features=None
            )
            track["features"] = fetched_features.get(
                (row["run_id"], row["spotify_id"]), track["features"]
            )
        run_stats.append(
            dict(
                run,
                tracks_added=len(tracks) - counts_before[1],
                tracks_updated=len(run_tracks) - len(tracks) + counts_before[1],
                artists_added=len(artists) - counts_before[0],
                features_written=len(
                    fetched_features.keys()
                    & group_rows(run_tracks, "run_id", "spotify_id")
                ),
                artists_count=len(artists),
                tracks_count=len(tracks),
                audio_features_count=get_row_counts()[2] + orphan_feature_count,
                high_popularity_tracks=sum(
                    n > 70 for n in values(tracks.values(), "popularity")
                ),
            )
        )
    return tracks, run_stats


def catalog_incremental_load(t):
    return [
        dict(run, load_no=1 + (run["collection_time"].date() >= date(2025, 6, 11)))
        for run in _load_runs(t)[1]
    ]


def catalog_ingest(t):
    tracks, _ = _load_runs(t)
    return [
        dict(
            track,
            artist_key=member(track, "artist", "normalized_name"),
            artist_name=member(track, "artist", "name"),
            artist_followers=member(track, "artist", "followers"),
            has_features=track["features"] is not None,
            danceability=member(track, "features", "danceability"),
            tempo=member(track, "features", "tempo"),
        )
        for track in tracks.values()
    ]


def _get_saved_tracks(t):
    comparison_columns = """name popularity duration_ms explicit preview_url album_name release_date
        album_type artist_spotify_id artist_name followers artist_popularity genres""".split()
    features = {
        (row["run_id"], row["spotify_id"]): [
            row[name] for name in AUDIO_FEATURE_COLUMNS
        ]
        for row in audio_feature_rows(t)
    }
    return {
        key: ([row[name] for name in comparison_columns], features.get(key))
        for key, (row,) in group_rows(
            catalog_run_tracks(t), "run_id", "spotify_id"
        ).items()
        if row["artist_name"] is not None
    }


def catalog_late_responses(t):
    responses_by_run = group_rows(screened(t, TABLE), "run_id")
    cutoffs = {
        run_id: datetime.combine(min(values(rows, "fetched_at")), time())
        + timedelta(days=1)
        for run_id, rows in responses_by_run.items()
    }
    on_time_payloads = [
        row for row in t.catalog_payloads if row["landed_at"] < cutoffs[row["run_id"]]
    ]
    all_tracks = _get_saved_tracks(t)
    on_time_tracks = _get_saved_tracks(Tables(catalog_payloads=on_time_payloads))
    for run_id, rows in responses_by_run.items():
        new_keys, old_keys = (
            {key for key in tracks if key[0] == run_id}
            for tracks in (all_tracks, on_time_tracks)
        )
        changed_count = sum(
            all_tracks[key] != on_time_tracks[key] for key in new_keys & old_keys
        )
        yield dict(
            run_id=run_id,
            loaded_at=cutoffs[run_id],
            responses=len(rows),
            late_responses=sum(row["landed_at"] >= cutoffs[run_id] for row in rows),
            tracks_gained=len(new_keys - old_keys),
            tracks_lost=len(old_keys - new_keys),
            tracks_changed=changed_count,
            needs_reload=bool(new_keys != old_keys or changed_count),
        )

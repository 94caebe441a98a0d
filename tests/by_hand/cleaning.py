"""Pure-Python reference implementations of cleaning, deduplication and record linkage."""

from collections import Counter
from functools import cache
from itertools import combinations

from chartloom.schemas import CLEANED_MUSIC_DATA
from tests.by_hand import responses, text
from tests.by_hand.merging import (
    find_root,
    find_connected_components,
    matches,
    find_removed_duplicates,
    similarity,
)
from tests.support import group_rows, sort_rows, values


def _iter_raw_names(t):
    yield from (
        ("chart", r["id"], r["track_name"], r["artist_name"]) for r in t.chart_data
    )
    yield from (
        ("youtube", r["id"], r["title"], r["channel_title"]) for r in t.youtube_videos
    )


def clean_track_titles(t):
    return [
        dict(
            source=s,
            id=i,
            basic_text=text.normalize_text(raw),
            clean_title=text.title(raw),
        )
        for s, i, raw, _ in _iter_raw_names(t)
    ]


def clean_artist_names(t):
    return [
        dict(source=s, id=i, clean_artist=text.credit(raw))
        for s, i, _, raw in _iter_raw_names(t)
    ]


def normalize_names(t):
    return [
        dict(
            source=s,
            id=i,
            normalized_title=text.match_key(title),
            normalized_artist=text.match_key(artist),
        )
        for s, i, title, artist in _iter_raw_names(t)
    ]


def split_video_titles(t):
    for video in t.youtube_videos:
        title = text.title(video["title"])
        form, artist, track = text.split(title)
        yield dict(
            video,
            clean_title=title,
            form=form,
            extracted_artist=artist,
            extracted_track=track,
        )


def chart_extra_info(t):
    for row in t.chart_data:
        info = text.parse_json(row["additional_info"], dict)
        state = (
            "missing"
            if not row["additional_info"]
            else "broken" if info is None else "ok"
        )
        info = info or {}
        counts = {
            k: text.parse_bigint(info[k]) if (info.get(k) or "").isdigit() else None
            for k in ("playcount", "listeners")
        }
        text_fields = {k: info.get(k) for k in ("genre", "release_date", "region")}
        yield dict(
            id=row["id"],
            info_state=state,
            member_count=len(info),
            **text_fields,
            **counts,
        )


def _count_non_null(row):
    return sum(value is not None for value in row.values())


@cache
def clean_video_records(t, repair=False):
    records = []
    for video in sort_rows(t.youtube_videos, "id"):
        preprocess = text.ungarbled if repair else lambda raw: raw
        title = text.title(preprocess(video["title"]))
        channel = text.credit(preprocess(video["channel_title"]), repair)
        _, artist, track = text.split(title, repair)
        artist, track = artist or channel, track or title
        if artist and track:
            records.append(
                video
                | {
                    column: video[column] or 0
                    for column in ("view_count", "like_count", "comment_count")
                }
                | dict(
                    clean_title=title,
                    clean_channel=channel,
                    final_artist=artist,
                    final_track=track,
                    duration_seconds=text.parse_duration_seconds(
                        video["duration"], repair
                    ),
                    tags_list=text.parse_json(video["tags"], list) or [],
                    spelling=(track.lower(), artist.lower()),
                    score=_count_non_null(video)
                    + 10 * (video["view_count"] is not None),
                )
            )
    return records


def repaired_video_records(t):
    return clean_video_records(t, repair=True)


@cache
def _clean_names(track_name, artist_name):
    track = text.title(track_name)
    artist = text.credit(artist_name)
    return dict(
        clean_track_name=track,
        clean_artist_name=artist,
        spelling=(track.lower(), artist.lower()),
    )


def _clean_and_filter_names(rows):
    cleaned = (
        dict(
            row,
            score=_count_non_null(row),
            **_clean_names(row["track_name"], row["artist_name"]),
        )
        for row in rows
    )
    return [row for row in cleaned if all(row["spelling"])]


def _map_duplicate_ids(rows):
    removed_by = find_removed_duplicates(
        [row["spelling"] for row in rows], [row.get("score", 0) for row in rows]
    )
    return {
        rows[duplicate]["id"]: rows[survivor]["id"]
        for duplicate, survivor in removed_by.items()
    }


@cache
def _find_chart_duplicates(t):
    return _map_duplicate_ids(_clean_and_filter_names(sort_rows(t.chart_data, "id")))


def clean_chart_records(t):
    return [
        row
        for row in _clean_and_filter_names(sort_rows(t.chart_data, "id"))
        if row["id"] not in _find_chart_duplicates(t)
    ]


def video_duplicate_merge(t):
    removed_by = _map_duplicate_ids(clean_video_records(t))
    return [
        dict(r, kept=r["id"] not in removed_by, removed_by=removed_by.get(r["id"]))
        for r in clean_video_records(t)
    ]


_CHART_COLUMN_MAP = dict(
    track_name="clean_track_name",
    artist_name="clean_artist_name",
    chart_position="position",
    original_title="track_name",
    original_artist="artist_name",
)
_VIDEO_COLUMN_MAP = dict(
    track_name="final_track",
    artist_name="final_artist",
    original_title="title",
    original_artist="channel_title",
)


@cache
def _merge(t):
    records_by_key = {}
    for source, rows, column_map in (
        ("chart", clean_chart_records(t), _CHART_COLUMN_MAP),
        ("youtube", clean_video_records(t), _VIDEO_COLUMN_MAP),
    ):
        for row in rows:
            record = {
                column: row.get(column_map.get(column, column))
                for column in CLEANED_MUSIC_DATA.columns
            }
            key = source, row["id"]
            records_by_key[key] = dict(
                record,
                id=key,
                source=source,
                source_id=row["id"],
                spelling=row["spelling"],
            )
    merged_into = _map_duplicate_ids(list(records_by_key.values()))
    for duplicate, survivor in merged_into.items():
        records_by_key[survivor] = records_by_key.pop(duplicate) | {
            k: v for k, v in records_by_key[survivor].items() if v is not None
        }
    return list(records_by_key.values()), merged_into


def unified_dataset(t):
    return _merge(t)[0]


def merge_lineage(t):
    duplicates = {
        ("chart", duplicate): ("chart", survivor)
        for duplicate, survivor in _find_chart_duplicates(t).items()
    }
    dataset, merged_into = _merge(t)
    outcomes = (
        dict.fromkeys(duplicates, "duplicate")
        | dict.fromkeys(merged_into, "merged")
        | {r["id"]: "kept" for r in dataset}
    )
    parents = duplicates | merged_into
    for source, rows in (("chart", t.chart_data), ("youtube", t.youtube_videos)):
        for row in rows:
            key = source, row["id"]
            survivor_key = find_root(parents, key) if key in outcomes else (None, None)
            yield dict(
                row,
                source=source,
                fate=outcomes.get(key, "dropped"),
                final_source=survivor_key[0],
                final_id=survivor_key[1],
            )


def cleaning_run_report(t):
    outcome_counts = Counter((row["source"], row["fate"]) for row in merge_lineage(t))
    input_count = outcome_counts.total()
    output_count = len(unified_dataset(t))
    yield dict(
        original_chart_records=len(t.chart_data),
        original_youtube_records=len(t.youtube_videos),
        total_original_records=input_count,
        final_unified_records=output_count,
        total_removed=input_count - output_count,
        chart_empty_removed=outcome_counts["chart", "dropped"],
        chart_duplicates_removed=outcome_counts["chart", "duplicate"],
        video_invalid_removed=outcome_counts["youtube", "dropped"],
        cross_source_merged=outcome_counts["chart", "merged"]
        + outcome_counts["youtube", "merged"],
        retained_percent=100 * output_count / input_count if input_count else None,
    )


def cleaned_data_checks(t):
    for name, column, is_invalid in (
        ("empty_track_name", "track_name", lambda value: not value.strip()),
        ("view_count_too_high", "view_count", lambda value: value >= 10**10),
        ("bad_chart_date", "chart_date", lambda value: not text.day(value)),
    ):
        column_values = values(unified_dataset(t), column)
        violation_count = sum(map(is_invalid, column_values))
        max_value = max(column_values, default=None) if column == "view_count" else None
        yield dict(
            check_name=name,
            rows_checked=len(column_values),
            violations=violation_count,
            passed=not violation_count,
            max_value=max_value,
        )


def _best_position(positions):
    return min((position for position in positions if position >= 1), default=None)


def top_artists(t):
    artists = sorted(
        group_rows(unified_dataset(t), "artist_name").items(),
        key=lambda item: (-len(item[1]), item[0]),
    )
    for rank, (name, rows) in enumerate(artists[:20], start=1):
        yield dict(
            artist_name=name,
            artist_rank=rank,
            records=len(rows),
            chart_records=values(rows, "source").count("chart"),
            youtube_records=values(rows, "source").count("youtube"),
            best_position=_best_position(values(rows, "chart_position")),
            total_views=sum(values(rows, "view_count")),
        )


def chart_distribution(t):
    counts = Counter(
        values(
            [row for row in unified_dataset(t) if row["source"] == "chart"],
            "chart_name",
        )
    )
    return [dict(chart_name=name, records=count) for name, count in counts.items()]


def song_chart_history(t):
    lineage_groups = group_rows(merge_lineage(t), "final_source", "final_id", "source")
    for song in unified_dataset(t):
        charts, videos = (
            lineage_groups[*song["id"], "chart"],
            lineage_groups[*song["id"], "youtube"],
        )
        chart_dates = {text.day(row["chart_date"]) for row in charts} - {None}
        yield dict(
            song,
            chart_rows=len(charts),
            charts=len(set(values(charts, "chart_name"))),
            peak_position=_best_position(values(charts, "position")),
            chart_days=len(chart_dates),
            first_charted=min(chart_dates, default=None),
            last_charted=max(chart_dates, default=None),
            videos=len(videos),
            total_views=sum(values(videos, "view_count")),
        )


def _spellings(t):
    by_spelling = group_rows(_clean_and_filter_names(t.chart_data), "spelling")
    return sorted(
        (min(values(rows, "id")), spelling, len(rows))
        for spelling, rows in by_spelling.items()
    )


def _similarities(first, second):
    return dict(
        track_similarity=similarity(first[0], second[0]),
        artist_similarity=similarity(first[1], second[1]),
    )


def fuzzy_duplicate_pairs(t, threshold=0.85):
    for (id1, first, count1), (id2, second, count2) in combinations(_spellings(t), 2):
        if matches(first, second, threshold):
            names = dict(
                track1=first[0], artist1=first[1], track2=second[0], artist2=second[1]
            )
            yield dict(
                id1=id1,
                id2=id2,
                rows1=count1,
                rows2=count2,
                **names,
                **_similarities(first, second),
            )


def similarity_threshold_sweep(t):
    for percent in (80, 85, 90, 95):
        pairs = list(fuzzy_duplicate_pairs(t, percent / 100))
        row_counts = {
            pair[f"id{side}"]: pair[f"rows{side}"] for pair in pairs for side in (1, 2)
        }
        yield dict(
            threshold_percent=percent,
            pairs=len(pairs),
            spellings=len(row_counts),
            chart_rows=sum(row_counts.values()),
        )


def duplicate_clusters(t):
    row_counts = {spelling_id: count for spelling_id, _, count in _spellings(t)}
    components = find_connected_components(
        row_counts, [(pair["id1"], pair["id2"]) for pair in fuzzy_duplicate_pairs(t)]
    )
    for spelling_id, (track, artist), _ in _spellings(t):
        cluster = components[spelling_id]
        sizes = dict(
            cluster_spellings=len(cluster),
            cluster_rows=sum(map(row_counts.get, cluster)),
        )
        yield dict(
            spelling_id=spelling_id,
            track=track,
            artist=artist,
            cluster_id=min(cluster),
            **sizes,
        )


def spelling_classes(t):
    spellings = _spellings(t)
    neighbors = {
        spelling_id: (
            frozenset(
                other_id for other_id, second, _ in spellings if matches(first, second)
            ),
            frozenset(
                other_id for other_id, second, _ in spellings if matches(second, first)
            ),
        )
        for spelling_id, first, _ in spellings
    }
    classes = {
        spelling_id: [
            row for row in spellings if neighbors[row[0]] == neighbors[spelling_id]
        ]
        for spelling_id in neighbors
    }
    for spelling_id, (track, artist), _ in spellings:
        yield dict(
            spelling_id=spelling_id,
            track=track,
            artist=artist,
            class_id=classes[spelling_id][0][0],
            class_spellings=len(classes[spelling_id]),
            class_rows=sum(count for *_, count in classes[spelling_id]),
            partner_classes=len(
                {classes[other_id][0] for other_id in neighbors[spelling_id][0]}
            )
            - 1,
        )


def cross_source_pairs(t):
    for chart in clean_chart_records(t):
        for video in clean_video_records(t):
            if matches(chart["spelling"], video["spelling"]):
                yield dict(
                    chart_id=chart["id"],
                    video_row_id=video["id"],
                    chart_track=chart["clean_track_name"],
                    video_track=video["final_track"],
                    chart_artist=chart["clean_artist_name"],
                    video_artist=video["final_artist"],
                    **_similarities(chart["spelling"], video["spelling"]),
                )


def match_new_chart_rows(t):
    for spelling, rows in group_rows(
        _clean_and_filter_names(responses.chart_rows(t)), "spelling"
    ).items():
        matched_keys = [
            row["id"]
            for row in unified_dataset(t)
            if matches(row["spelling"], spelling)
        ]
        source, source_id = min(matched_keys, default=(None, None))
        yield dict(
            track=spelling[0],
            artist=spelling[1],
            entries=len(rows),
            matches=len(matched_keys),
            match_source=source,
            match_id=source_id,
        )


def _tracks_with_artists(t):
    artists = {artist["id"]: artist for artist in t.artists}
    return [
        (track, artists[track["artist_id"]])
        for track in sort_rows(t.tracks, "id")
        if track["artist_id"] in artists
    ]


def link_charts_to_catalog(t):
    track_ids = {
        (track["normalized_name"], artist["normalized_name"]): track["id"]
        for track, artist in _tracks_with_artists(t)[::-1]
    }
    linked_rows = []
    for row in sort_rows(t.chart_data, "id"):
        join_key = (
            text.match_key(row["track_name"]),
            text.match_key(row["artist_name"]),
        )
        chart_date = text.day(row["chart_date"])
        if (
            all(join_key)
            and join_key in track_ids
            and chart_date
            and row["chart_name"] is not None
            and (row["position"] or 0) >= 1
        ):
            linked_rows.append(
                dict(
                    row,
                    track_id=track_ids[join_key],
                    chart_date=chart_date,
                    source_id=row["id"],
                )
            )
    return [
        dict(rows[0], source_rows=len(rows))
        for rows in group_rows(
            linked_rows, "track_id", "chart_name", "chart_date"
        ).values()
    ]


def link_videos_to_catalog(t):
    catalog = [
        (track["id"], _clean_names(track["name"], artist["name"])["spelling"])
        for track, artist in _tracks_with_artists(t)
    ]
    for video in clean_video_records(t):
        candidates = [
            dict(track_id=track_id, **_similarities(spelling, video["spelling"]))
            for track_id, spelling in catalog
            if matches(spelling, video["spelling"])
        ]
        no_match = dict(track_id=None, track_similarity=None, artist_similarity=None)
        best_match = max(
            candidates,
            key=lambda match: (match["track_similarity"], match["artist_similarity"]),
            default=no_match,
        )
        yield dict(best_match, video_id=video["video_id"], matches=len(candidates))

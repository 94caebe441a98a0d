"""Row-by-row reference implementations for loading responses into the chart and video tables."""

import json
from collections import Counter
from datetime import datetime

from chartloom.plans.chart_batches import BASIC_EXTRAS, ENHANCED_EXTRAS, ENTRY_KEY
from chartloom.schemas import CHART_DATA, CLEANED_MUSIC_DATA, YOUTUBE_VIDEOS
from tests.by_hand import cleaning, responses, text
from tests.support import Tables, group_rows, sort_rows, values


def _find_new_entries(t, rows):
    existing = group_rows(t.chart_data, *ENTRY_KEY)
    return [
        dict(group[0], created_at=group[0]["fetched_at"])
        for key, group in group_rows(rows, *ENTRY_KEY).items()
        if key not in existing
    ]


def _insert_chart_rows(t, rows, extra_fields):
    table = [dict(row, is_new=False) for row in t.chart_data]
    for row_id, row in enumerate(rows, start=max([0, *values(t.chart_data, "id")]) + 1):
        info = json.dumps(
            {name: row[name] for name in extra_fields[row["endpoint"]]},
            separators=",:",
            ensure_ascii=False,
        )
        table.append(
            dict(
                row,
                id=row_id,
                additional_info=info,
                created_at=row["fetched_at"],
                is_new=True,
            )
        )
    return table


def _filter_chart_rows(t, collector, endpoints):
    return [
        row
        for row in responses.chart_rows(t)
        if row["collector"] == collector and row["endpoint"] in endpoints
    ]


def chart_ingest_append(t):
    return _insert_chart_rows(
        t, _filter_chart_rows(t, "basic", BASIC_EXTRAS), BASIC_EXTRAS
    )


def chart_ingest_if_absent(t):
    return _insert_chart_rows(
        t,
        _find_new_entries(t, _filter_chart_rows(t, "enhanced", ENHANCED_EXTRAS)),
        ENHANCED_EXTRAS,
    )


def stream_chart_ingest(t):
    return _find_new_entries(t, responses.chart_rows(t))


def _get_accepted_videos(t, collector):
    discovery_rows = responses.trending_rows(t) + (
        responses.search_result_rows(t) if collector == "enhanced" else []
    )
    discovered = group_rows(discovery_rows, "run_id", "video_id")
    return [
        r
        for r in responses.video_detail_rows(t)
        if r["collector"] == collector and (r["run_id"], r["video_id"]) in discovered
    ]


def _upsert_videos(t, rows):
    existing = {
        v["video_id"]: dict(
            v, tags=text.parse_json(v["tags"], list) or [], action="kept"
        )
        for v in t.youtube_videos
    }
    incoming = {
        row["video_id"]: dict(
            row,
            id=row_id,
            collected_at=row["fetched_at"],
            action="replaced" if row["video_id"] in existing else "added",
        )
        for row_id, row in enumerate(
            rows, start=max([0, *values(t.youtube_videos, "id")]) + 1
        )
    }
    return list((existing | incoming).values())


def video_ingest_trending(t):
    return _upsert_videos(
        t,
        [
            dict(row, channel_id=None, description=None, subscriber_count=0)
            for row in _get_accepted_videos(t, "basic")
        ],
    )


def video_ingest_full(t):
    return _upsert_videos(t, _get_accepted_videos(t, "enhanced"))


def stream_video_upsert(t):
    for rows in group_rows(responses.video_detail_rows(t), "video_id").values():
        yield dict(
            rows[-1],
            first_seen=rows[0]["fetched_at"],
            last_seen=rows[-1]["fetched_at"],
            sightings=len(rows),
        )


def daily_collection(t):
    chart_counts = Counter(
        values(_filter_chart_rows(t, "basic", ("itunes", "musicbrainz")), "day")
    )
    video_counts = Counter(values(_get_accepted_videos(t, "basic"), "day"))
    for day in {
        row["fetched_at"].date()
        for row in t.chart_payloads + t.video_payloads
        if row["collector"] == "basic"
    }:
        yield dict(
            collection_date=day,
            chart_records=chart_counts[day],
            video_records=video_counts[day],
            total_records=chart_counts[day] + video_counts[day],
        )


def _rank_by_count(names):
    counts = sorted(Counter(names).items(), key=lambda item: (-item[1], item[0]))
    return [dict(name=name, records=count) for name, count in counts]


def _build_dataset(charts, videos):
    tables = Tables(
        chart_data=[
            {column: row[column] for column in CHART_DATA.columns} for row in charts
        ],
        youtube_videos=[
            {column: row[column] for column in YOUTUBE_VIDEOS.columns} for row in videos
        ],
    )
    return cleaning.unified_dataset(tables)


def unified_dataset_refresh(t):
    snapshots = (
        cleaning.unified_dataset(t),
        _build_dataset(chart_ingest_if_absent(t), video_ingest_full(t)),
    )
    old, new = (
        {(row["source"], row["source_id"]): row for row in rows} for rows in snapshots
    )
    existing_ids = {
        "chart": {*values(t.chart_data, "id")},
        "youtube": {*values(t.youtube_videos, "id")},
    }
    for (source, row_id), row in (old | new).items():
        before, after = old.get((source, row_id)), new.get((source, row_id))
        if before and after:
            is_unchanged = all(
                before[name] == after[name] for name in CLEANED_MUSIC_DATA.columns
            )
            change = "kept" if is_unchanged else "changed"
        else:
            change = "added" if after else "removed"
        yield dict(
            row,
            change=change,
            stored_id=row_id if row_id in existing_ids[source] else None,
        )


def _build_report(charts, videos, top):
    dataset = _build_dataset(charts, videos)
    rows_by_source = group_rows(dataset, "source")
    total = len(dataset)
    unique_tracks = len(set(values(dataset, "track_name")))
    chart_counts = _rank_by_count(values(rows_by_source["chart"], "chart_name"))
    non_null_count = (
        sum(len(values(dataset, column)) for column in CLEANED_MUSIC_DATA.columns)
        - total
    )
    yield dict(
        status="success",
        total_records=total,
        chart_records=len(rows_by_source["chart"]),
        youtube_records=len(rows_by_source["youtube"]),
        unique_tracks=unique_tracks,
        unique_artists=len(set(values(dataset, "artist_name"))),
        top_artists=_rank_by_count(values(dataset, "artist_name"))[:top],
        chart_distribution=chart_counts,
        completeness=100 * non_null_count / (11 * total),
        duplicate_rate=100 * (total - unique_tracks) / total,
        unique_track_ratio=unique_tracks / total,
        improvement_factor=total / 220,
        chart_sources_count=len(chart_counts),
        itunes_working=bool(rows_by_source["chart"]),
        lastfm_working=any("Last.fm" in chart["name"] for chart in chart_counts),
        youtube_working=bool(rows_by_source["youtube"]),
    )


def full_run_basic(t):
    return _build_report(chart_ingest_append(t), video_ingest_trending(t), top=10)


def full_run_enhanced(t):
    return _build_report(chart_ingest_if_absent(t), video_ingest_full(t), top=20)


def social_incremental_load(t):
    views_by_partition = {}
    readings = sort_rows(t.social_readings, "created_at", "reading_id")
    for load_no, is_second_load in ((1, False), (2, True)):
        batch = [
            row
            for row in readings
            if (row["created_at"] >= datetime(2025, 6, 11)) == is_second_load
        ]
        for (platform, day), rows in group_rows(
            batch, "platform", "collected_date"
        ).items():
            views_by_track = views_by_partition.setdefault((platform, day), {})
            track_ids = set(values(rows, "track_id"))
            replaced_count = len(track_ids & views_by_track.keys())
            views_by_track.update(
                {row["track_id"]: row["view_count"] or 0 for row in rows}
            )
            yield dict(
                load_no=load_no,
                platform=platform,
                collected_date=day,
                readings=len(set(values(rows, "reading_id"))),
                rows_added=len(track_ids) - replaced_count,
                rows_replaced=replaced_count,
                stored_rows=len(views_by_track),
                stored_views=sum(views_by_track.values()),
            )


def video_track_metrics_load(t):
    track_id_by_video = {
        row["video_id"]: row["track_id"] for row in cleaning.link_videos_to_catalog(t)
    }
    details = (
        dict(
            row,
            track_id=track_id_by_video[row["video_id"]],
            day=row["fetched_at"].date(),
        )
        for row in sort_rows(
            responses.video_detail_rows(t), "fetched_at", "response_id", "item_no"
        )
        if track_id_by_video.get(row["video_id"]) is not None
    )
    for track_id, rows in group_rows(details, "track_id").items():
        latest_by_video = {}
        for day, daily_rows in group_rows(rows, "day").items():
            latest_by_video.update({row["video_id"]: row for row in daily_rows})
            metric_columns = ("view_count", "like_count", "comment_count")
            totals = {
                name: sum(values(latest_by_video.values(), name))
                for name in metric_columns
            }
            yield dict(
                {
                    name: total if abs(total) < 2**63 else None
                    for name, total in totals.items()
                },
                track_id=track_id,
                platform="youtube",
                collected_date=day,
                platform_track_id=min(values(daily_rows, "video_id")),
                video_count=len(latest_by_video),
            )

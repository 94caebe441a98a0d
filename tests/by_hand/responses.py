"""Reference implementations for validating API responses and flattening chart and video payloads."""

from datetime import date, timedelta
from functools import cache
from itertools import takewhile

from tests.by_hand import text
from tests.support import group_rows, sort_rows, values


def member(value, *path, default=None):
    """Return the nested field or list element at `path`, or `default` if it is null or missing."""
    for key in path:
        value = (
            value.get(key) if isinstance(value, dict) else value[key] if value else None
        )
    return default if value is None else value


def enumerate_items(response, *path):
    """Return (1-based position, element) pairs for the list at `path` in a response."""
    return list(enumerate(member(response["doc"], *path, default=[]), start=1))


def _classify_response(status, doc):
    if status is None or status >= 400:
        return "no_reply" if status is None else "http_error"
    return (
        "bad_json"
        if doc is None
        else "usable" if doc.get("error") is None else "api_error"
    )


@cache
def screened(t, table):
    """Return a table's responses, deduplicated and classified, in fetch order."""
    rows, answered_requests = [], set()
    for row in sort_rows(
        {row["response_id"]: row for row in getattr(t, table)}.values(),
        "fetched_at",
        "response_id",
    ):
        doc = text.parse_json(row["body"], dict)
        request_key = (row["run_id"], row["endpoint"], row["request_arg"])
        verdict = _classify_response(row["http_status"], doc)
        is_answer = verdict == "usable" and request_key not in answered_requests
        answered_requests |= {request_key} if is_answer else set()
        derived_fields = dict(
            doc=doc,
            request=request_key,
            verdict=verdict,
            is_answer=is_answer,
            day=row["fetched_at"].date(),
        )
        rows.append(dict(row, source_table=table, **derived_fields))
    return rows


def usable(t, table, *endpoints):
    return [
        row
        for row in screened(t, table)
        if row["verdict"] == "usable" and row["endpoint"] in endpoints
    ]


@cache
def answers(t, table):
    return {row["request"]: row for row in screened(t, table) if row["is_answer"]}


def response_screening(t):
    return [
        row
        for table in ("chart_payloads", "video_payloads", "catalog_payloads")
        for row in screened(t, table)
    ]


def source_reliability(t):
    daily_groups = group_rows(response_screening(t), "source_table", "endpoint", "day")
    for (table, _, day), rows in daily_groups.items():
        usable_count = values(rows, "verdict").count("usable")
        yield dict(
            rows[0],
            fetch_date=day,
            responses=len(rows),
            usable=usable_count,
            usable_percent=100 * usable_count / len(rows),
            unanswered_requests=len(
                {
                    row["request"]
                    for row in rows
                    if row["request"] not in answers(t, table)
                }
            ),
            max_delay_seconds=max(
                (row["landed_at"] - row["fetched_at"]) // timedelta(seconds=1)
                for row in rows
            ),
        )


def _texts(entry, default="", **members):
    return {
        column: member(entry, *path.split("."), default=default)
        for column, path in members.items()
    }


def _extract_chart_rows(t, endpoint, path, parse_entry):
    for response in usable(t, "chart_payloads", endpoint):
        rows = [
            dict(
                response,
                entry_no=position,
                position=position,
                chart_date=str(response["day"]),
            )
            | fields
            for position, entry in enumerate_items(response, *path)
            if (fields := parse_entry(response, entry))
        ]
        if all(
            row[column] is not None
            for row in rows
            for column in ("track_name", "artist_name", "position")
        ):
            yield from rows


def itunes_chart_rows(t):
    def parse_entry(response, entry):
        size = (
            min(response["request_limit"], 100)
            if response["collector"] == "enhanced"
            else response["request_limit"]
        )
        return dict(
            chart_name=f"iTunes Top {size} {response['request_arg'].upper()}",
            genre=member(entry, "genres", 0, "name", default=""),
            country=response["request_arg"],
            **_texts(entry, None, track_name="name", artist_name="artistName"),
            **_texts(
                entry,
                release_date="releaseDate",
                itunes_url="url",
                collection_price="collectionPrice",
            ),
        )

    return _extract_chart_rows(t, "itunes", ("feed", "results"), parse_entry)


def _parse_lastfm_entry(entry):
    names = _texts(entry, None, track_name="name", artist_name="artist.name")
    return names | _texts(entry, "0", playcount="playcount", listeners="listeners")


def lastfm_global_rows(t):
    def parse_entry(response, entry):
        title = "Last.fm" if response["collector"] == "basic" else "Last.fm Global"
        return dict(
            _parse_lastfm_entry(entry),
            chart_name=f"{title} Top {response['request_limit']} ({response['request_arg']})",
            position=text.parse_bigint(member(entry, "@attr", "rank", default="0")),
            lastfm_url=member(entry, "url", default=""),
            period=response["request_arg"],
            region="global",
        )

    return _extract_chart_rows(t, "lastfm_global", ("tracks", "track"), parse_entry)


def lastfm_country_rows(t):
    def parse_entry(response, entry):
        country = response["request_arg"]
        return dict(
            _parse_lastfm_entry(entry),
            chart_name=f"Last.fm {country} Top 50",
            region="_".join(country.lower().split(" ")),
        )

    return _extract_chart_rows(t, "lastfm_country", ("tracks", "track"), parse_entry)


def release_chart_rows(t):
    def parse_entry(response, entry):
        recent_label = (
            f"Recent Releases ({2024 if '2024' in response['request_arg'] else 2023})"
        )
        return member(entry, "artist-credit") and dict(
            chart_name="MusicBrainz "
            + (
                "Popular Releases" if response["collector"] == "basic" else recent_label
            ),
            track_name=member(entry, "title"),
            artist_name=member(entry, "artist-credit", 0, "artist", "name"),
            **_texts(
                entry,
                release_date="date",
                country="country",
                musicbrainz_id="id",
                status="status",
            ),
        )

    return _extract_chart_rows(t, "musicbrainz", ("releases",), parse_entry)


def chart_rows(t):
    """Return the rows from all four chart endpoints in fetch order."""
    rows = [
        *itunes_chart_rows(t),
        *lastfm_global_rows(t),
        *lastfm_country_rows(t),
        *release_chart_rows(t),
    ]
    return sort_rows(rows, "fetched_at", "response_id", "entry_no")


def trending_rows(t):
    return [
        dict(
            r,
            position=position,
            video_id=item["id"],
            trending_date=str(r["day"]),
            region_code=r["request_arg"],
            category="music",
        )
        for r in usable(t, "video_payloads", "trending")
        for position, item in takewhile(
            lambda element: member(element[1], "id") is not None,
            enumerate_items(r, "items"),
        )
    ]


def search_result_rows(t):
    return [
        dict(
            r,
            position=position,
            video_id=video_id,
            search_query=r["request_arg"],
            search_date=str(r["day"]),
        )
        | dict(
            published_after=(
                r["day"] - timedelta(30) if r["collector"] == "enhanced" else None
            )
        )
        for r in usable(t, "video_payloads", "search")
        for position, item in enumerate_items(r, "items")
        if (video_id := member(item, "id", "videoId")) is not None
    ]


def _get_subscriber_count(t, run_id, channel_id):
    response = answers(t, "video_payloads").get((run_id, "channels", channel_id))
    return (
        text.parse_bigint(
            member(response, "doc", "items", 0, "statistics", "subscriberCount")
        )
        or 0
    )


def channel_subscribers(t):
    for run_id, endpoint, channel_id in set(
        values(screened(t, "video_payloads"), "request")
    ):
        if endpoint == "channels":
            answered = (run_id, endpoint, channel_id) in answers(t, "video_payloads")
            yield dict(
                run_id=run_id,
                channel_id=channel_id,
                answered=answered,
                subscriber_count=_get_subscriber_count(t, run_id, channel_id),
            )


def video_detail_rows(t):
    for response in usable(t, "video_payloads", "videos"):
        for position, item in enumerate_items(response, "items"):
            if member(item, "id") is None:
                continue
            row = _texts(
                member(item, "snippet"),
                title="title",
                channel_title="channelTitle",
                channel_id="channelId",
                published_at="publishedAt",
                category_id="categoryId",
                thumbnail_url="thumbnails.high.url",
            )
            for metric in ("view", "like", "comment"):
                row[f"{metric}_count"] = (
                    text.parse_bigint(member(item, "statistics", f"{metric}Count")) or 0
                )
            yield dict(
                response | row,
                item_no=position,
                video_id=item["id"],
                description=member(item, "snippet", "description", default="")[:500],
                tags=member(item, "snippet", "tags", default=[]),
                duration=member(item, "contentDetails", "duration", default=""),
                subscriber_count=_get_subscriber_count(
                    t, response["run_id"], row["channel_id"] or None
                ),
            )


def discovered_video_ids(t):
    details_by_key = group_rows(video_detail_rows(t), "run_id", "video_id")
    existing_videos = group_rows(t.youtube_videos, "video_id")
    discovered = group_rows(
        trending_rows(t) + search_result_rows(t), "run_id", "video_id"
    )
    for key, rows in discovered.items():
        hit_counts = {
            f"{endpoint}_hits": values(rows, "endpoint").count(endpoint)
            for endpoint in ("trending", "search")
        }
        yield dict(
            rows[0],
            has_details=key in details_by_key,
            is_stored=key[1] in existing_videos,
            **hit_counts,
        )


def trending_reach(t):
    videos_by_id = {
        row["video_id"]: row for row in [*t.youtube_videos, *video_detail_rows(t)]
    }
    for video_id, rows in group_rows(trending_rows(t), "video_id").items():
        streaks: dict[date, int] = {}
        for day in sorted(values(rows, "day")):
            streaks[day] = streaks.get(day - timedelta(1), 0) + 1
        yield dict(
            videos_by_id.get(
                video_id, dict(video_id=video_id, title=None, view_count=None)
            ),
            regions=len(set(values(rows, "region_code"))),
            days=len(streaks),
            best_position=min(values(rows, "position")),
            first_date=min(streaks),
            last_date=max(streaks),
            longest_streak=max(streaks.values()),
        )


def _get_quota_cost(response):
    items = member(response["doc"], "items", default=[])
    if response["endpoint"] == "trending":
        return len(items) * all(member(item, "id") is not None for item in items)
    requested_id_count = sum(map(bool, response["request_arg"].split(",")))
    return {
        "search": 100,
        "videos": requested_id_count,
        "channels": int(bool(items)),
    }.get(response["endpoint"], 1)


def quota_by_endpoint(t):
    enhanced_rows = [
        row for row in screened(t, "video_payloads") if row["collector"] == "enhanced"
    ]
    for rows in group_rows(enhanced_rows, "run_id", "endpoint").values():
        charged_rows = [row for row in rows if row["verdict"] == "usable"]
        yield dict(
            rows[0],
            responses=len(rows),
            charged_responses=len(charged_rows),
            units=sum(map(_get_quota_cost, charged_rows)),
        )


def quota_report(t):
    for run_id, rows in group_rows(quota_by_endpoint(t), "run_id").items():
        used = sum(values(rows, "units"))
        remaining = 10_000 - used
        yield dict(
            run_id=run_id,
            total_quota=10_000,
            used_quota=used,
            remaining_quota=remaining,
            efficiency=used / 100,
            estimated_videos_possible=remaining,
            estimated_searches_possible=remaining // 100,
        )

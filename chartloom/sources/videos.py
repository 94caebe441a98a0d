"""Extract trending lists, searches, channels and video details from video service responses.

Every `responses` argument is the output of `parse_video_responses`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by

from chartloom.functions.parsing import parse_count
from chartloom.operators.keyed import lookup_join
from chartloom.sources.responses import FETCH_DAY_EXPR, parse, usable

MAX_DESCRIPTION_LENGTH = 500
SEARCH_WINDOW_DAYS = 30
DETAIL_ORDER = ("fetched_at", "response_id", "item_no")

RESPONSE_SCHEMAS = {
    "trending": "items array<struct<id: string>>",
    "search": "items array<struct<id: struct<videoId: string>>>",
    "channels": "items array<struct<statistics: struct<subscriberCount: string>>>",
    "videos": """items array<struct<
        id: string,
        snippet: struct<
            title: string, channelTitle: string, channelId: string, publishedAt: string,
            description: string, tags: array<string>, categoryId: string,
            thumbnails: struct<high: struct<url: string>>>,
        statistics: struct<viewCount: string, likeCount: string, commentCount: string>,
        contentDetails: struct<duration: string>>>""",
}


def parse_video_responses(payloads: DataFrame) -> DataFrame:
    """Validate, parse and deduplicate the responses in `video_payloads`."""
    return parse(payloads, RESPONSE_SCHEMAS)


def _items(responses: DataFrame, endpoint: str) -> DataFrame:
    return usable(responses, endpoint).selectExpr(
        "*", f"posexplode({endpoint}.items) as (place, item)"
    )


def trending_rows(responses: DataFrame) -> DataFrame:
    """Return trending positions by date and region, truncating each list at its first null ID."""
    first_null_id_expr = (
        "array_position(transform(trending.items, item -> item.id is null), true)"
    )
    items = _items(
        responses.selectExpr("*", f"{first_null_id_expr} as first_gap"), "trending"
    )
    return items.filter("first_gap = 0 or place + 1 < first_gap").selectExpr(
        "response_id",
        "place + 1L as position",
        "run_id",
        "collector",
        "item.id as video_id",
        f"{FETCH_DAY_EXPR} as trending_date",
        "request_arg as region_code",
        "'music' as category",
        "fetched_at",
    )


def search_rows(responses: DataFrame) -> DataFrame:
    """Return ranked search results. Non-video results are dropped, leaving rank gaps."""
    cutoff_date_expr = f"date_sub(date(fetched_at), {SEARCH_WINDOW_DAYS})"
    video_results = _items(responses, "search").filter("item.id.videoId is not null")
    return video_results.selectExpr(
        "response_id",
        "place + 1L as position",
        "run_id",
        "collector",
        "item.id.videoId as video_id",
        "request_arg as search_query",
        f"{FETCH_DAY_EXPR} as search_date",
        f"if(collector = 'enhanced', {cutoff_date_expr}, null) as published_after",
        "fetched_at",
    )


def extract_channel_subscribers(responses: DataFrame) -> DataFrame:
    """Return the subscriber count per run and requested channel, or 0 if no response is usable."""
    channel_responses = responses.filter("endpoint = 'channels'").selectExpr(
        "run_id",
        "request_arg as channel_id",
        "get(channels.items, 0).statistics.subscriberCount as subscribers",
        "if(verdict = 'usable', struct(fetched_at, response_id), null) as usable_at",
    )
    return channel_responses.groupBy("run_id", "channel_id").agg(
        expr("count(usable_at) > 0 as answered"),
        parse_count(min_by("subscribers", "usable_at")).alias("subscriber_count"),
    )


def extract_detail_rows(responses: DataFrame) -> DataFrame:
    """Return one typed row per video in each details response.

    Missing text fields default to an empty string and invalid counts to 0.
    """
    videos = _items(responses, "videos").filter("item.id is not null")
    count_columns = {
        f"{metric}_count": parse_count(f"item.statistics.{metric}Count")
        for metric in ("view", "like", "comment")
    }
    return videos.withColumns(count_columns).selectExpr(
        "response_id",
        "place + 1L as item_no",
        "run_id",
        "collector",
        "fetched_at",
        "item.id as video_id",
        "coalesce(item.snippet.title, '') as title",
        "coalesce(item.snippet.channelTitle, '') as channel_title",
        "coalesce(item.snippet.channelId, '') as channel_id",
        "coalesce(item.snippet.publishedAt, '') as published_at",
        *count_columns,
        "coalesce(item.contentDetails.duration, '') as duration",
        f"left(coalesce(item.snippet.description, ''), {MAX_DESCRIPTION_LENGTH}) as description",
        "coalesce(item.snippet.tags, array()) as tags",
        "coalesce(item.snippet.categoryId, '') as category_id",
        "coalesce(item.snippet.thumbnails.high.url, '') as thumbnail_url",
    )


def with_subscribers(details: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the channel's `subscriber_count` from the same run to detail rows, after `comment_count`."""
    channels = (
        extract_channel_subscribers(responses)
        .filter("channel_id != ''")
        .drop("answered")
    )
    columns = details.columns
    columns.insert(columns.index("comment_count") + 1, "subscriber_count")
    joined = lookup_join(details, channels, ["run_id", "channel_id"])
    return joined.fillna({"subscriber_count": 0}).select(*columns)

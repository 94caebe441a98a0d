"""Video discovery, trending and API quota reports for the video collectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chartloom.operators.keyed import last_by_key, lookup_join, union_all
from chartloom.sources import videos

SEARCH_COST = 100

# Quota units charged per usable response, by endpoint. Any other endpoint costs 1.
QUOTA_UNITS = {
    "search": str(SEARCH_COST),
    "trending": "if(forall(trending.items.id, id -> id is not null), size(trending.items), 0)",
    "videos": "array_size(array_remove(split(request_arg, ','), ''))",
    "channels": "if(array_size(channels.items) > 0, 1, 0)",
}


def discovered_videos(responses: DataFrame, stored_videos: DataFrame) -> DataFrame:
    """Return each run's distinct trending and search videos, flagging those with details."""
    occurrences = union_all(
        df.selectExpr("run_id", "video_id", f"true as {flag}")
        for flag, df in (
            ("trended", videos.trending_rows(responses)),
            ("found", videos.search_rows(responses)),
            ("detailed", videos.extract_detail_rows(responses)),
        )
    )
    per_run = occurrences.groupBy("run_id", "video_id").agg(
        expr("count(trended) as trending_hits"),
        expr("count(found) as search_hits"),
        expr("count(detailed) > 0 as has_details"),
    )
    stored_ids = stored_videos.selectExpr("video_id", "true as is_stored").distinct()
    discovered = per_run.filter("trending_hits + search_hits > 0")
    return lookup_join(discovered, stored_ids, ["video_id"]).fillna(
        {"is_stored": False}
    )


def trending_reach(responses: DataFrame, stored_videos: DataFrame) -> DataFrame:
    """Summarise each video's trending regions and days, with its latest title and view count."""
    trending = videos.trending_rows(responses)
    region_counts = trending.groupBy("video_id").agg(
        expr("count(distinct region_code) as regions")
    )
    positions = trending.selectExpr(
        "video_id", "position", "date(trending_date) as day"
    )
    daily_best = positions.groupBy("video_id", "day").agg(expr("min(position) as best"))

    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_expr = "date_sub(day, row_number() over (partition by video_id order by day)) as streak"
    streaks = (
        daily_best.selectExpr("*", streak_expr)
        .groupBy("video_id", "streak")
        .agg(
            expr("count(1) as length"),
            expr("min(best) as best"),
            expr("min(day) as first_day"),
            expr("max(day) as last_day"),
        )
    )
    trending_stats = streaks.groupBy("video_id").agg(
        expr("sum(length) as days"),
        expr("min(best) as best_position"),
        expr("min(first_day) as first_date"),
        expr("max(last_day) as last_date"),
        expr("max(length) as longest_streak"),
    )

    # A stored row has no fetch time, so it sorts before every fetched one.
    detail_columns = ["video_id", "title", "view_count"]
    details = union_all(
        [
            stored_videos.select(*detail_columns, "id"),
            videos.extract_detail_rows(responses).select(
                *detail_columns, *videos.DETAIL_ORDER
            ),
        ]
    )
    latest = last_by_key(details, ["video_id"], [*videos.DETAIL_ORDER, "id"]).select(
        *detail_columns
    )
    return region_counts.join(trending_stats, "video_id").join(
        latest, "video_id", "left"
    )


def quota_by_endpoint(responses: DataFrame) -> DataFrame:
    """Count total responses, usable responses and quota units per run and endpoint."""
    cases = " ".join(
        f"when '{endpoint}' then {units}" for endpoint, units in QUOTA_UNITS.items()
    )
    return responses.groupBy("run_id", "endpoint").agg(
        expr("count(1) as responses"),
        expr("count_if(verdict = 'usable') as charged_responses"),
        expr(
            f"sum(if(verdict = 'usable', case endpoint {cases} else 1 end, 0)) as units"
        ),
    )


def quota_report(responses: DataFrame, daily_quota: int) -> DataFrame:
    """Report quota usage per run and estimate how many videos or searches the remainder allows."""
    usage = (
        quota_by_endpoint(responses)
        .groupBy("run_id")
        .agg(expr("sum(units) as used_quota"))
    )
    remaining = f"({daily_quota}L - used_quota)"
    return usage.selectExpr(
        "run_id",
        f"{daily_quota}L as total_quota",
        "used_quota",
        f"{remaining} as remaining_quota",
        f"100 * used_quota / {daily_quota} as efficiency",
        f"{remaining} as estimated_videos_possible",
        f"floor({remaining} / {SEARCH_COST}) as estimated_searches_possible",
    )

"""Daily social metrics, growth rates and buzz scores.

Readings are deduplicated to one row per track, platform and day before any window is applied, so
a window partition holds one row per calendar day no matter how often a viral track was polled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from chartloom.operators.keyed import last_by_key
from chartloom.operators.ordering import running_total
from chartloom.schemas import SOCIAL_COUNT_COLUMNS, SOCIAL_METRICS

READING_ORDER = ("created_at", "reading_id")
GROWTH_PLATFORMS = ("tiktok", "youtube")

# Engagement weights relative to one view. Higher-effort actions are stronger signals.
BUZZ_WEIGHTS = {
    "view_count": 1,
    "like_count": 5,
    "comment_count": 10,
    "share_count": 20,
    "video_count": 50,
}

_SERIES_WINDOW = "over (partition by track_id, platform order by collected_date)"


def daily_metrics(readings: DataFrame, /, **aggregates: str) -> DataFrame:
    """Return the latest reading per track, platform and day, filling nulls with defaults.

    `aggregates` are SQL aggregate expressions evaluated over all readings for that key.
    """
    latest_readings = last_by_key(
        readings, SOCIAL_METRICS.key, READING_ORDER, **aggregates
    )
    return latest_readings.fillna(0, SOCIAL_COUNT_COLUMNS).fillna(
        {"additional_data": "{}"}
    )


def video_metrics(details: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate video details into daily track metrics, using `links` to map videos to tracks.

    For each day on which any of a track's videos was fetched, the totals include the latest known
    counts of all its videos. They are computed as a running sum of per-video deltas, which avoids
    forward-filling videos across days on which they were not fetched.
    """
    count_columns = ("view_count", "like_count", "comment_count")
    order_by = ("fetched_at", "response_id", "item_no")
    snapshots = details.selectExpr(
        "video_id", "date(fetched_at) as collected_date", *order_by, *count_columns
    )
    daily_snapshots = last_by_key(snapshots, ["video_id", "collected_date"], order_by)
    video_window = "over (partition by video_id order by collected_date)"
    video_deltas = daily_snapshots.join(
        links.select("video_id", "track_id").dropna(), "video_id"
    ).selectExpr(
        *("track_id", "collected_date", "video_id", "fetched_at"),
        *(
            f"cast({name} as decimal(20)) - lag({name}, 1, 0) {video_window} as {name}"
            for name in count_columns
        ),
        f"int(row_number() {video_window} = 1) as video_count",
    )
    count_columns += ("video_count",)
    track_deltas = video_deltas.groupBy("track_id", "collected_date").agg(
        F.min("video_id").alias("platform_track_id"),
        F.max("fetched_at").alias("created_at"),
        *(F.sum(name).alias(name) for name in count_columns),
    )
    track_window = "over (partition by track_id order by collected_date)"
    return track_deltas.selectExpr(
        *("track_id", "'youtube' as platform", "collected_date", "platform_track_id"),
        *(
            f"try_cast(sum({name}) {track_window} as bigint) as {name}"
            for name in count_columns
        ),
        "created_at",
    )


def with_growth(daily_readings: DataFrame) -> DataFrame:
    """Add the change in views since the previous collection day for each track and platform."""
    previous_views = f"lag(view_count) {_SERIES_WINDOW}"
    return daily_readings.selectExpr(
        "*",
        f"lag(collected_date) {_SERIES_WINDOW} as previous_date",
        f"view_count - {previous_views} as view_gain",
        f"try_divide(view_count - {previous_views}, {previous_views}) as growth_rate",
    )


def daily_track_buzz(daily_readings: DataFrame) -> DataFrame:
    """Compute the buzz score to date and per-platform growth for each track and collection day.

    `buzz_score` is ln(1 + weighted engagement), with engagement summed over the latest metrics of
    every platform, including those with no reading that day. The growth columns are structs to
    distinguish a missing reading (null struct) from an undefined growth rate (null `rate`).
    """
    engagement_expr = " + ".join(
        f"cast(greatest({column}, 0) as decimal(24, 0)) * {weight}"
        for column, weight in BUZZ_WEIGHTS.items()
    )
    platform_deltas = with_growth(
        daily_readings.selectExpr("*", f"{engagement_expr} as engagement")
    ).selectExpr(
        "*", f"engagement - coalesce(lag(engagement) {_SERIES_WINDOW}, 0) as change"
    )
    growth_exprs = {
        f"{platform}_growth": f"if(platform = '{platform}', struct(growth_rate as rate), null)"
        for platform in GROWTH_PLATFORMS
    }
    track_deltas = platform_deltas.groupBy("track_id", "collected_date").agg(
        F.expr("sum(change) as change"),
        F.expr("count(1) as platforms_read"),
        *(F.expr(f"max({expr}) as {name}") for name, expr in growth_exprs.items()),
    )
    total_engagement = (
        "sum(change) over (partition by track_id order by collected_date)"
    )
    return track_deltas.selectExpr(
        "* except (change)",
        f"log1p(double({total_engagement})) as buzz_score",
        f"log1p(double({total_engagement})) - log1p(double({total_engagement} - change)) as buzz_change",
    )


def buzz_ranking(daily_readings: DataFrame, tracks: DataFrame) -> DataFrame:
    """Rank the tracks collected each day by descending buzz score, breaking ties by track id."""
    output_columns = [
        "track_id",
        "track_name",
        "buzz_score",
        "buzz_change",
        "platforms_read",
    ]
    track_names = tracks.selectExpr("id as track_id", "name as track_name")
    scored = (
        daily_track_buzz(daily_readings)
        .join(track_names, "track_id", "left")
        .select("collected_date", *output_columns)
    )
    order_by = [desc("buzz_score"), "track_id"]
    ranked = running_total(scored, ["collected_date"], order_by, lit(1), "buzz_rank")
    return ranked.select("collected_date", "buzz_rank", *output_columns)

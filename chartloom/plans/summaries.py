"""Summary statistics for stored tables and landed responses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    desc,
    desc_nulls_last,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
    xxhash64,
)

from chartloom import schemas
from chartloom.functions.parsing import parse_date
from chartloom.operators.keyed import combine_summaries, union_all
from chartloom.sources.responses import REQUEST_KEY

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def daily_chart_summary(charts: DataFrame) -> DataFrame:
    """Return entry counts and collection times per chart and day, most recently collected first."""
    daily_stats = charts.groupBy("chart_name", "chart_date").agg(
        expr("count(1) as entry_count"),
        expr("min(created_at) as first_collected"),
        expr("max(created_at) as last_collected"),
    )
    return daily_stats.orderBy(desc_nulls_last("last_collected"))


def summarise_charts(charts: DataFrame) -> DataFrame:
    """Return the entry count, position range and latest date per chart, largest chart first."""
    chart_stats = charts.groupBy("chart_name").agg(
        expr("count(1) as entry_count"),
        expr("min(position) as top_position"),
        expr("max(position) as bottom_position"),
        expr("max(chart_date) as latest_date"),
    )
    return chart_stats.orderBy(desc("entry_count"), "chart_name")


def chart_statistics(charts: DataFrame) -> DataFrame:
    """Return a one-row summary of the chart table: counts, date range and entries per service."""
    daily_stats = charts.groupBy("chart_name", "chart_date").agg(
        expr("count(1) as n"), expr("max(position) as depth")
    )

    def build_count_expr(prefix: str) -> str:
        return f"coalesce(sum(if(startswith(chart_name, '{prefix}'), n, 0)), 0)"

    market_expr = "nullif(regexp_extract(chart_name, '^iTunes Top [0-9]+ (.+)'), '')"
    return daily_stats.withColumn("day", parse_date("chart_date")).selectExpr(
        "coalesce(sum(n), 0) as chart_entries",
        "count(distinct chart_name) as unique_charts",
        f"count(distinct {market_expr}) as store_markets",
        "count(distinct day) as chart_days",
        "min(day) as first_chart_date",
        "max(day) as last_chart_date",
        "max(depth) as deepest_position",
        f"{build_count_expr('iTunes')} as itunes_entries",
        f"{build_count_expr('Last.fm')} as lastfm_entries",
        f"{build_count_expr('MusicBrainz')} as musicbrainz_entries",
    )


def video_statistics(videos: DataFrame) -> DataFrame:
    """Return one row of summary metrics for the stored videos."""
    return videos.selectExpr(
        "count(1) as total_videos",
        "coalesce(avg(view_count), 0d) as avg_views",
        "coalesce(max(view_count), 0) as max_views",
        "coalesce(avg(like_count), 0d) as avg_likes",
        "count(distinct channel_title) as unique_channels",
        "min(published_at) as earliest_video",
        "max(published_at) as latest_video",
    )


def catalog_statistics(
    read_table: Callable[[schemas.Table], DataFrame], popularity_threshold: int
) -> DataFrame:
    """Return one row with the row counts and summary metrics of the catalog tables."""
    social_metric_keys = (
        read_table(schemas.SOCIAL_READINGS)
        .select(*schemas.SOCIAL_METRICS.key)
        .distinct()
    )
    metrics = combine_summaries(
        read_table(schemas.ARTISTS).selectExpr("count(1) as artists_count"),
        read_table(schemas.TRACKS).selectExpr(
            "count(1) as tracks_count",
            f"count_if(popularity > {popularity_threshold}) as high_popularity_tracks",
            "count(distinct artist_id) as unique_artists_with_tracks",
        ),
        read_table(schemas.AUDIO_FEATURES).selectExpr(
            "count(1) as audio_features_count"
        ),
        read_table(schemas.CHART_ENTRIES).selectExpr("count(1) as chart_entries_count"),
        social_metric_keys.selectExpr("count(1) as social_metrics_count"),
        read_table(schemas.POPULARITY_LABELS).selectExpr(
            "count(1) as popularity_labels_count",
            "count_if(is_hit) as labeled_hits",
            "coalesce(avg(streams_first_week), 0d) as avg_first_week_streams",
        ),
        read_table(schemas.PREDICTIONS).selectExpr("count(1) as predictions_count"),
    )
    return metrics.select(
        sorted(metrics.columns, key=lambda name: not name.endswith("_count"))
    )


def estimate_distinct_counts(charts: DataFrame) -> DataFrame:
    """Estimate distinct track and artist counts per chart and overall in a single scan.

    The overall estimate merges the per-chart HyperLogLog sketches. Names are hashed first because
    sketches ignore empty strings.
    """
    entities = ("track", "artist")
    sketches = charts.groupBy("chart_name").agg(
        expr("count(1) as n"),
        *(
            hll_sketch_agg(xxhash64(f"{entity}_name"), _SKETCH_BITS).alias(entity)
            for entity in entities
        ),
    )
    scoped_sketches = sketches.selectExpr(
        "stack(2, 'chart', chart_name, 'all', '') as (scope, chart_name)",
        "n",
        *entities,
    )
    default_total_row = charts.sparkSession.sql(
        "select 'all' as scope, '' as chart_name, 0L as n"
    )
    return (
        union_all([scoped_sketches.filter("chart_name is not null"), default_total_row])
        .groupBy("scope", "chart_name")
        .agg(
            expr("sum(n) as entry_count"),
            *(
                hll_sketch_estimate(hll_union_agg(entity, True)).alias(
                    f"unique_{entity}s"
                )
                for entity in entities
            ),
        )
    )


def stream_quantiles(entries: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the median and 95th percentile of streams per chart, region and month.

    Each estimate is a value from its group, with a relative rank error of at most 1/`accuracy`.
    """
    monthly_groups = entries.filter("streams is not null").groupBy(
        "chart_name", "region_code", trunc("chart_date", "month").alias("chart_month")
    )
    quantiles = monthly_groups.agg(
        expr("count(1) as entries"),
        percentile_approx("streams", [0.5, 0.95], accuracy).alias("marks"),
    )
    return quantiles.selectExpr(
        "* except (marks)", "marks[0] as median_streams", "marks[1] as p95_streams"
    )


def source_reliability(validated_responses: DataFrame) -> DataFrame:
    """Report usable responses, unanswered requests and maximum delay per endpoint and day."""
    request_key = ["source_table", *REQUEST_KEY]
    daily_requests = validated_responses.groupBy(
        *request_key, expr("date(fetched_at) as fetch_date")
    ).agg(
        expr("count(1) as n"),
        expr("count_if(verdict = 'usable') as good"),
        expr("max(landed_at - fetched_at) as delay"),
    )
    flagged_requests = daily_requests.selectExpr(
        "*", f"sum(good) over (partition by {', '.join(request_key)}) = 0 as unanswered"
    )
    return flagged_requests.groupBy("source_table", "endpoint", "fetch_date").agg(
        expr("sum(n) as responses"),
        expr("sum(good) as usable"),
        expr("100 * sum(good) / sum(n) as usable_percent"),
        expr("count_if(unanswered) as unanswered_requests"),
        expr("bigint(floor(cast(max(delay) as decimal(24, 6)))) as max_delay_seconds"),
    )

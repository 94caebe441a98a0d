"""Queries that validate landed API responses and flatten them into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom import schemas
from chartloom.jobs.intake import screen_responses
from chartloom.plans import summaries, video_activity
from chartloom.settings import DEFAULTS
from chartloom.sources import charts, videos
from chartloom.sources.responses import validate_responses
from chartloom.sources.warehouse import Warehouse


def _read_chart_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.parse_chart_responses(
        Warehouse(spark, data_dir).read(schemas.CHART_PAYLOADS)
    )


def _videos(spark: SparkSession, data_dir: str, scope: str = "true") -> DataFrame:
    return videos.parse_video_responses(
        Warehouse(spark, data_dir).read(schemas.VIDEO_PAYLOADS).filter(scope)
    )


def response_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's validation status and whether it was selected for its request."""
    validated_df = screen_responses(Warehouse(spark, data_dir))
    return validated_df.select(
        "source_table", "response_id", "run_id", "endpoint", "verdict", "is_answer"
    )


def source_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reliability and latency per endpoint and day."""
    warehouse = Warehouse(spark, data_dir)
    return summaries.source_reliability(
        validate_responses(
            {table.name: warehouse.read(table) for table in schemas.PAYLOAD_TABLES}
        )
    )


def itunes_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the iTunes charts for all markets into ranked rows."""
    return charts.itunes_rows(_read_chart_responses(spark, data_dir))


def lastfm_global_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the Last.fm global charts for all periods into ranked rows."""
    return charts.lastfm_global_rows(_read_chart_responses(spark, data_dir))


def lastfm_country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the Last.fm country charts into ranked rows."""
    return charts.lastfm_country_rows(_read_chart_responses(spark, data_dir))


def release_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten release listings into chart rows, keeping releases with an artist credit."""
    return charts.release_rows(_read_chart_responses(spark, data_dir))


def trending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trending video positions by region and date."""
    return videos.trending_rows(_videos(spark, data_dir)).drop("fetched_at")


def search_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video search result with its rank."""
    return videos.search_rows(_videos(spark, data_dir)).drop("fetched_at")


def channel_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriber count per run and channel."""
    return videos.extract_channel_subscribers(_videos(spark, data_dir))


def video_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched video as a typed row with its channel's subscriber count."""
    responses_df = _videos(spark, data_dir)
    return videos.with_subscribers(
        videos.extract_detail_rows(responses_df), responses_df
    )


def discovered_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos discovered in each run, flagging those still missing details."""
    existing_df = Warehouse(spark, data_dir).read(schemas.YOUTUBE_VIDEOS)
    return video_activity.discovered_videos(_videos(spark, data_dir), existing_df)


def trending_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trending video's region count and trending duration."""
    existing_df = Warehouse(spark, data_dir).read(schemas.YOUTUBE_VIDEOS)
    return video_activity.trending_reach(_videos(spark, data_dir), existing_df)


def quota_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report video API quota usage for each enhanced collector run."""
    return video_activity.quota_report(
        _videos(spark, data_dir, "collector = 'enhanced'"), DEFAULTS.daily_quota
    )


def quota_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quota usage by endpoint for each enhanced collector run."""
    return video_activity.quota_by_endpoint(
        _videos(spark, data_dir, "collector = 'enhanced'")
    )

"""Row-level cleaning of the chart and video tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, map_entries

from chartloom.functions import parsing, text
from chartloom.functions.titles import split_title

VIDEO_RECORD_COLUMNS = (
    "id",
    "video_id",
    "clean_title",
    "clean_channel",
    "final_artist",
    "final_track",
    "view_count",
    "like_count",
    "comment_count",
    "duration_seconds",
    "tags_list",
)


def raw_names(charts: DataFrame, videos: DataFrame) -> DataFrame:
    """Return the raw (source, id, title, credit) of every chart row and video."""
    chart_names = charts.selectExpr("'chart'", "id", "track_name", "artist_name")
    video_names = videos.selectExpr("'youtube'", "id", "title", "channel_title")
    return chart_names.union(video_names).toDF("source", "id", "title", "credit")


def with_chart_names(charts: DataFrame) -> DataFrame:
    """Add clean_track_name and clean_artist_name, plus lowercase copies `track` and `artist`."""
    cleaned = charts.withColumns(
        {
            "clean_track_name": text.clean_track_title("track_name"),
            "clean_artist_name": text.clean_artist_name("artist_name"),
        }
    )
    return cleaned.selectExpr(
        "*", "lower(clean_track_name) as track", "lower(clean_artist_name) as artist"
    )


def with_title_parts(videos: DataFrame, repair: bool = False) -> DataFrame:
    """Add clean_title, the number of the pattern it matches, and the extracted artist and track."""
    title = text.repair_quotes("title") if repair else "title"
    return (
        videos.withColumn("clean_title", text.clean_track_title(title))
        .withColumn("parts", split_title("clean_title", artist_after_by=repair))
        .selectExpr(
            "* except (parts)",
            "parts.form as form",
            "parts.artist as extracted_artist",
            "coalesce(parts.track, clean_title) as extracted_track",
        )
    )


def video_records(videos: DataFrame, repair: bool = False) -> DataFrame:
    """Convert every video to a track record; final_artist and final_track may be empty.

    The artist falls back to the channel if the title has none. `repair` fixes four legacy quirks
    that existing datasets were built with: garbled quotes left unchanged, "ft" rewritten inside
    words, "Song by Artist" parsed with its parts swapped, and durations with hours parsed as 0.
    """
    channel = text.repair_quotes("channel_title") if repair else "channel_title"
    parse_duration = (
        parsing.full_duration_seconds if repair else parsing.short_duration_seconds
    )
    # Spark collapses all projections between two UDF calls, which would duplicate the title
    # cleaning expression at every use. To avoid that, clean the channel right before the title.
    videos_with_channel = videos.withColumn(
        "clean_channel", text.clean_artist_name(channel, whole_words=repair)
    )
    parsed = with_title_parts(videos_with_channel, repair).withColumns(
        {
            "duration_seconds": parse_duration("duration"),
            "tags_list": parsing.parse_list("tags"),
        }
    )
    return parsed.fillna(0, ["view_count", "like_count", "comment_count"]).selectExpr(
        "*",
        "coalesce(nullif(extracted_artist, ''), clean_channel) as final_artist",
        "coalesce(nullif(extracted_track, ''), clean_title) as final_track",
    )


def parse_chart_extras(charts: DataFrame) -> DataFrame:
    """Parse the source-specific JSON of each chart row into typed columns.

    Missing and malformed JSON are treated as an empty object; `info_state` distinguishes them.
    """

    def get_field(key: str) -> Column:
        return expr(f"try_element_at(filter(members, m -> m.key = '{key}'), -1).value")

    parsed = charts.withColumn(
        "members", map_entries(parsing.parse_object("additional_info"))
    )
    return parsed.select(
        "id",
        expr("""case when coalesce(additional_info, '') = '' then 'missing'
                    when members is null then 'broken' else 'ok' end as info_state"""),
        expr("coalesce(array_size(array_distinct(members.key)), 0L) as member_count"),
        *(get_field(key).alias(key) for key in ("genre", "release_date", "region")),
        *(
            parsing.parse_digits(get_field(key)).alias(key)
            for key in ("playcount", "listeners")
        ),
    )

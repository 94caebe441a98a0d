"""Reports on the unified dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from chartloom.functions.parsing import count_non_null, parse_date
from chartloom.operators.keyed import combine_summaries
from chartloom.schemas import CLEANED_MUSIC_DATA

_DATA_COLUMNS = [
    column for column in CLEANED_MUSIC_DATA.columns if column != "source_id"
]
_SOURCE_COUNT_AGGREGATES = (
    "count_if(source = 'chart') as chart_records",
    "count_if(source = 'youtube') as youtube_records",
)


def _top_by_record_count(artists: DataFrame, limit: int) -> DataFrame:
    return artists.orderBy(desc("records"), "artist_name").limit(limit)


def top_artists(dataset: DataFrame, limit: int) -> DataFrame:
    """Rank the top artists by record count, then name, with their chart and video metrics."""
    artist_stats = dataset.groupBy("artist_name").agg(
        expr("count(1) as records"),
        *map(expr, _SOURCE_COUNT_AGGREGATES),
        expr("min(if(chart_position >= 1, chart_position, null)) as best_position"),
        expr("coalesce(sum(view_count), 0) as total_views"),
    )
    metric_columns = artist_stats.columns[1:]
    top_artist_stats = _top_by_record_count(artist_stats, limit)
    ranked = top_artist_stats.selectExpr(
        f"sort_array(collect_list(struct(-records, {', '.join(artist_stats.columns)}))) as ranked"
    )
    return ranked.selectExpr("posexplode(ranked) as (place, artist)").selectExpr(
        "artist.artist_name",
        "place + 1L as artist_rank",
        *(f"artist.{column}" for column in metric_columns),
    )


def chart_distribution(dataset: DataFrame) -> DataFrame:
    """Count the dataset's chart records per chart."""
    chart_records = dataset.filter("source = 'chart' and chart_name is not null")
    return chart_records.groupBy("chart_name").agg(expr("count(1) as records"))


def _collect_counts(counts: DataFrame, name_column: str, alias: str) -> DataFrame:
    sorted_expr = (
        f"sort_array(collect_list(struct(-records as fewer, {name_column} as name)))"
    )
    return counts.selectExpr(
        f"transform({sorted_expr}, e -> struct(e.name as name, -e.fewer as records)) as {alias}"
    )


def dataset_metrics(dataset: DataFrame, top_n: int) -> DataFrame:
    """Return one row of counts, top artists, chart distribution, completeness and duplicate rate."""
    totals = dataset.withColumn("filled", count_non_null(_DATA_COLUMNS)).selectExpr(
        "count(1) as total_records",
        *_SOURCE_COUNT_AGGREGATES,
        "count(distinct track_name) as unique_tracks",
        "count(distinct artist_name) as unique_artists",
        "sum(filled) as filled",
    )
    artist_counts = dataset.groupBy("artist_name").agg(expr("count(1) as records"))
    return combine_summaries(
        totals,
        _collect_counts(
            _top_by_record_count(artist_counts, top_n), "artist_name", "top_artists"
        ),
        _collect_counts(
            chart_distribution(dataset), "chart_name", "chart_distribution"
        ),
    ).selectExpr(
        "* except (filled)",
        f"try_divide(100 * filled, {len(_DATA_COLUMNS)} * total_records) as completeness",
        "try_divide(100 * (total_records - unique_tracks), total_records) as duplicate_rate",
    )


def with_reliability(metrics: DataFrame, baseline_records: int) -> DataFrame:
    """Add growth over a baseline and source coverage indicators to the `dataset_metrics` output."""
    return metrics.selectExpr(
        "*",
        "try_divide(unique_tracks, total_records) as unique_track_ratio",
        f"total_records / {baseline_records} as improvement_factor",
        "bigint(size(chart_distribution)) as chart_sources_count",
        "chart_records > 0 as itunes_working",
        "exists(chart_distribution, chart -> contains(chart.name, 'Last.fm')) as lastfm_working",
        "youtube_records > 0 as youtube_working",
    )


def with_status(metrics: DataFrame) -> DataFrame:
    """Prepend a `status` column. For an empty dataset, it is "failed" and all metrics are null."""
    return metrics.selectExpr(
        "if(total_records > 0, 'success', 'failed') as status",
        *(
            f"if(total_records > 0, {column}, null) as {column}"
            for column in metrics.columns
        ),
    )


def song_history(
    dataset: DataFrame, chart_lineage: DataFrame, video_lineage: DataFrame
) -> DataFrame:
    """Aggregate each unified song's chart and video history over all rows merged into it."""
    song_key = ["source", "source_id"]
    final_key_exprs = ("final_source as source", "final_id as source_id")

    # Charts and days have low cardinality per song, so collect_set keeps the shuffle small. Distinct
    # counts would shuffle a row per song, chart and day (nearly the whole table), then shuffle again.
    chart_rows = chart_lineage.filter("fate != 'dropped'").withColumn(
        "day", parse_date("chart_date")
    )
    chart_stats = chart_rows.groupBy(*map(expr, final_key_exprs)).agg(
        expr("count(1) as chart_rows"),
        expr("bigint(size(collect_set(chart_name))) as charts"),
        expr("min(if(position >= 1, position, null)) as peak_position"),
        expr("bigint(size(collect_set(day))) as chart_days"),
        expr("min(day) as first_charted"),
        expr("max(day) as last_charted"),
    )
    video_stats = video_lineage.groupBy(*map(expr, final_key_exprs)).agg(
        expr("count(1) as videos"), expr("sum(view_count) as total_views")
    )
    songs = dataset.select(*song_key, "track_name", "artist_name")
    history = songs.join(chart_stats, song_key, "left").join(
        video_stats, song_key, "left"
    )
    return history.fillna(
        0, ["chart_rows", "charts", "chart_days", "videos", "total_views"]
    )

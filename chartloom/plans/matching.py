"""Analyze near-duplicate chart spellings and match songs across tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lower

from chartloom.functions.parsing import parse_date
from chartloom.functions.text import clean_artist_name, clean_track_title, match_key
from chartloom.operators.classes import match_spellings, merge_equivalent_classes
from chartloom.operators.components import connected_components
from chartloom.operators.keyed import first_by_key, lookup_join
from chartloom.operators.search import Search
from chartloom.operators.similarity_join import (
    NAME_COLUMNS,
    find_similar_across,
    find_similar_spellings,
)
from chartloom.operators.staging import repartition_small_input, stage, stage_with_count
from chartloom.plans.cleaning import with_chart_names

_RAW_NAME_COLUMNS = ["track_name", "artist_name"]


def _spellings(rows: DataFrame, id_column: str) -> DataFrame:
    """Clean each distinct raw name pair once, then count rows per lowercased (track, artist)."""
    raw_counts = rows.groupBy(*_RAW_NAME_COLUMNS).agg(
        expr(f"min({id_column}) as id"), expr("count(1) as copies")
    )
    cleaned_counts = (
        with_chart_names(repartition_small_input(raw_counts))
        .groupBy(*NAME_COLUMNS)
        .agg(expr("min(id) as id"), expr("sum(copies) as copies"))
    )
    return stage(cleaned_counts).filter("track != '' and artist != ''")


def chart_spellings(charts: DataFrame) -> DataFrame:
    """Return distinct cleaned (track, artist) pairs with minimum `id` and row count (`copies`)."""
    return _spellings(charts, "id")


def spelling_pairs(spellings: DataFrame, search: Search) -> DataFrame:
    """Return matching pairs from the `chart_spellings` output, with the lower id first."""
    pairs = find_similar_spellings(spellings, search, "first.id < second.id")
    return pairs.selectExpr(
        "first.id as id1",
        "second.id as id2",
        "first.track as track1",
        "second.track as track2",
        "first.artist as artist1",
        "second.artist as artist2",
        "track_similarity",
        "artist_similarity",
        "first.copies as rows1",
        "second.copies as rows2",
    )


def spelling_clusters(spellings: DataFrame, threshold: float) -> DataFrame:
    """Cluster spellings into connected components of matches, each identified by its minimum id."""
    pairs, pair_count = stage_with_count(
        spelling_pairs(spellings, Search(threshold)).select("id1", "id2")
    )
    components = connected_components(pairs, pair_count).toDF("id", "component")
    members = spellings.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    clusters = members.groupBy("component").agg(
        expr("min(id) as cluster_id"),
        expr("count(1) as cluster_spellings"),
        expr("sum(copies) as cluster_rows"),
    )
    return lookup_join(members, clusters, ["component"], "inner").selectExpr(
        "id as spelling_id",
        *NAME_COLUMNS,
        "cluster_id",
        "cluster_spellings",
        "cluster_rows",
    )


def spelling_classes(spellings: DataFrame, threshold: float) -> DataFrame:
    """Assign each spelling to an equivalence class, identified by its minimum id.

    Members of a class match each other and have identical matches in both directions, so the merge
    treats them alike. `partner_classes` counts the other classes that a class matches as the left
    side of a pair.
    """
    keyed_spellings = spellings.selectExpr("id as spelling", *NAME_COLUMNS)
    matches = merge_equivalent_classes(match_spellings(keyed_spellings, threshold))
    members = matches.classed(spellings.withColumn("spelling", col("id")))
    class_sizes = members.groupBy("spelling").agg(
        expr("count(1) as class_spellings"), expr("sum(copies) as class_rows")
    )
    out_degrees = matches.graph.links.groupBy("spelling").agg(
        expr("count(1) as partner_classes")
    )
    class_stats = class_sizes.join(out_degrees, "spelling", "left").fillna(
        {"partner_classes": 0}
    )
    return lookup_join(members, class_stats, ["spelling"], "inner").selectExpr(
        "id as spelling_id",
        *NAME_COLUMNS,
        "spelling as class_id",
        *class_stats.columns[1:],
    )


def threshold_sweep(
    spellings: DataFrame, threshold_percents: Sequence[int] = (80, 85, 90, 95)
) -> DataFrame:
    """Count the pairs, spellings and rows matched at each threshold, using a single search."""
    pair_members = spelling_pairs(
        spellings, Search(min(threshold_percents) / 100)
    ).selectExpr(
        "least(track_similarity, artist_similarity) as similarity",
        "stack(2, id1, rows1, id2, rows2) as (id, copies)",
    )
    degrees = pair_members.groupBy("id", "copies").agg(
        *(
            expr(f"count_if(similarity >= {percent} / 100) as at_{percent}")
            for percent in threshold_percents
        )
    )
    totals_sql = ", ".join(
        f"""struct({percent}L as threshold_percent,
                   coalesce(sum(at_{percent}) div 2, 0) as pairs,
                   count_if(at_{percent} > 0) as spellings,
                   coalesce(sum(if(at_{percent} > 0, copies, 0)), 0) as chart_rows)"""
        for percent in threshold_percents
    )
    return degrees.selectExpr(f"array({totals_sql}) as totals").selectExpr(
        "inline(totals)"
    )


def landed_songs(chart_rows: DataFrame) -> DataFrame:
    """Count newly flattened chart rows (`copies`) per distinct cleaned (track, artist) pair."""
    return _spellings(chart_rows, "response_id").drop("id")


def match_to_dataset(
    songs: DataFrame, dataset: DataFrame, threshold: float
) -> DataFrame:
    """Return each `landed_songs` row's match count and first match in the unified dataset."""
    dataset_names = dataset.selectExpr(
        "lower(track_name) as track",
        "lower(artist_name) as artist",
        "source",
        "source_id",
    )
    matches = find_similar_across(
        stage(dataset_names), songs.select(*NAME_COLUMNS), Search(threshold)
    ).selectExpr(
        "second.*", "first.source as match_source", "first.source_id as match_id"
    )
    charts_first_order = ["match_source != 'chart'", "match_id"]
    first_matches = first_by_key(
        matches, NAME_COLUMNS, charts_first_order, matches="count(1)"
    )
    return songs.join(first_matches, NAME_COLUMNS, "left").selectExpr(
        *NAME_COLUMNS,
        "copies as entries",
        "coalesce(matches, 0) as matches",
        "match_source",
        "match_id",
    )


def link_charts(charts: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Join chart rows to the catalog on match keys, returning one entry per track, chart and day.

    Only rows with a chart name, a positive position and a valid date are included. The position
    is taken from the row with the lowest id.
    """
    join_keys = ["track_key", "artist_key"]
    catalog = (
        lookup_join(
            tracks.selectExpr(
                "id as track_id", "normalized_name as track_key", "artist_id"
            ),
            artists.selectExpr("id as artist_id", "normalized_name as artist_key"),
            ["artist_id"],
            "inner",
        )
        .filter("track_key != '' and artist_key != ''")
        .groupBy(*join_keys)
        .agg(expr("min(track_id) as track_id"))
    )
    ranked_rows = charts.filter("chart_name is not null and position >= 1")
    names = ranked_rows.select(*_RAW_NAME_COLUMNS).distinct()
    names = names.withColumns(
        {key: match_key(column) for key, column in zip(join_keys, _RAW_NAME_COLUMNS)}
    )
    track_lookup = stage(
        lookup_join(names, catalog, join_keys, "inner").drop(*join_keys)
    )

    valid_rows = ranked_rows.withColumn("chart_date", parse_date("chart_date")).filter(
        "chart_date is not null"
    )
    matched_rows = lookup_join(valid_rows, track_lookup, _RAW_NAME_COLUMNS, "inner")
    return matched_rows.groupBy("track_id", "chart_name", "chart_date").agg(
        expr("min_by(position, id) as position"),
        expr("min(id) as source_id"),
        expr("count(1) as source_rows"),
        expr("min_by(created_at, id) as created_at"),
    )


def catalog_spellings(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the minimum `track_id` and track count (`copies`) per cleaned (track, artist) pair."""
    titles = repartition_small_input(tracks).withColumn(
        "track", lower(clean_track_title("name"))
    )
    artist_expr = lower(clean_artist_name("name")).alias("artist")
    artist_names = artists.select(expr("id as artist_id"), artist_expr)
    grouped_tracks = lookup_join(titles, artist_names, ["artist_id"], "inner").groupBy(
        *NAME_COLUMNS
    )
    return stage(
        grouped_tracks.agg(expr("min(id) as track_id"), expr("count(1) as copies"))
    )


def link_videos(videos: DataFrame, catalog: DataFrame, threshold: float) -> DataFrame:
    """Return each cleaned video's matching track count and best match in `catalog_spellings`."""
    matches = find_similar_across(
        catalog, videos.select(*NAME_COLUMNS).distinct(), Search(threshold)
    ).select(
        "second.*",
        "first.track_id",
        "first.copies",
        "track_similarity",
        "artist_similarity",
    )
    order_by = ["-track_similarity", "-artist_similarity", "track_id"]
    best_matches = first_by_key(matches, NAME_COLUMNS, order_by, matches="sum(copies)")
    return lookup_join(videos, best_matches, NAME_COLUMNS).selectExpr(
        "video_id",
        "coalesce(matches, 0) as matches",
        "track_id",
        "track_similarity",
        "artist_similarity",
    )

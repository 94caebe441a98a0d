"""Table change metrics for each catalogue run, computed for all runs of a load at once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from chartloom.operators.keyed import (
    first_by_key,
    lookup_join,
    combine_summaries,
    union_all,
)
from chartloom.operators.ordering import running_total
from chartloom.operators.staging import stage
from chartloom.schemas import (
    ARTISTS,
    AUDIO_FEATURES,
    CATALOG_SIZE_COLUMNS,
    RUN_CHANGE_COLUMNS,
    TRACKS,
    Table,
)


def _track_deltas(
    records: DataFrame,
    fetched_features: DataFrame,
    read_table: Callable[[Table], DataFrame],
    high_popularity: int,
) -> DataFrame:
    """Return each saved track's metric deltas. A track's window has at most one row per run."""
    run_track_key = ["run_id", "spotify_id"]
    stored_features = (
        read_table(AUDIO_FEATURES)
        .selectExpr("track_id as id", "1 as stored_features")
        .distinct()
    )
    stored = read_table(TRACKS).selectExpr(
        "spotify_id", "id", "popularity as stored_popularity"
    )
    stored = first_by_key(stored, ["spotify_id"], ["id"]).join(
        stored_features, "id", "left"
    )
    incoming = records.selectExpr(
        *run_track_key, "seq", "coalesce(popularity, 0) as popularity"
    )
    incoming = incoming.join(
        fetched_features.selectExpr(*run_track_key, "1 as features"),
        run_track_key,
        "left",
    )

    track_window = "over (partition by spotify_id order by seq)"
    is_new = f"int(id is null and row_number() {track_window} = 1)"
    is_first_features = (
        f"stored_features is null and count(features) {track_window} = 1"
    )
    was_popular = f"coalesce(lag(popularity) {track_window}, stored_popularity, 0) > {high_popularity}"
    return incoming.join(stored, "spotify_id", "left").selectExpr(
        "run_id",
        f"{is_new} as tracks_added",
        f"1 - {is_new} as tracks_updated",
        f"{is_new} as tracks_count",
        "features as features_written",
        f"if({is_first_features}, features, 0) as audio_features_count",
        f"int(popularity > {high_popularity}) - int({was_popular}) as high_popularity_tracks",
    )


def _artist_deltas(
    records: DataFrame, artist_ids: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return one row per new artist, attributed to the first run that credits it."""
    credit_key = ["artist_spotify_id", "artist_name"]
    new_artists = artist_ids.toDF(*credit_key, "id").join(artists, "id", "left_anti")
    credits = lookup_join(
        records.select(*credit_key, "run_id", "seq"), new_artists, credit_key, "inner"
    )
    first_credits = first_by_key(credits, ["id"], ["seq"])
    return first_credits.selectExpr(
        "run_id", "1 as artists_added", "1 as artists_count"
    )


def compute_run_changes(
    runs: DataFrame,
    records: DataFrame,
    artist_ids: DataFrame,
    fetched_features: DataFrame,
    read_table: Callable[[Table], DataFrame],
    high_popularity: int,
) -> DataFrame:
    """Return each run's `RUN_CHANGE_COLUMNS` and the `CATALOG_SIZE_COLUMNS` right after it.

    `records` are the tracks that the runs save. `read_table` returns a table's pre-load state.
    """
    metric_columns = RUN_CHANGE_COLUMNS + CATALOG_SIZE_COLUMNS
    deltas = [
        runs,
        _track_deltas(records, fetched_features, read_table, high_popularity),
        _artist_deltas(records, artist_ids, read_table(ARTISTS)),
    ]
    run_deltas = (
        union_all(deltas)
        .groupBy("run_id")
        .agg(
            F.min("collection_time").alias("collection_time"),
            *(expr(f"coalesce(sum({name}), 0) as {name}") for name in metric_columns),
        )
    )
    initial_counts = combine_summaries(
        read_table(ARTISTS).selectExpr("count(1) as artists_count"),
        read_table(AUDIO_FEATURES).selectExpr("count(1) as audio_features_count"),
        read_table(TRACKS).selectExpr(
            "count(1) as tracks_count",
            f"count_if(popularity > {high_popularity}) as high_popularity_tracks",
        ),
    ).first()

    run_order = ["collection_time", "run_id"]
    unpivoted = stage(run_deltas).unpivot(
        run_order, list(metric_columns), "figure", "step"
    )
    cumulative = running_total(unpivoted, ["figure"], run_order, "step", "total")
    metric_exprs = dict.fromkeys(RUN_CHANGE_COLUMNS, col("step"))
    metric_exprs |= {
        name: col("total") + initial_counts[name] for name in CATALOG_SIZE_COLUMNS
    }
    return cumulative.groupBy("run_id", "collection_time").agg(
        *(
            F.max(when(col("figure") == name, metric_exprs[name])).alias(name)
            for name in metric_columns
        )
    )

"""Measure the impact of late-arriving responses on the tracks saved by a catalog run.

A late response can do more than add a track. It may complete a market whose tracks were all
missing, push other tracks past a list's limit, or predate the response that was used. Each run
with late responses is therefore replayed with and without them, and the results are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest, struct

from chartloom.operators.keyed import compare_versions
from chartloom.operators.staging import stage
from chartloom.plans.catalog_runs import get_run_features, get_run_tracks
from chartloom.schemas import AUDIO_FEATURE_COLUMNS, LATE_IMPACT_COLUMNS
from chartloom.settings import DEFAULTS, Settings
from chartloom.sources.catalog import with_artist_details

_RUN_TRACK_KEY = ["run_id", "spotify_id"]

# Track columns compared for change detection, in addition to the audio features.
_TRACK_VALUE_COLUMNS = (
    "name",
    "popularity",
    "duration_ms",
    "explicit",
    "preview_url",
    "album_name",
    "release_date",
    "album_type",
    "artist_spotify_id",
    "artist_name",
    "followers",
    "artist_popularity",
    "genres",
)


def _saved_tracks(responses: DataFrame, settings: Settings) -> DataFrame:
    tracks = with_artist_details(get_run_tracks(responses, settings), responses)
    features = get_run_features(responses).select(
        *_RUN_TRACK_KEY, struct(*AUDIO_FEATURE_COLUMNS).alias("features")
    )
    valid_tracks = tracks.filter("artist_name is not null").select(
        *_RUN_TRACK_KEY, *_TRACK_VALUE_COLUMNS
    )
    return valid_tracks.join(features, _RUN_TRACK_KEY, "left")


def with_late_effects(
    runs: DataFrame, responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the `LATE_IMPACT_COLUMNS` counts to `runs`, and set `needs_reload` if any is positive.

    `responses` is the staged `parse_catalog_responses` output for runs with late responses, with a
    `late` flag on each row. Both replays share one query plan, which treats the full run and its
    on-time subset as separate runs.
    """
    replays = responses.selectExpr(
        "*", "explode(if(late, array(true), array(true, false))) as whole"
    )
    replays = replays.withColumn("run_id", struct("run_id", "whole"))
    saved_tracks = stage(_saved_tracks(replays, settings))
    on_time_tracks, all_tracks = (
        saved_tracks.filter(f"run_id.whole = {include_late}").withColumn(
            "run_id", col("run_id.run_id")
        )
        for include_late in (False, True)
    )
    count_exprs = (
        count_if(col("change") == change_type).alias(column)
        for change_type, column in zip(
            ("added", "removed", "changed"), LATE_IMPACT_COLUMNS
        )
    )
    impact = (
        compare_versions(on_time_tracks, all_tracks, _RUN_TRACK_KEY)
        .groupBy("run_id")
        .agg(*count_exprs)
    )
    runs_with_impact = runs.join(impact, "run_id", "left").fillna(
        0, LATE_IMPACT_COLUMNS
    )
    return runs_with_impact.withColumn(
        "needs_reload", greatest(*LATE_IMPACT_COLUMNS) > 0
    )

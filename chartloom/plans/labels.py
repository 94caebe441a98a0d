"""Derive hit labels from chart streams and use labels to backfill logged prediction outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from chartloom.operators.as_of import lookup_as_of
from chartloom.operators.keyed import lookup_join
from chartloom.operators.ordering import value_at_rank
from chartloom.operators.staging import stage_with_count
from chartloom.settings import DEFAULTS, Settings


def describe_hit_criteria(settings: Settings = DEFAULTS) -> str:
    """Return a description of the `hit_labels` rule for the `label_criteria` column."""
    return (
        f"first-week streams in the top {100 - settings.hit_percentile}% "
        f"and at least {settings.min_streams_for_hit}"
    )


def hit_labels(
    tracks: DataFrame, entries: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return chart statistics and a hit label for every charted track with a release date.

    A hit's first-week streams reach both a fixed minimum and an exact percentile across
    these tracks. Chart entries are deduplicated before aggregation.
    """
    deduplicated = entries.groupBy(
        "track_id", "chart_name", "chart_date", "region_code"
    ).agg(
        expr("min_by(position, id) as position"), expr("min_by(streams, id) as streams")
    )
    daily_stats = deduplicated.groupBy("track_id", "chart_date").agg(
        expr("min(position) as position"), expr("coalesce(sum(streams), 0) as streams")
    )
    release_dates = tracks.filter("release_date is not null").selectExpr(
        "id as track_id", "release_date"
    )

    def build_stream_sum_sql(days: int) -> str:
        return f"sum(if(datediff(chart_date, release_date) between 0 and {days - 1}, streams, 0))"

    track_stats, track_count = stage_with_count(
        daily_stats.join(release_dates, "track_id")
        .groupBy("track_id")
        .agg(
            expr(f"{build_stream_sum_sql(7)} as streams_first_week"),
            expr(f"{build_stream_sum_sql(30)} as streams_first_month"),
            expr("min(position) as peak_chart_position"),
            expr("count(distinct trunc(chart_date, 'week')) as chart_weeks"),
        )
    )
    rank = (settings.hit_percentile * track_count + 99) // 100
    threshold = value_at_rank(
        track_stats, "streams_first_week", rank, at_most=track_count
    )
    return track_stats.withColumn(
        "hit_threshold", lit(threshold).cast("bigint")
    ).selectExpr(
        "*",
        f"streams_first_week >= greatest(hit_threshold, {settings.min_streams_for_hit}) as is_hit",
    )


def resolve_unknown_outcomes(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the unresolved predictions that have a label on or after their prediction date.

    The earliest such label supplies `actual_outcome`, and its date is recorded in `filled_from`.
    """
    unresolved = predictions.filter("actual_outcome is null").drop("actual_outcome")
    outcomes = labels.groupBy("track_id", expr("label_date as prediction_date")).agg(
        expr("min_by(is_hit, id) as actual_outcome"),
        expr("min(label_date) as filled_from"),
    )
    next_outcomes = lookup_as_of(
        unresolved, outcomes, ["track_id"], "prediction_date", forward=True
    )
    return lookup_join(
        unresolved,
        next_outcomes.filter("filled_from is not null"),
        ["track_id", "prediction_date"],
        "inner",
    )

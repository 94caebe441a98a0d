"""Queries for near-duplicate detection within and across sources, and catalog record linkage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom import schemas
from chartloom.jobs.cleaning_run import unify
from chartloom.jobs.derived_tables import link_chart_entries, link_videos
from chartloom.operators.search import Search
from chartloom.operators.staging import stage
from chartloom.plans import matching
from chartloom.plans.chart_batches import build_chart_batch
from chartloom.plans.unify import find_video_duplicates
from chartloom.session import run_concurrently
from chartloom.settings import DEFAULTS
from chartloom.sources.charts import parse_chart_responses
from chartloom.sources.warehouse import Warehouse

_SIMILARITY_THRESHOLD = DEFAULTS.similarity_threshold

# Expected recall of the cheaper approximate search for names right at the similarity threshold.
APPROXIMATE_RECALL = 0.98


def _spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.chart_spellings(Warehouse(spark, data_dir).read(schemas.CHART_DATA))


def fuzzy_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of chart spellings whose track and artist are both at least 85% similar."""
    return matching.spelling_pairs(
        _spellings(spark, data_dir), Search(_SIMILARITY_THRESHOLD)
    )


def approx_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `fuzzy_duplicate_pairs` using a few dozen blocking keys per name.

    May miss a small fraction of pairs, but returns no false positives.
    """
    pairs_df = matching.spelling_pairs(
        _spellings(spark, data_dir), Search(_SIMILARITY_THRESHOLD, APPROXIMATE_RECALL)
    )
    return pairs_df.drop("rows1", "rows2")


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster chart spellings by transitive matches, for reviewing those left unmerged."""
    return matching.spelling_clusters(
        _spellings(spark, data_dir), _SIMILARITY_THRESHOLD
    )


def spelling_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group chart spellings into equivalence classes whose members have identical matches."""
    return matching.spelling_classes(_spellings(spark, data_dir), _SIMILARITY_THRESHOLD)


def similarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates found at similarity thresholds of 80, 85, 90 and 95%."""
    return matching.threshold_sweep(_spellings(spark, data_dir))


def cross_source_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matching pairs of videos and cleaned chart records."""
    return unify(Warehouse(spark, data_dir)).cross_source_pairs()


def video_duplicate_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each song's most complete upload and the row that supersedes each duplicate."""
    return find_video_duplicates(
        Warehouse(spark, data_dir).read(schemas.YOUTUBE_VIDEOS), _SIMILARITY_THRESHOLD
    )


def match_new_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song in the landed charts with its matching unified record, if any."""
    warehouse = Warehouse(spark, data_dir)
    responses_df = parse_chart_responses(
        warehouse.read(schemas.CHART_PAYLOADS), in_place=True
    )
    songs_df, unified_df = run_concurrently(
        spark,
        lambda: matching.landed_songs(build_chart_batch(stage(responses_df))),
        lambda: unify(warehouse).dataset,
    )
    return matching.match_to_dataset(songs_df, unified_df, _SIMILARITY_THRESHOLD)


def link_charts_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link collected chart rows to catalog tracks and return them as chart entries."""
    return link_chart_entries(Warehouse(spark, data_dir))


def link_videos_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each video to its most similar catalog track."""
    return link_videos(Warehouse(spark, data_dir))

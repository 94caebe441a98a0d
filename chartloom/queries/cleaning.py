"""Queries for cleaned names and records, the unified dataset and its reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chartloom.functions import text
from chartloom.jobs import cleaning_run
from chartloom.operators.staging import repartition_small_input
from chartloom.plans import cleaning, reports
from chartloom.plans.unify import Unification, clean_videos
from chartloom.schemas import CHART_DATA, YOUTUBE_VIDEOS
from chartloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _read_raw_names(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return repartition_small_input(
        cleaning.raw_names(warehouse.read(CHART_DATA), warehouse.read(YOUTUBE_VIDEOS))
    )


def clean_track_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cleaned chart and video title, before and after stripping annotations."""
    cleaned = _read_raw_names(spark, data_dir).select(
        "source", "id", text.clean_text("title").alias("basic_text")
    )
    return cleaned.withColumn("clean_title", text.strip_annotations("basic_text"))


def clean_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise every artist credit and channel name."""
    return _read_raw_names(spark, data_dir).select(
        "source", "id", text.clean_artist_name("credit").alias("clean_artist")
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue match keys for the title and artist of every chart row and video."""
    match_keys = (
        text.match_key("title").alias("normalized_title"),
        text.match_key("credit").alias("normalized_artist"),
    )
    return _read_raw_names(spark, data_dir).select("source", "id", *match_keys)


def split_video_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the artist and track from each video title."""
    parts = cleaning.with_title_parts(
        repartition_small_input(Warehouse(spark, data_dir).read(YOUTUBE_VIDEOS))
    )
    return parts.select(
        "id", "clean_title", "form", "extracted_artist", "extracted_track"
    )


def chart_extra_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each chart row's source-specific JSON into typed columns."""
    return cleaning.parse_chart_extras(
        repartition_small_input(Warehouse(spark, data_dir).read(CHART_DATA))
    )


def _clean_video_records(spark: SparkSession, data_dir: str, repair: bool) -> DataFrame:
    cleaned = clean_videos(Warehouse(spark, data_dir).read(YOUTUBE_VIDEOS), repair)
    log.info(
        "removed %d of %d videos for lack of a name", cleaned.unnamed, cleaned.total
    )
    return cleaned.rows


def clean_video_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored videos as cleaned track records."""
    return _clean_video_records(spark, data_dir, repair=False).select(
        *cleaning.VIDEO_RECORD_COLUMNS
    )


def repaired_video_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video names and durations with known cleaning issues corrected."""
    records = _clean_video_records(spark, data_dir, repair=True)
    return records.select(
        "id", "video_id", "final_artist", "final_track", "duration_seconds"
    )


def clean_chart_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete chart row from each set of near-duplicates, with cleaned names."""
    run = Unification(charts=Warehouse(spark, data_dir).read(CHART_DATA))
    log.info("chart cleaning: %s", run.rows_removed())
    return run.chart_records.select(
        *CHART_DATA.columns, "clean_track_name", "clean_artist_name"
    )


def unified_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart and video records in a common schema, with near-duplicates merged."""
    return cleaning_run.save_dataset(Warehouse(spark, data_dir))[0]


def cleaning_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of metrics accounting for every record removed during cleaning."""
    metrics = cleaning_run.run_cleaning(Warehouse(spark, data_dir))
    column_types = dict.fromkeys(metrics, "bigint") | {"retained_percent": "double"}
    return spark.range(0, 1, 1, 1).select(
        *(
            lit(metrics[name]).cast(data_type).alias(name)
            for name, data_type in column_types.items()
        )
    )


def cleaned_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the unified dataset and return the results of its data quality checks."""
    warehouse = Warehouse(spark, data_dir)
    cleaning_run.save_dataset(warehouse)
    return cleaning_run.check_dataset(warehouse)[0]


def merge_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every chart row and video to its unified record."""
    return cleaning_run.unify(Warehouse(spark, data_dir)).lineage()


def song_chart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unified song's chart and video history across all spelling variants."""
    run = cleaning_run.unify(Warehouse(spark, data_dir))
    return reports.song_history(run.dataset, run.traced_charts(), run.traced_videos())


def top_artists(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the artists with the most songs in the unified dataset."""
    return reports.top_artists(
        cleaning_run.unify(Warehouse(spark, data_dir)).dataset, limit
    )


def chart_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs per chart in the unified dataset."""
    return reports.chart_distribution(
        cleaning_run.unify(Warehouse(spark, data_dir)).dataset
    )

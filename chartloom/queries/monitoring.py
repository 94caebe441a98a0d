"""Summary statistics and data quality audits for warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom import schemas
from chartloom.plans import audits, summaries
from chartloom.sources.warehouse import Warehouse


def _read_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(schemas.CHART_DATA)


def _read_input_tables(
    spark: SparkSession, data_dir: str
) -> dict[schemas.Table, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    return {table: warehouse.read(table) for table in schemas.INPUT_TABLES}


def chart_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the entries collected per chart and day."""
    return summaries.daily_chart_summary(_read_charts(spark, data_dir))


def chart_collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry count, position range and latest date for each chart."""
    return summaries.summarise_charts(_read_charts(spark, data_dir))


def chart_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart table's size, date range and breakdown by service."""
    return summaries.chart_statistics(_read_charts(spark, data_dir))


def approx_chart_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of tracks and artists, per chart and overall."""
    return summaries.estimate_distinct_counts(_read_charts(spark, data_dir))


def video_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the video table."""
    return summaries.video_statistics(
        Warehouse(spark, data_dir).read(schemas.YOUTUBE_VIDEOS)
    )


def approx_stream_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 95th percentile of stream counts per chart, region and month."""
    return summaries.stream_quantiles(
        Warehouse(spark, data_dir).read(schemas.CHART_ENTRIES)
    )


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and column completeness of each input table."""
    return audits.column_completeness(_read_input_tables(spark, data_dir))


def required_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check required columns for missing values."""
    return audits.audit_required_columns(_read_input_tables(spark, data_dir))


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the declared unique keys for duplicates."""
    return audits.audit_unique_keys(_read_input_tables(spark, data_dir))


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned artist and track foreign keys."""
    return audits.find_orphaned_keys(_read_input_tables(spark, data_dir))

"""Queries that run the batch and streaming ingestion and maintenance jobs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chartloom import schemas
from chartloom.functions.parsing import parse_list
from chartloom.jobs import (
    chart_ingest,
    cleaning_run,
    full_run,
    maintenance,
    social_ingest,
)
from chartloom.jobs.catalog_ingest import ingest_catalog
from chartloom.jobs.catalog_landings import report_daily_late_arrivals
from chartloom.jobs.daily import collect_days
from chartloom.jobs.video_ingest import ingest_videos
from chartloom.operators.keyed import union_all
from chartloom.plans.chart_batches import ENTRY_KEY
from chartloom.queries import REPORT_DATE
from chartloom.session import run_concurrently, new_scratch_path
from chartloom.settings import DEFAULTS
from chartloom.sources.warehouse import Warehouse
from chartloom.streaming.charts import stream_charts
from chartloom.streaming.social import stream_social_totals
from chartloom.streaming.videos import stream_video_details

# Incremental load queries run two loads: data before this date, then data on or after it.
SECOND_LOAD_FROM = date(2025, 6, 11)


def _split_load_periods(cut: date) -> dict[int, tuple[date, date]]:
    return {1: (date.min, cut - timedelta(days=1)), 2: (cut, date.max)}


def full_run_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the basic end-to-end pipeline and return its report row."""
    return full_run.run_basic(Warehouse(spark, data_dir))


def full_run_enhanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enhanced end-to-end pipeline and return its report row with reliability metrics."""
    return full_run.run_enhanced(Warehouse(spark, data_dir))


def full_run_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 12-market pipeline and return its report row with overall chart table statistics."""
    return full_run.run_extended(Warehouse(spark, data_dir))


def daily_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily collection job and return record counts per day (null for failed days)."""
    log_df = collect_days(Warehouse(spark, data_dir))
    return log_df.filter("collection_date is not null").drop("failure")


def _charts_after_load(load_fn, warehouse: Warehouse) -> DataFrame:
    first_new_id = warehouse.next_id(schemas.CHART_DATA)
    load_fn(warehouse)
    return warehouse.read(schemas.CHART_DATA).selectExpr(
        "* except (id)", f"id >= {first_new_id} as is_new"
    )


def chart_ingest_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the basic collector's rows and return the chart table."""
    return _charts_after_load(chart_ingest.append_charts, Warehouse(spark, data_dir))


def chart_ingest_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the enhanced collector's entries if absent and return the chart table."""
    return _charts_after_load(
        chart_ingest.insert_absent_charts, Warehouse(spark, data_dir)
    )


def _videos_after_load(collector: str, warehouse: Warehouse) -> DataFrame:
    table = schemas.YOUTUBE_VIDEOS
    before_df = (
        warehouse.read(table).groupBy("video_id").agg(expr("max(id) as stored_id"))
    )
    ingest_videos(warehouse, collector)
    after_df = (
        warehouse.read(table)
        .withColumn("tags", parse_list("tags"))
        .join(before_df, "video_id", "left")
    )
    action_expr = (
        "if(stored_id is null, 'added', if(id > stored_id, 'replaced', 'kept'))"
    )
    return after_df.selectExpr("* except (id, stored_id)", f"{action_expr} as action")


def video_ingest_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the basic collector's trending videos and return the video table."""
    return _videos_after_load("basic", Warehouse(spark, data_dir))


def video_ingest_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enhanced collector's trending and search results and return the video table."""
    return _videos_after_load("enhanced", Warehouse(spark, data_dir))


def social_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily social metrics from the raw readings and return them with reading counts."""
    return social_ingest.load_readings(Warehouse(spark, data_dir)).daily.drop(
        "reading_id"
    )


def _without_social_metrics(warehouse: Warehouse) -> Warehouse:
    if warehouse.exists(schemas.SOCIAL_METRICS):
        warehouse.rewrite(schemas.SOCIAL_METRICS, lambda df: df.filter("false"))
    return warehouse


def social_incremental_load(
    spark: SparkSession, data_dir: str, cut: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Run two incremental loads of social readings and report changes per platform and day."""
    warehouse = _without_social_metrics(Warehouse(spark, data_dir))
    return union_all(
        social_ingest.load_readings(warehouse, *period).account.selectExpr(
            f"{load_no}L as load_no", "*"
        )
        for load_no, period in _split_load_periods(cut).items()
    )


def social_table_upkeep(
    spark: SparkSession,
    data_dir: str,
    cut: date = SECOND_LOAD_FROM,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Report social metrics storage per day after two loads, compaction and a retention purge."""
    warehouse = _without_social_metrics(Warehouse(spark, data_dir))
    table = schemas.SOCIAL_METRICS
    for period in _split_load_periods(cut).values():
        social_ingest.load_readings(warehouse, *period)
    warehouse.compact(table)
    warehouse.expire(table, as_of - timedelta(days=DEFAULTS.keep_social_days))
    return maintenance.storage_by_day(warehouse, table)


def catalog_incremental_load(
    spark: SparkSession, data_dir: str, cut: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Ingest the catalog in two incremental loads and return the table changes per run."""
    warehouse = Warehouse(spark, data_dir)
    for start_date, end_date in _split_load_periods(cut).values():
        ingest_catalog(warehouse, first=start_date, last=end_date)
    load_no_expr = f"if(collection_time < timestamp_ntz '{cut}', 1L, 2L) as load_no"
    changes_df = warehouse.read(schemas.CATALOG_RUN_CHANGES)
    return changes_df.selectExpr("run_id", load_no_expr, "* except (run_id)")


def catalog_late_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how responses arriving after the daily load affect each catalog run's output."""
    return report_daily_late_arrivals(Warehouse(spark, data_dir))


def unified_dataset_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enhanced collector's responses and report the change to each unified record.

    `stored_id` is the source row's ID, or null if the load inserted or replaced that row.
    """
    warehouse = Warehouse(spark, data_dir, new_scratch_path(spark, "tables"))
    _, first_new_chart_id, first_new_video_id = run_concurrently(
        spark,
        lambda: cleaning_run.save_dataset(warehouse),
        lambda: warehouse.next_id(schemas.CHART_DATA),
        lambda: warehouse.next_id(schemas.YOUTUBE_VIDEOS),
    )
    run_concurrently(
        spark,
        lambda: chart_ingest.insert_absent_charts(warehouse),
        lambda: ingest_videos(warehouse, "enhanced"),
    )
    is_existing = (
        f"source_id < if(source = 'chart', {first_new_chart_id}, {first_new_video_id})"
    )
    return cleaning_run.refresh_dataset(warehouse).records.selectExpr(
        "change",
        "source",
        f"if({is_existing}, source_id, null) as stored_id",
        "* except (change, source, source_id)",
    )


def video_track_metrics_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return daily metrics for catalog tracks from the fetched video statistics."""
    return social_ingest.load_video_metrics(Warehouse(spark, data_dir)).drop(
        "created_at"
    )


def chart_history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart table after removing duplicates left by append-only loads."""
    return maintenance.deduplicate_chart_history(Warehouse(spark, data_dir))


def retention_purge(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Purge expired rows and return the retained predictions and social readings."""
    warehouse = Warehouse(spark, data_dir)
    maintenance.purge_expired(warehouse, as_of)
    retained_df = union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' as table_name",
            f"{table.key[0]} as row_id",
            "track_id",
            f"{date_col} as row_date",
        )
        for table, date_col in (
            (schemas.PREDICTIONS, "prediction_date"),
            (schemas.SOCIAL_READINGS, "collected_date"),
        )
    )
    return retained_df.groupBy(*retained_df.columns).agg(expr("count(1) as copies"))


def prediction_outcome_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing outcomes from labels and return the outcome of every logged prediction."""
    warehouse = Warehouse(spark, data_dir)
    backfilled_df = maintenance.backfill_outcomes(warehouse).select("id", "filled_from")
    predictions_df = warehouse.read(schemas.PREDICTIONS).select(
        "id", "track_id", "prediction_date", "actual_outcome"
    )
    return predictions_df.join(backfilled_df, "id", "left")


def stream_chart_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all chart responses and return the entries inserted into the chart table."""
    warehouse = Warehouse(spark, data_dir)
    first_new_id = warehouse.next_id(schemas.CHART_DATA)
    stream_charts(warehouse)
    inserted_df = warehouse.read(schemas.CHART_DATA, provenance=True).filter(
        f"id >= {first_new_id}"
    )
    return inserted_df.select(*ENTRY_KEY, "position", "response_id", "created_at")


def stream_video_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all detail responses and return the latest details for each video."""
    warehouse = Warehouse(spark, data_dir)
    stream_video_details(warehouse)
    return warehouse.read(schemas.LATEST_VIDEO_DETAILS)


def stream_social_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all social readings and return totals per platform and six-hour window."""
    warehouse = Warehouse(spark, data_dir)
    stream_social_totals(warehouse)
    return warehouse.read(schemas.SOCIAL_INTERVALS)

"""Clean the stored tables and save the unified dataset."""

from __future__ import annotations

import logging
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from chartloom.jobs.cleaning_index import unify_from_index
from chartloom.operators.keyed import CHANGE_TYPES, compare_versions
from chartloom.operators.staging import stage_with_metrics
from chartloom.plans.audits import dataset_checks
from chartloom.plans.unify import Unification
from chartloom.schemas import (
    CHART_DATA,
    CLEANED_MUSIC_DATA,
    DATASET_CHANGES,
    YOUTUBE_VIDEOS,
    empty_dataframe,
)
from chartloom.settings import DEFAULTS, Settings
from chartloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SAMPLE_ROWS = 5


def unify(warehouse: Warehouse, settings: Settings = DEFAULTS) -> Unification:
    """Build a `Unification` over the full chart and video tables."""
    return Unification(
        warehouse.read(CHART_DATA),
        warehouse.read(YOUTUBE_VIDEOS),
        settings.similarity_threshold,
    )


def save_dataset(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> tuple[DataFrame, dict[str, int]]:
    """Overwrite `cleaned_music_data` and return the dataset with row reconciliation counts.

    An empty dataset is not written, so an upstream outage cannot wipe the last good one. A
    persistent warehouse keeps an index, so only its first run cleans and matches the full history.
    """
    run = (unify_from_index if warehouse.lasting else unify)(warehouse, settings)
    if run.is_empty:
        dataset = empty_dataframe(warehouse.spark, CLEANED_MUSIC_DATA.columns)
        output_count = 0
    else:
        output_count = warehouse.replace(CLEANED_MUSIC_DATA, run.dataset)
        dataset = warehouse.read(CLEANED_MUSIC_DATA)

    read_counts = run.rows_read()
    removed_counts = run.rows_removed()
    input_count = sum(read_counts.values())
    counts = {
        **read_counts,
        "total_original_records": input_count,
        "final_unified_records": output_count,
        "total_removed": input_count - output_count,
        **removed_counts,
        "cross_source_merged": input_count
        - output_count
        - sum(removed_counts.values()),
    }
    log.info("cleaning: %s", counts)
    return dataset, counts


class RefreshResult(NamedTuple):
    """All records from the old or new dataset with their `change` type, and the refresh report."""

    records: DataFrame
    report: dict[str, Any]


def refresh_dataset(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> RefreshResult:
    """Incrementally refresh `cleaned_music_data` with data loaded since the last cleaning run.

    The result matches a full rebuild, so records can also disappear or reappear. The diff
    overwrites `dataset_changes` for consumers that apply changes. The dataset is written last, so a
    failure leaves it intact. Neither table is written if nothing changed or the result is empty.
    """
    run = unify_from_index(warehouse, settings)
    table = CLEANED_MUSIC_DATA
    records, counts = stage_with_metrics(
        compare_versions(warehouse.read(table), table.conform(run.dataset), table.key),
        **{change: f"count_if(change = '{change}')" for change in CHANGE_TYPES},
    )
    should_replace = not run.is_empty and sum(counts.values()) > counts["kept"]
    if should_replace:
        warehouse.replace(DATASET_CHANGES, records.filter("change != 'kept'"))
        warehouse.replace(table, records.filter("change != 'removed'"))
    report = counts | {
        "spellings_searched": run.matches.searched,
        "replaced": should_replace,
    }
    warehouse.write_report("refresh", report)
    return RefreshResult(records, report)


def run_cleaning(warehouse: Warehouse, settings: Settings = DEFAULTS) -> dict[str, Any]:
    """Run cleaning without ingestion, save a report with sample rows, and return its metrics."""
    dataset, counts = save_dataset(warehouse, settings)
    total = counts["total_original_records"]
    metrics = counts | {
        "retained_percent": (
            100 * counts["final_unified_records"] / total if total else None
        )
    }
    sample = dataset.orderBy("source", "source_id").take(SAMPLE_ROWS)
    warehouse.write_report(
        "cleaning", metrics | {"sample": [row.asDict() for row in sample]}
    )
    return metrics


def check_dataset(warehouse: Warehouse) -> tuple[DataFrame, bool]:
    """Run and report quality checks on the saved dataset; return them and whether all passed."""
    checks = dataset_checks(warehouse.read(CLEANED_MUSIC_DATA))
    results = [row.asDict() for row in checks.collect()]
    for result in results:
        if not result["passed"]:
            log.warning(
                "check %(check_name)s failed on %(violations)d of %(rows_checked)d rows",
                result,
            )
    warehouse.write_report("dataset_checks", {"checks": results})
    return checks, all(result["passed"] for result in results)

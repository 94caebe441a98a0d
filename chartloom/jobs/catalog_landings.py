"""Track landing watermarks for catalog runs and detect late-arriving responses.

`catalog_landings` stores each run's current watermark, and `catalog_runs` its watermark at load
time. When they differ, the late responses are recorded in `catalog_late_responses` and their impact
in `catalog_late_runs`. A load reads only the responses past the high watermark, plus those of the
runs it loads or re-evaluates.
"""

from __future__ import annotations

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from chartloom.operators.keyed import lookup_join
from chartloom.operators.staging import stage, stage_with_metrics
from chartloom.plans.late_responses import with_late_effects
from chartloom.schemas import (
    CATALOG_LANDINGS,
    CATALOG_LATE_RESPONSES,
    CATALOG_LATE_RUNS,
    CATALOG_PAYLOADS,
    CATALOG_RUNS,
)
from chartloom.session import run_concurrently
from chartloom.settings import DEFAULTS, Settings
from chartloom.sources.catalog import parse_catalog_responses
from chartloom.sources.responses import build_date_range_predicate
from chartloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StaleRuns(NamedTuple):
    """Counts of loaded runs with late responses and runs to reload, and the reload start time."""

    with_late_responses: int = 0
    to_reload: int = 0
    reload_from: datetime | None = None


def _marks(payloads: DataFrame) -> DataFrame:
    return payloads.groupBy("run_id").agg(
        F.min("fetched_at").alias("collection_time"),
        F.max("landed_at").alias("landed_until"),
        count("*").alias("landed_rows"),
    )


def refresh_landed_runs(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Incrementally update `catalog_landings` from `payloads` and return it.

    A new file may be older than the high watermark. This is detected from the total row count,
    which comes from the file footers, and only then is the full history re-aggregated.
    """
    stored = warehouse.read(CATALOG_LANDINGS)
    watermark, known_count = stored.selectExpr(
        "max(landed_until)", "sum(landed_rows)"
    ).first()
    if watermark is not None:
        new_stats, metrics = stage_with_metrics(
            _marks(payloads.filter(f"landed_at > timestamp_ntz '{watermark}'")),
            added="coalesce(sum(landed_rows), 0)",
        )
        if known_count + metrics["added"] == payloads.count():
            if metrics["added"]:
                warehouse.upsert(
                    CATALOG_LANDINGS, _merge_landing_stats(stored, new_stats)
                )
            return warehouse.read(CATALOG_LANDINGS)
    warehouse.replace(CATALOG_LANDINGS, _marks(payloads))
    return warehouse.read(CATALOG_LANDINGS)


def _merge_landing_stats(stored: DataFrame, new_stats: DataFrame) -> DataFrame:
    combined = stored.join(new_stats, "run_id", "left_semi").unionByName(new_stats)
    return combined.groupBy("run_id").agg(
        F.min("collection_time").alias("collection_time"),
        F.max("landed_until").alias("landed_until"),
        F.sum("landed_rows").alias("landed_rows"),
    )


def get_run_payloads(
    payloads: DataFrame, runs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the staged `runs` and their payloads, scanning only from the earliest run date."""
    runs, metrics = stage_with_metrics(runs, first="date(min(collection_time))")
    in_range = payloads.filter(
        build_date_range_predicate(metrics["first"] or date.max, date.max)
    )
    return runs, lookup_join(in_range, runs.select("run_id"), ["run_id"], "left_semi")


def _flag_late_responses(
    warehouse: Warehouse, rows: DataFrame, cuts: DataFrame, is_late: str
) -> DataFrame:
    """Return staged responses with a `late` flag, and record any late ones not yet recorded."""
    with_cutoffs = lookup_join(parse_catalog_responses(rows), cuts, ["run_id"], "inner")
    responses = stage(
        with_cutoffs.withColumn("late", expr(is_late)).drop(*cuts.columns[1:])
    )
    recorded = warehouse.read(CATALOG_LATE_RESPONSES)
    unrecorded = responses.filter("late").join(recorded, "response_id", "left_anti")
    warehouse.append(CATALOG_LATE_RESPONSES, unrecorded)
    return responses


def detect_stale_runs(
    warehouse: Warehouse,
    payloads: DataFrame,
    landed: DataFrame,
    settings: Settings = DEFAULTS,
) -> StaleRuns:
    """Report runs that gained rows after being loaded. Each run state is evaluated once.

    New responses backdated to before the load cannot be distinguished from those already loaded,
    so they force a reload regardless of their content.
    """
    if not warehouse.exists(CATALOG_RUNS):
        return StaleRuns()
    loaded = warehouse.read(CATALOG_RUNS, provenance=True).selectExpr(
        "run_id",
        "landed_until as loaded_until",
        "landed_rows as loaded_rows",
        "responses as seen",
    )
    changed_runs = landed.join(loaded, "run_id").filter("landed_rows > loaded_rows")
    if changed_runs.isEmpty():
        return StaleRuns()

    state_key = ["run_id", "landed_rows"]
    evaluated = warehouse.read(CATALOG_LATE_RUNS, provenance=True)
    runs, rows = get_run_payloads(
        payloads, changed_runs.join(evaluated, state_key, "left_anti")
    )
    if not runs.isEmpty():
        cutoffs = runs.select("run_id", "loaded_until")
        responses = _flag_late_responses(
            warehouse, rows, cutoffs, "landed_at > loaded_until"
        )
        response_counts = responses.groupBy("run_id").agg(
            count("*").alias("responses"), count_if("late").alias("late_responses")
        )
        effects = with_late_effects(
            runs.join(response_counts, "run_id"), responses, settings
        )
        needs_reload = expr("needs_reload or responses - late_responses > seen")
        warehouse.upsert(
            CATALOG_LATE_RUNS, effects.withColumn("needs_reload", needs_reload)
        )

    unresolved = changed_runs.join(
        warehouse.read(CATALOG_LATE_RUNS, provenance=True), state_key
    )
    stale = StaleRuns(
        *unresolved.selectExpr(
            "count_if(responses > seen)",
            "count_if(needs_reload)",
            "min(if(needs_reload, collection_time, null))",
        ).first()
    )
    if stale.to_reload:
        log.warning(
            "late responses change %d runs that are loaded already", stale.to_reload
        )
    return stale


def report_daily_late_arrivals(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report and record the responses missed by loading each run at the midnight after it starts.

    No prior load is required, so this shows the impact a daily schedule would have. Only runs with
    late responses are parsed.
    """
    payloads = warehouse.read(CATALOG_PAYLOADS)
    next_midnight = "cast(date(collection_time) + 1 as timestamp_ntz) as loaded_at"
    runs = stage(_marks(payloads).selectExpr("*", next_midnight))
    cutoffs = runs.select("run_id", "loaded_at")
    is_late = "landed_at >= loaded_at"
    _, rows = get_run_payloads(payloads, runs.filter("landed_until >= loaded_at"))

    distinct_responses = payloads.select(
        "run_id", "response_id", "landed_at"
    ).distinct()
    response_counts = (
        lookup_join(distinct_responses, cutoffs, ["run_id"], "inner")
        .groupBy(*cutoffs.columns)
        .agg(
            count("*").alias("responses"),
            count_if(expr(is_late)).alias("late_responses"),
        )
    )
    return with_late_effects(
        response_counts,
        _flag_late_responses(warehouse, rows, cutoffs, is_late),
        settings,
    )

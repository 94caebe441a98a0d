"""First step of every load: parse the landed responses once and quarantine the failures."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from chartloom.operators.ordering import number_rows
from chartloom.operators.staging import stage, stage_with_count, stage_with_metrics
from chartloom.schemas import PAYLOAD_TABLES, QUARANTINE_TABLES, Table
from chartloom.session import map_concurrently
from chartloom.sources import responses
from chartloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StagedResponses(NamedTuple):
    """Staged responses, their failure counts by reason, and their fetch dates."""

    responses: DataFrame
    skipped: dict[str, int]
    days: list[date]


def stage_responses(
    parsed: DataFrame,
    scope: str = "true",
    reasons: Sequence[str] = responses.FAILURE_VERDICTS,
) -> StagedResponses:
    """Stage parsed responses and count the skipped ones matching `scope` by verdict."""
    staged, metrics = stage_with_metrics(
        parsed,
        days="collect_set(date(fetched_at))",
        **{
            reason: f"count_if(({scope}) and verdict = '{reason}')"
            for reason in reasons
        },
    )
    skipped = {reason: metrics[reason] for reason in reasons}
    log.info("skipped responses: %s", skipped)
    return StagedResponses(staged, skipped, metrics["days"])


def quarantine(warehouse: Warehouse, payloads: Table, screened: DataFrame) -> int:
    """Append new failed responses to the quarantine table in raw form, with their verdict."""
    table = QUARANTINE_TABLES[payloads]
    failed = screened.filter("verdict != 'usable'")
    return warehouse.append(
        table, failed.join(warehouse.read(table), "response_id", "left_anti")
    )


def append_new_response_rows(
    warehouse: Warehouse, table: Table, rows: DataFrame, order_by: Sequence[str]
) -> int:
    """Append rows from responses never loaded into `table`, assigning ids in `order_by` order.

    Each row is written with its response_id, so load state is committed atomically with the data
    and a restart can neither lose nor duplicate a response.
    """
    # Stage this small id set, or Spark estimates it at the full table size and shuffles the rows.
    loaded_ids, loaded_count = stage_with_count(warehouse.loaded(table).distinct())
    new_rows = (
        rows.join(loaded_ids, "response_id", "left_anti") if loaded_count else rows
    )
    return warehouse.append(
        table, number_rows(new_rows, order_by, "id", warehouse.next_id(table))
    )


def screen_responses(warehouse: Warehouse) -> DataFrame:
    """Validate all landed responses, quarantine failures, and flag the one selected per request."""
    payloads = {table.name: warehouse.read(table) for table in PAYLOAD_TABLES}
    validated = stage(responses.validate_responses(payloads))

    def quarantine_failures(table: Table) -> int:
        return quarantine(
            warehouse, table, validated.filter(f"source_table = '{table.name}'")
        )

    map_concurrently(warehouse.spark, PAYLOAD_TABLES, quarantine_failures)
    return responses.mark_selected_responses(validated.drop("body"))

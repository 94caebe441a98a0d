"""Load chart responses into `chart_data`."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from chartloom.jobs.intake import (
    StagedResponses,
    append_new_response_rows,
    quarantine,
    stage_responses,
)
from chartloom.operators.keyed import get_rows_to_insert
from chartloom.operators.ordering import number_rows
from chartloom.plans.chart_batches import (
    BASIC_EXTRAS,
    BATCH_ORDER,
    ENTRY_KEY,
    build_chart_batch,
)
from chartloom.schemas import CHART_DATA, CHART_PAYLOADS
from chartloom.session import run_concurrently
from chartloom.sources.charts import (
    INCOMPLETE_LIST,
    parse_chart_responses,
    mark_incomplete,
)
from chartloom.sources.responses import FAILURE_VERDICTS
from chartloom.sources.warehouse import Warehouse


class ChartLoadResult(NamedTuple):
    """All rows parsed by a load, including those not written, and the load report."""

    rows: DataFrame
    report: dict[str, Any]


def stage_chart_responses(payloads: DataFrame) -> StagedResponses:
    """Run `stage_responses` on chart responses, also skipping those with an incomplete list."""
    responses = mark_incomplete(parse_chart_responses(payloads, in_place=True))
    return stage_responses(responses, reasons=(*FAILURE_VERDICTS, INCOMPLETE_LIST))


def append_charts(
    warehouse: Warehouse,
    scope: str = "true",
    endpoints: Sequence[str] = tuple(BASIC_EXTRAS),
) -> ChartLoadResult:
    """Append all rows from the basic collector's responses that match the SQL predicate `scope`.

    Responses loaded by an earlier run are skipped.
    """
    payloads = (
        warehouse.read(CHART_PAYLOADS).filter("collector = 'basic'").filter(scope)
    )
    staged = stage_chart_responses(
        payloads.filter(payloads["endpoint"].isin(*endpoints))
    )
    batch = build_chart_batch(staged.responses, endpoints)
    saved_count, _ = run_concurrently(
        warehouse.spark,
        lambda: append_new_response_rows(warehouse, CHART_DATA, batch, BATCH_ORDER),
        lambda: quarantine(warehouse, CHART_PAYLOADS, staged.responses),
    )
    report = {"saved": saved_count, "skipped_responses": staged.skipped}
    warehouse.write_report("chart_ingest", report)
    return ChartLoadResult(batch, report)


def read_stored_rows_for_days(
    warehouse: Warehouse, staged: StagedResponses
) -> DataFrame:
    """Read stored rows, with provenance, for the fetch dates. No other rows can be duplicates."""
    return warehouse.read(CHART_DATA, provenance=True, days=staged.days)


def insert_absent_charts(warehouse: Warehouse, scope: str = "true") -> ChartLoadResult:
    """Insert the enhanced collector's entries not in `chart_data`, keeping the first per key."""
    payloads = (
        warehouse.read(CHART_PAYLOADS).filter("collector = 'enhanced'").filter(scope)
    )
    staged, first_id = run_concurrently(
        warehouse.spark,
        lambda: stage_chart_responses(payloads),
        lambda: warehouse.next_id(CHART_DATA),
    )
    batch = build_chart_batch(staged.responses)
    new_rows = get_rows_to_insert(
        batch, read_stored_rows_for_days(warehouse, staged), ENTRY_KEY, BATCH_ORDER
    )
    saved_count, batch_count, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(
            CHART_DATA, number_rows(new_rows, BATCH_ORDER, "id", first_id)
        ),
        batch.count,
        lambda: quarantine(warehouse, CHART_PAYLOADS, staged.responses),
    )
    report = {
        "saved": saved_count,
        "duplicates": batch_count - saved_count,
        "skipped_responses": staged.skipped,
    }
    warehouse.write_report("chart_ingest", report)
    return ChartLoadResult(batch, report)

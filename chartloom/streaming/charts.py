"""Streaming insert-if-absent ingestion of chart entries.

The stream is stateless. Each row in `chart_data` records its source response, which is
enough to resolve late or duplicate responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartloom.jobs.chart_ingest import read_stored_rows_for_days, stage_chart_responses
from chartloom.operators.keyed import first_by_key
from chartloom.operators.ordering import fill_missing_ids
from chartloom.plans.chart_batches import BATCH_ORDER, ENTRY_KEY, build_chart_batch
from chartloom.schemas import CHART_DATA, CHART_PAYLOADS
from chartloom.sources.warehouse import Warehouse
from chartloom.streaming.landing import Pace, read_table_stream, run_stream


def stream_charts(warehouse: Warehouse, pace: Pace = Pace()) -> None:
    """Stream both collectors' responses into `chart_data`, matching a single batch load of them."""
    payloads = read_table_stream(warehouse, CHART_PAYLOADS, pace)
    run_stream(
        warehouse,
        "charts",
        payloads,
        lambda batch: upsert_chart_responses(warehouse, batch),
        pace,
    )


def upsert_chart_responses(warehouse: Warehouse, payloads: DataFrame) -> None:
    """Insert new entries, and update existing ones when an earlier fetch arrives late.

    Rows without a `response_id` are pre-existing data and are never updated.
    """
    staged = stage_chart_responses(payloads)
    incoming_entries = first_by_key(
        build_chart_batch(staged.responses), ENTRY_KEY, BATCH_ORDER
    )

    sort_key = f"struct({', '.join(BATCH_ORDER)})"
    stored_rows = read_stored_rows_for_days(warehouse, staged).selectExpr(
        *ENTRY_KEY, "id", f"if(response_id is null, null, {sort_key}) as held"
    )
    existing_entries = first_by_key(stored_rows, ENTRY_KEY, ["held", "id"])
    joined = incoming_entries.join(existing_entries, list(ENTRY_KEY), "left")

    first_id = warehouse.next_id(CHART_DATA)
    changes = fill_missing_ids(
        joined.filter(f"id is null or {sort_key} < held"), BATCH_ORDER, first_id
    )
    updates = changes.filter("held is not null")
    if not updates.isEmpty():
        warehouse.upsert(CHART_DATA, updates)
    warehouse.append(CHART_DATA, changes.filter("held is null"))

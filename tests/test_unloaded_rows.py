"""Test that checking for already loaded responses does not shuffle the new rows."""

from chartloom.jobs.chart_ingest import append_charts
from tests.test_large_index import spy_on_writes
from tests.test_physical_plans import explained


def test_joins_loaded_responses_only_after_first_load(warehouse, monkeypatch):
    write_plans = spy_on_writes(monkeypatch, explained)
    saved_counts = [append_charts(warehouse).report["saved"] for _ in range(2)]
    first_plan, rerun_plan = (
        plan for plan in write_plans if "rangepartitioning" in plan
    )
    assert saved_counts[0] > 0 and saved_counts[1] == 0
    assert "Join" not in first_plan
    assert "BroadcastHashJoin" in rerun_plan and "chart_data" not in rerun_plan

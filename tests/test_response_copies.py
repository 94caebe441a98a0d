"""Test that chart ingestion shuffles only duplicate responses."""

import json
from datetime import datetime

from chartloom.jobs.chart_ingest import stage_chart_responses
from chartloom.schemas import CHART_PAYLOADS
from tests.support import write_input_file, collect_sorted_tuples
from tests.test_large_index import spy_on_writes
from tests.test_spelling_keys import bytes_shuffled

# Synthetic iTunes response body.
BODY = json.dumps(
    {"feed": {"results": [{"name": "song " * 20, "artistName": "band"}] * 100}}
)


def response(number):
    status = 500 if number == 1 else 200
    fields = {"endpoint": "itunes", "fetched_at": datetime(2025, 6, 1), "body": BODY}
    return fields | {"response_id": number, "http_status": status}


def test_unique_responses_are_not_shuffled(blank, monkeypatch):
    for response_ids in (range(30), range(30, 60), [0, 1]):
        write_input_file(blank.source, CHART_PAYLOADS, map(response, response_ids))
    shuffle_sizes = spy_on_writes(monkeypatch, bytes_shuffled)
    staged = stage_chart_responses(blank.read(CHART_PAYLOADS))
    assert collect_sorted_tuples(staged.responses.select("response_id")) == [
        (i,) for i in range(60)
    ]
    assert staged.skipped["http_error"] == 1
    assert 0 < sum(shuffle_sizes) < 10 * len(BODY)

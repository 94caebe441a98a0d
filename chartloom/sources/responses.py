"""Validate and parse raw service responses.

A response is *usable* if its HTTP status is below 400 and its body is a single JSON object with
no `error` field. A *request* is a run's call to an endpoint with one argument. It may have been
repeated, and its *selected response* is its first usable response in fetch order.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    when,
)

from chartloom.functions.parsing import evaluate_once, parse_json
from chartloom.operators.keyed import first_by_key, lookup_join, union_all
from chartloom.operators.staging import repartition_small_input, stage_with_count

FAILURE_VERDICTS = ("no_reply", "http_error", "bad_json", "api_error")
FETCH_ORDER = ("fetched_at", "response_id")
REQUEST_KEY = ("run_id", "endpoint", "request_arg")
FETCH_DAY_EXPR = "cast(date(fetched_at) as string)"

# Duplicates match in every column. Including `endpoint` enables predicate pushdown on it.
_RESPONSE_KEY = ["response_id", "endpoint"]


def build_date_range_predicate(
    start_date: date, end_date: date, timestamp_column: str = "fetched_at"
) -> str:
    """Build a SQL predicate for an inclusive date range that can be pushed down to the scan."""
    return f"{timestamp_column} between timestamp_ntz '{start_date}' and timestamp_ntz '{end_date} 23:59:59.999999'"


def verdict() -> Column:
    """Classify a raw response as the first matching value in `FAILURE_VERDICTS`, or "usable"."""
    body_verdict = evaluate_once(
        parse_json("body", "struct<error:string>"),
        lambda body: when(isnull(body), "bad_json")
        .when(isnotnull(body["error"]), "api_error")
        .otherwise("usable"),
    )
    status_verdict_expr = """case when http_status is null then 'no_reply'
                        when http_status >= 400 then 'http_error' end"""
    return coalesce(expr(status_verdict_expr), body_verdict)


def decode(payloads: DataFrame, shapes: Mapping[str, str]) -> DataFrame:
    """Add `verdict` and, for each endpoint in `shapes`, a parsed body column named after it.

    `body` is retained only for failed responses. Catalyst prunes the parsing of any
    column that is not used downstream.
    """
    parsed_columns = {
        endpoint: when(expr(f"endpoint = '{endpoint}'"), from_json("body", schema))
        for endpoint, schema in shapes.items()
    }
    decoded = payloads.withColumns({"verdict": verdict(), **parsed_columns})
    return decoded.withColumn("body", expr("if(verdict = 'usable', null, body)"))


def parse(payloads: DataFrame, shapes: Mapping[str, str]) -> DataFrame:
    """Apply `decode` and deduplicate responses that were delivered more than once."""
    return decode(repartition_small_input(payloads), shapes).dropDuplicates(
        _RESPONSE_KEY
    )


def parse_in_place(payloads: DataFrame, shapes: Mapping[str, str]) -> DataFrame:
    """Like `parse`, but find duplicate keys eagerly so deduplication shuffles only their rows."""
    key_counts = payloads.groupBy(*_RESPONSE_KEY).count()
    duplicate_keys, duplicate_key_count = stage_with_count(
        key_counts.filter("count > 1").select(*_RESPONSE_KEY)
    )
    if duplicate_key_count:
        unique_rows, duplicate_rows = (
            lookup_join(payloads, duplicate_keys, _RESPONSE_KEY, how)
            for how in ("anti", "semi")
        )
        payloads = unique_rows.union(duplicate_rows.dropDuplicates(_RESPONSE_KEY))
    return decode(repartition_small_input(payloads), shapes)


def usable(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return the usable responses for the given endpoints."""
    quoted_endpoints = ", ".join(f"'{endpoint}'" for endpoint in endpoints)
    return responses.filter(f"endpoint in ({quoted_endpoints}) and verdict = 'usable'")


def select_response_per_request(
    usable_responses: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the first usable response for each request, with the given columns."""
    return first_by_key(
        usable_responses.select(*REQUEST_KEY, *FETCH_ORDER, *columns),
        REQUEST_KEY,
        FETCH_ORDER,
    )


def validate_responses(payload_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union and deduplicate the payload tables, adding `source_table` and `verdict`."""
    raw_responses = union_all(
        payloads.withColumn("source_table", lit(name))
        for name, payloads in payload_tables.items()
    )
    return decode(raw_responses, {}).dropDuplicates(["source_table", "response_id"])


def mark_selected_responses(validated_responses: DataFrame) -> DataFrame:
    """Add `is_answer` to the output of `validate_responses`, flagging the selected responses."""
    selected_responses = (
        validated_responses.filter("verdict = 'usable'")
        .groupBy("source_table", *REQUEST_KEY)
        .agg(
            expr("min_by(response_id, struct(fetched_at, response_id)) as response_id")
        )
        .selectExpr("source_table", "response_id", "true as is_answer")
    )
    return lookup_join(
        validated_responses, selected_responses, ["source_table", "response_id"]
    ).fillna({"is_answer": False})

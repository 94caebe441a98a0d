"""Tests that approximate aggregates stay within error bounds and audits handle missing tables."""

import pytest

from chartloom import schemas
from chartloom.queries import monitoring
from tests.support import (
    Tables,
    group_rows,
    write_input_file,
    collect_dicts,
    collect_sorted_tuples,
    values,
)


@pytest.fixture(scope="module", params=["odd", "sample"])
def folder(request, odd_dir, samples):
    return odd_dir if request.param == "odd" else str(samples / "sf0.1")


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    charts = Tables.read(folder).chart_data
    rows_by_scope = {
        ("chart", name): rows
        for name, rows in group_rows(charts, "chart_name").items()
        if name is not None
    }
    rows_by_scope["all", ""] = charts
    for row in collect_dicts(monitoring.approx_chart_uniques(spark, folder)):
        entries = rows_by_scope.pop((row["scope"], row["chart_name"]))
        assert row["entry_count"] == len(entries)
        for entity in ("track", "artist"):
            assert row[f"unique_{entity}s"] == pytest.approx(
                len(set(values(entries, f"{entity}_name"))), rel=0.05, abs=2
            )
    assert not rows_by_scope


def test_approx_quantiles_are_within_rank_error(spark, folder):
    entries = [
        dict(row, month=row["chart_date"].replace(day=1))
        for row in Tables.read(folder).chart_entries
    ]
    groups = group_rows(
        (row for row in entries if row["streams"] is not None),
        "chart_name",
        "region_code",
        "month",
    )
    for row in collect_dicts(monitoring.approx_stream_quantiles(spark, folder)):
        streams = sorted(
            values(
                groups.pop((row["chart_name"], row["region_code"], row["chart_month"])),
                "streams",
            )
        )
        count = len(streams)
        assert row["entries"] == count and row["median_streams"] <= row["p95_streams"]
        for quantile, column in ((0.5, "median_streams"), (0.95, "p95_streams")):
            assert row[column] in [
                n
                for rank, n in enumerate(streams, 1)
                if abs(rank - quantile * count) <= 0.005 * count + 1
            ]
    assert not groups


def test_summaries_are_sorted_descending(spark, odd_dir):
    timestamps = [
        row["last_collected"]
        for row in collect_dicts(monitoring.chart_day_summary(spark, odd_dir))
    ]
    assert timestamps == sorted(filter(None, timestamps), reverse=True) + [
        None
    ] * timestamps.count(None)
    counts = values(
        collect_dicts(monitoring.chart_collection_summary(spark, odd_dir)),
        "entry_count",
    )
    assert counts == sorted(counts, reverse=True)


def test_audit_detects_null_in_required_column(blank):
    write_input_file(
        blank.source,
        schemas.CHART_DATA,
        [dict(id=1, track_name="a", artist_name="b"), dict(id=2, track_name="a")],
    )
    audit_df = monitoring.required_column_audit(blank.spark, blank.source)
    assert audit_df.count() == sum(
        len(table.required) for table in schemas.INPUT_TABLES
    )
    assert collect_sorted_tuples(audit_df.filter("not passed")) == [
        ("chart_data", "artist_name", 2, 1, False)
    ]


def test_empty_tables_are_still_reported(blank):
    spark, source_dir = blank.spark, blank.source
    column_count = sum(len(table.columns) for table in schemas.INPUT_TABLES)
    assert [
        row[2:]
        for row in collect_sorted_tuples(monitoring.table_census(spark, source_dir))
    ] == [(0, 0, None)] * column_count
    assert [
        row[2:]
        for row in collect_sorted_tuples(monitoring.key_audit(spark, source_dir))
    ] == [(0, 0, 0, 0, True)] * 8
    assert collect_sorted_tuples(monitoring.video_summary_stats(spark, source_dir)) == [
        (0, 0.0, 0, 0.0, 0, None, None)
    ]
    assert collect_sorted_tuples(
        monitoring.approx_chart_uniques(spark, source_dir)
    ) == [("all", "", 0, 0, 0)]

"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from chartloom.cli import available_queries

QUERIES = available_queries()


def explained(rows):
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def plans(spark, odd_dir, monkeypatch):
    """Return a function listing the plans of a query's intermediate writes, then of its result."""
    write_plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        write_plans.append(explained(writer._df))
        original_write(writer, path, **options)

    def collect_plans(name):
        result_df = QUERIES[name](spark, odd_dir)
        return [*write_plans, explained(result_df)]

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return collect_plans


@pytest.mark.parametrize(
    "name",
    [
        "top_artists",
        "artist_upsert",
        "engineered_features_build",
        "catalog_setup_stats",
    ],
)
def test_every_join_is_an_equi_join_and_every_window_is_partitioned(plans, name):
    for plan in plans(name):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
        assert not re.search(
            r"windowspecdefinition\(([^,]* (ASC|DESC) |specifiedwindowframe)", plan
        )


def test_flattener_pushes_down_endpoint_filter_and_parses_json_for_verdict_and_content(
    plans,
):
    (plan,) = plans("itunes_chart_rows")
    assert re.search(r"PushedFilters: .*EqualTo\(endpoint,itunes\)", plan)
    assert plan.count("from_json(") == 2 and "landed_at" not in plan


def test_summary_prunes_unused_columns(plans):
    (plan,) = plans("chart_day_summary")
    assert (
        "struct<chart_name:string,chart_date:string,created_at:timestamp_ntz>" in plan
    )


def test_history_pushes_down_date_filter(plans):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(fetched_at",
        plans("track_popularity_history")[0],
    )


def test_video_title_is_cleaned_once(plans):
    assert sum(plan.count("remastered") for plan in plans("clean_video_records")) == 1


def test_social_load_scans_readings_once_and_skips_empty_table_join(plans):
    all_plans = "".join(plans("social_metrics_upsert"))
    assert all_plans.count("social_readings.parquet") == 1 and "Join" not in all_plans

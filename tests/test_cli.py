"""Tests for the CLI and the settings file."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartloom import schemas
from chartloom.cli import available_queries, main
from chartloom.settings import Settings
from tests.support import write_input_file, latest_report, collect_dicts, values


def run(warehouse, *args):
    return main([*args, "--input", warehouse.source, "--output", warehouse.target])


def test_clean_uses_settings_file_and_check_sets_exit_code(blank, tmp_path):
    names = ["Paper Lantern", "Paper Lanterns", "paper lantern (HD)"]
    write_input_file(
        blank.source,
        schemas.CHART_DATA,
        [
            dict(id=n, track_name=name, artist_name="A", chart_date="x")
            for n, name in enumerate(names)
        ],
    )
    (tmp_path / "settings.json").write_text('{"similarity_threshold": 0.99}')
    assert run(blank, "check") == 1
    assert run(blank, "clean", "--settings", str(tmp_path / "settings.json")) == 0
    assert values(latest_report(blank, "cleaning")["sample"], "track_name") == names[:2]
    assert run(blank, "check") == 1
    assert values(latest_report(blank, "dataset_checks")["checks"], "passed") == [
        True,
        True,
        False,
    ]


def test_run_exits_with_1_on_empty_or_missing_input(blank):
    assert run(blank, "run", "basic") == 1
    assert (
        main(
            [
                "run",
                "basic",
                "--input",
                f"{blank.source}/typo",
                "--output",
                blank.target,
            ]
        )
        == 1
    )


def test_purge_applies_as_of_date_and_retention_periods(warehouse):
    assert (
        run(
            warehouse,
            "purge",
            "--as-of",
            "2025-06-30",
            "--keep-predictions-days",
            "6",
            "--keep-social-days",
            "0",
        )
        == 0
    )
    assert min(
        values(collect_dicts(warehouse.read(schemas.PREDICTIONS)), "prediction_date")
    ) == date(2025, 6, 24)
    assert min(
        values(collect_dicts(warehouse.read(schemas.SOCIAL_READINGS)), "collected_date")
    ) == date(2025, 6, 30)


@pytest.mark.parametrize(
    "command, written",
    [
        ("daily 2025-06-01", "collection_log"),
        ("screen", "quarantine/video_payloads"),
        ("load-videos basic", "youtube_trending"),
        ("load-catalog --only audio-features", "audio_features"),
        ("load-social --since 2025-06-01", "social_metrics"),
        ("load-video-metrics", "social_metrics"),
        ("stream social --files-per-batch 1", "social_intervals"),
        ("link", "linked_chart_entries"),
        ("labels", "hit_labels"),
        ("backfill", "predictions"),
        ("train popularity_score", "models/popularity_score"),
        ("setup", "model_experiments"),
        ("migrate", "youtube_search_results"),
        ("dedup-charts", "chart_data"),
        ("compact tracks", "tracks"),
        ("refresh", "dataset_changes"),
        ("late-responses", "catalog_late_responses"),
    ],
)
def test_command_writes_output_table(warehouse, command, written):
    assert run(warehouse, *command.split()) == 0
    assert list(Path(warehouse.target, written).glob("*/_SUCCESS"))


def test_load_filters_by_since_date(warehouse):
    assert run(warehouse, "load-charts", "enhanced", "--since", "2025-06-30") == 0
    inserted_df = warehouse.read(schemas.CHART_DATA, provenance=True).filter(
        "response_id is not null"
    )
    assert min(values(collect_dicts(inserted_df), "chart_date")) == "2025-06-30"


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in available_queries() if f"`{name}`" not in query_docs] == []


def test_query_does_not_overwrite_existing_output(warehouse):
    assert run(warehouse, "query", "key_audit") == 0
    assert run(warehouse, "query", "video_summary_stats") == 1
    assert pq.read_table(warehouse.target).num_rows == 8


@pytest.mark.parametrize(
    "text",
    [
        '{"similarity_threshold": 85}',
        '{"social_interval_hours": 7}',
        '{"treshold": 0.9}',
    ],
)
def test_rejects_invalid_settings(text):
    with pytest.raises((TypeError, ValueError)):
        Settings.from_json(text)

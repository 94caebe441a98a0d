"""The command line: `python -m chartloom COMMAND --input FOLDER --output FOLDER`.

The exit code is 0 on success, and 1 when a job fails or its result says so.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chartloom import schemas
from chartloom.jobs import (
    catalog_ingest,
    catalog_landings,
    chart_ingest,
    cleaning_run,
    daily,
    derived_tables,
    full_run,
    intake,
    maintenance,
    social_ingest,
    training,
    video_ingest,
)
from chartloom.models.learners import HIT_LEARNERS, POPULARITY_SCORE
from chartloom.operators.staging import temporary_stages
from chartloom.queries import (
    catalog,
    cleaning,
    features,
    loading,
    matching,
    models,
    monitoring,
    responses,
)
from chartloom.session import build_session
from chartloom.settings import DEFAULTS, Settings
from chartloom.sources.responses import build_date_range_predicate
from chartloom.sources.warehouse import Warehouse
from chartloom.streaming.charts import stream_charts
from chartloom.streaming.landing import Pace
from chartloom.streaming.social import stream_social_totals
from chartloom.streaming.videos import stream_video_details

log = logging.getLogger(__name__)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of `chartloom.queries` by name."""
    return {
        name: function
        for module in (
            responses,
            catalog,
            loading,
            cleaning,
            matching,
            monitoring,
            features,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


_LEARNERS = {learner.name: learner for learner in (*HIT_LEARNERS, POPULARITY_SCORE)}
_TABLES = {table.name: table for table in schemas.ALL_TABLES}

_CATALOG_PARTS = {
    "artists": catalog_ingest.load_artists,
    "tracks": catalog_ingest.load_tracks,
    "audio-features": catalog_ingest.load_audio_features,
}


class JobFailed(Exception):
    """A job ran to its end, but its result is a failure."""


def _show(rows: DataFrame, limit: int = 50) -> None:
    rows.show(limit, truncate=False)


def _run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load charts and videos, rebuild the unified dataset and report on it."""
    report = full_run.PROFILES[args.profile](warehouse, args.settings)
    report.show(truncate=False, vertical=True)
    if report.first().status != "success":
        raise JobFailed("there are no records to clean")


def _daily(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the basic collector's responses of one day or a range of days."""
    first = args.first or args.as_of
    days = daily.collect_days(warehouse, first, args.last or first)
    _show(days.drop("failure").orderBy("collection_date"))
    if failed := days.filter("failure is not null").count():
        raise JobFailed(f"{failed} days or files could not be loaded")


def _screen(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Screen every landed response and quarantine the failed ones."""
    by_verdict = ["source_table", "verdict"]
    _show(
        intake.screen_responses(warehouse)
        .groupBy(by_verdict)
        .count()
        .orderBy(by_verdict)
    )


def _load_charts(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append the basic collector's chart rows, or add the enhanced collector's absent ones."""
    loads = {
        "basic": chart_ingest.append_charts,
        "enhanced": chart_ingest.insert_absent_charts,
    }
    loads[args.collector](warehouse, build_date_range_predicate(args.since, date.max))


def _load_videos(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load a collector's trending lists, searches and video details."""
    video_ingest.ingest_videos(
        warehouse, args.collector, build_date_range_predicate(args.since, date.max)
    )


def _load_catalog(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the new catalogue runs, or only the singly fetched artists, tracks or features."""
    if args.only:
        _CATALOG_PARTS[args.only](warehouse)
    else:
        catalog_ingest.ingest_catalog(
            warehouse, args.settings, args.since, args.until, args.replay, args.catch_up
        )


def _late_responses(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the catalogue responses that miss a daily load, and show the runs that they change."""
    runs = catalog_landings.report_daily_late_arrivals(warehouse, args.settings)
    _show(runs.filter("needs_reload").orderBy("loaded_at", "run_id"))


def _load_social(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge the raw social readings into the daily metrics table."""
    account = social_ingest.load_readings(warehouse, args.since, args.until).account
    _show(account.orderBy("collected_date", "platform", ascending=False))


def _load_video_metrics(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Turn the fetched video counts into daily metrics of the catalogue's tracks."""
    social_ingest.load_video_metrics(warehouse, args.settings)


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Follow the landed files, from where the last such run stopped."""
    pace = Pace(args.files_per_batch, args.every)
    if args.stream == "social":
        stream_social_totals(warehouse, pace, args.settings)
    else:
        {"charts": stream_charts, "videos": stream_video_details}[args.stream](
            warehouse, pace
        )


def _clean(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild the unified dataset from the stored tables, without loading anything."""
    if not cleaning_run.run_cleaning(warehouse, args.settings)["final_unified_records"]:
        raise JobFailed("there are no records to clean")


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Bring the unified dataset up to date with the loads since, and record what changed."""
    log.info(
        "refresh: %s", cleaning_run.refresh_dataset(warehouse, args.settings).report
    )


def _check(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the quality checks on the saved unified dataset."""
    if not warehouse.exists(schemas.CLEANED_MUSIC_DATA):
        raise JobFailed("there is no unified dataset yet")
    checks, passed = cleaning_run.check_dataset(warehouse)
    _show(checks)
    if not passed:
        raise JobFailed("the unified dataset did not pass its checks")


def _setup(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create the missing catalogue and model tables, and show their statistics."""
    maintenance.set_up_catalog(warehouse, args.settings).show(vertical=True)


def _migrate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Add the enhanced collector's columns to an older video table."""
    log.info("added columns: %s", maintenance.migrate_videos(warehouse))


def _dedup_charts(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Remove the repeats that plain appends left in the chart table."""
    maintenance.deduplicate_chart_history(warehouse)


def _purge(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Drop expired predictions and social rows."""
    periods = {
        name: days
        for name in ("keep_predictions_days", "keep_social_days")
        if (days := vars(args)[name]) is not None
    }
    maintenance.purge_expired(warehouse, args.as_of, replace(args.settings, **periods))


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Fold a table's changes together, and list the folders that it no longer needs."""
    warehouse.compact(_TABLES[args.table])
    print(*warehouse.superseded(_TABLES[args.table]), sep="\n")


def _storage(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show a dated table's latest days: their rows and folders, and which need compacting."""
    days = maintenance.storage_by_day(warehouse, _TABLES[args.table])
    _show(days.orderBy("day", ascending=False))


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the current tables to a new folder, which can serve as an input folder."""
    warehouse.export(
        args.folder, *(table for table in schemas.ALL_TABLES if warehouse.exists(table))
    )


def _link(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Resolve the collected chart rows to catalogue tracks."""
    derived_tables.link_chart_entries(warehouse)


def _features(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build the engineered feature table."""
    derived_tables.build_features(warehouse, args.as_of)


def _labels(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Label the charted tracks as hits or not by their streams."""
    derived_tables.label_hits(warehouse, args.as_of, args.settings)


def _train(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Train and save one model, or all hit models with a comparison."""
    if args.model:
        examples = training.write_examples(warehouse, args.settings)
        print(
            training.train(
                warehouse, _LEARNERS[args.model], examples, args.settings
            ).path
        )
    else:
        _show(training.run_experiments(warehouse, args.as_of, args.settings))


def _score(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Predict the hit chance of the recent releases and log the predictions."""
    ranked = training.score_new_releases(warehouse, args.as_of, args.settings)
    _show(
        ranked.select("hit_rank", "track_id", "predicted_probability").orderBy(
            "hit_rank"
        ),
        10,
    )


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Fill in the unknown outcomes of logged predictions from the labels."""
    maintenance.backfill_outcomes(warehouse)


def _query(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show a ready-made query on the input folder; with --output, write all its rows as Parquet."""
    rows = available_queries()[args.name](warehouse.spark, warehouse.source)
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show(rows)


def _settings_file(path: str) -> Settings:
    try:
        return Settings.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chartloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable[[Warehouse, argparse.Namespace], None],
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__.strip("_").replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
        )
        options.set_defaults(job=job)
        options.add_argument(
            "--input", required=True, help="folder with the delivered <table>.parquet"
        )
        options.add_argument(
            "--output",
            required=job is not _query,
            help="folder for everything that is written",
        )
        if job is not _query:
            options.add_argument(
                "--settings",
                type=_settings_file,
                default=DEFAULTS,
                help="JSON file of settings",
            )
            options.add_argument(
                "--as-of",
                type=date.fromisoformat,
                default=datetime.now(UTC).date(),
                help="default: today",
            )
        return options

    command(_run).add_argument("profile", choices=full_run.PROFILES)
    days = command(_daily)
    days.add_argument(
        "first", nargs="?", type=date.fromisoformat, help="default: --as-of"
    )
    days.add_argument(
        "last", nargs="?", type=date.fromisoformat, help="default: the first day"
    )
    for load in map(command, (_load_charts, _load_videos)):
        load.add_argument("collector", choices=("basic", "enhanced"))
        load.add_argument(
            "--since",
            type=date.fromisoformat,
            default=date.min,
            help="first fetch day to read",
        )
    catalog_load = command(_load_catalog)
    catalog_load.add_argument("--only", choices=_CATALOG_PARTS)
    catalog_load.add_argument(
        "--replay", action="store_true", help="load known runs again"
    )
    catalog_load.add_argument(
        "--catch-up", action="store_true", help="apply late responses too"
    )
    for load, what in (
        (catalog_load, "runs began"),
        (command(_load_social), "readings came in"),
    ):
        for option, end, default in (
            ("--since", "first", date.min),
            ("--until", "last", date.max),
        ):
            load.add_argument(
                option,
                type=date.fromisoformat,
                default=default,
                help=f"{end} day on which {what}",
            )
    stream = command(_stream)
    stream.add_argument("stream", choices=("charts", "videos", "social"))
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every", help='keep running with a batch every so often, such as "5 minutes"'
    )
    for job in (
        _load_video_metrics,
        _screen,
        _late_responses,
        _clean,
        _refresh,
        _check,
        _link,
        _features,
        _labels,
        _score,
        _backfill,
        _setup,
        _migrate,
        _dedup_charts,
    ):
        command(job)
    command(_train).add_argument("model", nargs="?", choices=_LEARNERS)
    purge = command(_purge)
    purge.add_argument("--keep-predictions-days", type=int)
    purge.add_argument("--keep-social-days", type=int)
    command(_compact).add_argument("table", choices=_TABLES, metavar="TABLE")
    dated = [name for name, table in _TABLES.items() if table.dated_by]
    command(_storage).add_argument("table", choices=dated)
    command(_export).add_argument("folder")
    command(_query).add_argument("name", choices=available_queries(), metavar="NAME")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chartloom").setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or build_session()
        with temporary_stages(spark):
            args.job(Warehouse(spark, args.input, args.output), args)
    except (JobFailed, FileNotFoundError) as failure:
        log.error("%s", failure)
        return 1
    except Exception:
        log.exception("the job failed")
        return 1
    return 0

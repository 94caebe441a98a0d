"""Persist incremental state so that a run cleans only new rows and matches only new spellings.

    cleaning_index/<number>/<part>/       the parts of an `IncrementalState`, as Parquet
    cleaning_index/<number>/index.json    the threshold and table versions they were built from

An index is committed once its `index.json` exists, and only the latest one is read. It describes
the input tables, not the dataset, so it stays valid even if the run that wrote it did not finish.

If a table was modified by anything other than a load, its rows are cleaned again but existing
matches are reused. Changing the threshold restarts matching from scratch but reuses the cleaned
rows.
"""

from __future__ import annotations

import json
import logging
from typing import Any

from pyspark.sql.types import StructType

from chartloom import files
from chartloom.plans.unify import IncrementalState, Unification
from chartloom.schemas import CHART_DATA, YOUTUBE_VIDEOS
from chartloom.session import map_concurrently
from chartloom.settings import DEFAULTS, Settings
from chartloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_EMPTY_INDEX_METADATA = {
    "threshold": None,
    "charts": [],
    "videos": [],
    "next_chart_id": None,
    "parts": {},
}


def _index_path(warehouse: Warehouse) -> str:
    return f"{warehouse.target}/cleaning_index"


def _load_index(warehouse: Warehouse) -> tuple[IncrementalState, dict[str, Any]]:
    spark = warehouse.spark
    committed = files.glob_paths(spark, _index_path(warehouse), "[0-9]*/index.json")
    if not committed:
        return IncrementalState(), _EMPTY_INDEX_METADATA
    metadata = json.loads(files.read_text(spark, committed[-1]))
    index_dir = committed[-1].rpartition("/")[0]
    parts = {
        name: spark.read.schema(StructType.fromJson(schema)).parquet(
            f"{index_dir}/{name}"
        )
        for name, schema in metadata["parts"].items()
    }
    return IncrementalState(**parts), metadata


def _save_index(
    warehouse: Warehouse, state: IncrementalState, metadata: dict[str, Any]
) -> None:
    spark, parts = warehouse.spark, state._asdict()
    existing_dirs = files.glob_paths(spark, _index_path(warehouse), "[0-9]*")
    next_version = (
        max((int(path.rpartition("/")[2]) for path in existing_dirs), default=0) + 1
    )
    index_dir = f"{_index_path(warehouse)}/{next_version:08d}"
    map_concurrently(
        spark, parts, lambda name: parts[name].write.parquet(f"{index_dir}/{name}")
    )
    schemas = {name: df.schema.jsonValue() for name, df in parts.items()}
    metadata = metadata | {
        "next_chart_id": warehouse.next_id(CHART_DATA),
        "parts": schemas,
    }
    files.write_text(spark, f"{index_dir}/index.json", [json.dumps(metadata)])


def unify_from_index(
    warehouse: Warehouse, settings: Settings = DEFAULTS
) -> Unification:
    """Unify the warehouse tables incrementally from the stored index, and update the index."""
    state, previous = _load_index(warehouse)
    charts = warehouse.read_since(CHART_DATA, previous["charts"], {"append"})
    if state.charts is not None and not charts.starts_over:
        if not charts.rows.filter(f"id < {previous['next_chart_id']}").isEmpty():
            charts = warehouse.read_since(CHART_DATA, previous["charts"], ())
    videos = warehouse.read_since(
        YOUTUBE_VIDEOS, previous["videos"], {"append", "upsert"}
    )
    if charts.starts_over:
        state = state._replace(variants=None, charts=None)
    if videos.starts_over:
        state = state._replace(videos=None)
    threshold = settings.similarity_threshold
    if threshold != previous["threshold"]:
        state = state._replace(spellings=None, links=None)

    run = Unification(charts.rows, videos.rows, threshold, memory=state)
    current = {
        "threshold": threshold,
        "charts": charts.version,
        "videos": videos.version,
    }
    if current != {name: previous[name] for name in current}:
        _save_index(warehouse, run.memory(), current)
    log.info(
        "spellings searched: %s",
        "all" if state.spellings is None else run.matches.searched,
    )
    return run

"""SparkSession setup and session utilities shared by the jobs."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache, partial
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None,
    options: dict[str, str] | None = None,
    name: str = "chartloom",
) -> SparkSession:
    """Get or create a session with the library defaults; spark-submit sets `master` if omitted."""
    builder = SparkSession.builder.appName(name).config(
        map=SESSION_DEFAULTS | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of parallel tasks.

    On a cluster, this is at least the shuffle partition count, since executors may be added later.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="chartloom-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder that `spark.checkpoint.dir` names.

    Only a local session may do without the setting. On a cluster, a temporary folder would
    be visible to one machine and lost with it. The session's settings are never changed.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = f"file:{_get_local_scratch_dir().name}"
    return f"{base_dir.rstrip('/')}/chartloom-{label}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        # Wrap each action separately, as each thread needs its own copy of the job properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Iterable, action: Callable[[Any], Any]
) -> dict:
    """Apply `action` to all items concurrently and return the results keyed by item."""
    actions = {item: partial(action, item) for item in items}
    return dict(zip(actions, run_concurrently(spark, *actions.values())))


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

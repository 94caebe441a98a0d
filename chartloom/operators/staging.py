"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartloom import files
from chartloom.session import is_local, new_scratch_path, get_parallelism

# The typical size of a Parquet row group, the smallest split that Spark can read.
ROW_GROUP_BYTES = 128 << 20
SMALL_PARTITION_COUNT = 16

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_stages: ContextVar[list[str]] = ContextVar("staged_here")

# Per (session, config key): the reference count of active overrides, and the original value.
_holder_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str] = {}
_conf_lock = Lock()


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize `rows` to the shared checkpoint directory and read them back.

    This truncates the lineage like `checkpoint()`. Parquet also gives Spark an accurate size
    for choosing join strategies, and allows column pruning downstream. The result is read
    with `spark`, which defaults to the session of `rows`.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path, compression="zstd")
    _scoped_stages.get([]).append(path)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `rows` and compute the given SQL aggregates in the same pass."""
    observation = Observation()
    aggregates = [F.expr(f"{expr} as `{name}`") for name, expr in metric_exprs.items()]
    return stage(rows.observe(observation, *aggregates)), observation.get


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage `rows` and return the staged DataFrame with its row count."""
    staged_df, metrics = stage_with_metrics(rows, rows_staged="count(1)")
    return staged_df, metrics["rows_staged"]


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `stage` created within this context.

    Data staged outside such a context is kept, since a returned DataFrame may still depend on it.
    """
    token = _scoped_stages.set([])
    try:
        yield
    finally:
        staged_paths = _scoped_stages.get()
        _scoped_stages.reset(token)
        for path in staged_paths:
            file_system, directory = files.locate(spark, path)
            file_system.delete(directory, True)


@contextmanager
def holding(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config. If contexts overlap, the last to exit restores it."""
    key = spark, setting
    with _conf_lock:
        if not _holder_counts[key]:
            _original_conf_values[key] = spark.conf.get(setting)
            spark.conf.set(setting, value)
        _holder_counts[key] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _holder_counts[key] -= 1
            if not _holder_counts[key]:
                del _holder_counts[key]
                spark.conf.set(setting, _original_conf_values.pop(key))


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute`, then clean up its intermediate staged data and shuffle files.

    Spark would otherwise keep shuffle files until their plan is garbage-collected.
    """
    outer_paths = _scoped_stages.get([])
    with holding(spark, _SHUFFLE_CLEANUP_CONF, "true"), temporary_stages(spark):
        result = stage(compute())
        outer_paths.append(_scoped_stages.get().pop())
    return result


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input of a few small files so that expensive per-row work uses every core.

    Large files are not shuffled, however few there are, since Spark splits them on read.
    """
    spark = rows.sparkSession
    parallelism = get_parallelism(spark)
    # The public `inputFiles` would fetch a large table's paths from the JVM one by one.
    paths = rows._jdf.inputFiles()
    min_splits = min(parallelism, SMALL_PARTITION_COUNT)
    if not 0 < len(paths) < min_splits:
        return rows
    num_splits = sum(
        files.size(spark, unquote(path)) // ROW_GROUP_BYTES + 1 for path in paths
    )
    return rows.repartition(parallelism) if num_splits < min_splits else rows


def repartition_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Repartition by `partition_col` so that a partitioned write creates few files per directory.

    On a cluster, rebalancing splits skewed partitions and coalesces small ones. In local mode,
    creating the directories takes longer than writing the data, so it is spread across all cores.
    """
    spark = rows.sparkSession
    if is_local(spark):
        return rows.repartition(get_parallelism(spark), partition_col)
    return rows.hint("rebalance", partition_col)

"""Path operations on any file system that Spark can read (local, HDFS, object stores)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from itertools import batched

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under `base_dir` that match a glob pattern."""
    fs, hadoop_path = locate(spark, f"{escape_glob(base_dir)}/{pattern}")
    statuses = fs.globStatus(hadoop_path) or []
    return sorted(status.getPath().toString() for status in statuses)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint for detecting changes to a file or directory.

    Combines the size with the modification time for a file, or with the file count for a
    directory, since object stores do not track directory modification times.
    """
    fs, hadoop_path = locate(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    change_marker = (
        status.getModificationTime() if status.isFile() else summary.getFileCount()
    )
    return f"{summary.getLength()}-{change_marker}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file into a string."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, chunks: Iterable[str]) -> None:
    """Write text chunks to a temporary file, then rename it to `path` once it is complete."""
    fs, hadoop_path = locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.unfinished")
    stream = fs.create(temp_path, False)
    try:
        for batch in batched(chunks, 1_000):
            stream.write("".join(batch).encode("utf-8"))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path) and not fs.exists(hadoop_path):
        raise OSError(f"could not write {path}")

"""Detect unreadable source files so that a load can report and skip them."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if

from chartloom import files
from chartloom.schemas import UNREADABLE_FILES, Table, ddl, empty_dataframe
from chartloom.sources.warehouse import Warehouse

# Exceeding this limit suggests a storage failure and aborts the load.
MAX_UNREADABLE_FILES = 10_000

# An empty Parquet file contains only a footer between the leading and trailing magic bytes.
_EMPTY_FILE_BYTES = 1 << 16


def _is_valid_empty_parquet(content_column: str) -> Column:
    """Check whether a file's content is Parquet with a readable footer that reports zero rows."""

    def has_zero_rows(data: pa.Buffer) -> bool:
        try:
            return pq.read_metadata(pa.BufferReader(data)).num_rows == 0
        except (OSError, pa.ArrowException):
            return False

    @arrow_udf("boolean")
    def has_zero_rows_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [has_zero_rows(content.as_buffer()) for content in contents], pa.bool_()
        )

    return has_zero_rows_udf(content_column)


def find_unreadable_files(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return (source_table, path, failure) for each source file that cannot be read in full.

    Executors scan all files twice with read errors ignored: once for the footer row count and
    once to decode every row. A file is readable if the counts match or it is a valid empty file.
    """
    spark = warehouse.spark
    source_dir = warehouse.source_path(table)
    if not files.exists(spark, source_dir):
        return empty_dataframe(spark, UNREADABLE_FILES.columns)
    path = col("_metadata.file_path").alias("path")
    rows = (
        spark.read.option("ignoreCorruptFiles", True)
        .schema(ddl(table.columns))
        .parquet(source_dir)
    )
    footer_counts = rows.groupBy(path).agg(count("*").alias("promised"))
    decoded_counts = rows.groupBy(path).agg(
        count_if(F.hash(*table.columns) % 2 < 2).alias("decoded")
    )

    source_files = spark.read.format("binaryFile").load(source_dir)
    files_without_rows = source_files.select(path).join(
        footer_counts, "path", "left_anti"
    )
    valid_empty_files = source_files.filter(col("length") <= _EMPTY_FILE_BYTES).filter(
        _is_valid_empty_parquet("content")
    )
    truncated_files = files_without_rows.join(
        valid_empty_files.select(path), "path", "left_anti"
    )
    corrupt_files = footer_counts.join(decoded_counts, "path", "left").filter(
        "not decoded <=> promised"
    )
    return (
        truncated_files.selectExpr("path", "'no complete Parquet file' as failure")
        .union(corrupt_files.selectExpr("path", "'damaged rows'"))
        .selectExpr(f"'{table.name}' as source_table", "*")
    )


def exclude_unreadable_files(
    warehouse: Warehouse, unreadable_files: DataFrame
) -> Warehouse:
    """Return a warehouse that skips the files reported by `find_unreadable_files`."""
    paths = [row["path"] for row in unreadable_files.take(MAX_UNREADABLE_FILES + 1)]
    if len(paths) > MAX_UNREADABLE_FILES:
        raise OSError(
            f"over {MAX_UNREADABLE_FILES} files in {warehouse.source} are unreadable"
        )
    return warehouse.without_files(paths)

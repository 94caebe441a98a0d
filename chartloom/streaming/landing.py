"""Helpers for reading a landed table as a file stream and writing streams to the warehouse.

These streams have no watermark, because readings and responses must be processed however late
they arrive. Their state is therefore unbounded, which is why `build_session` stores it in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chartloom import files
from chartloom.operators.staging import stage, temporary_stages
from chartloom.schemas import Table, ddl
from chartloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a stream.

    Without `interval`, the stream processes all available files and stops. With an interval,
    such as "5 minutes", it keeps running.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def read_table_stream(warehouse: Warehouse, table: Table, trigger: Pace) -> DataFrame:
    """Read the table's source files as a stream with its declared schema."""
    reader = warehouse.spark.readStream.schema(ddl(table.columns))
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    # Use a glob so that the path can be a directory, a single file, or not exist yet.
    folder, _, name = warehouse.source_path(table).rpartition("/")
    return reader.parquet(f"{files.escape_glob(folder)}/{{{name}}}")


def run_stream(
    warehouse: Warehouse,
    name: str,
    updates: DataFrame,
    write_batch: Callable[[DataFrame], object],
    trigger: Pace,
) -> None:
    """Call `write_batch` on each micro-batch of `updates`, resuming from the checkpoint for `name`.

    The last batch is replayed after a crash, so `write_batch` must be idempotent. Each batch is
    staged first, so that state is updated only once however often `write_batch` reads it.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        with temporary_stages(warehouse.spark):
            write_batch(stage(batch, warehouse.spark))

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.target}/streams/{name}")
        .foreachBatch(process_batch)
    )
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer.trigger(**trigger_options).start().awaitTermination()

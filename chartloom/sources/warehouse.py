"""Parquet tables with a read-only source directory and a separate target directory for writes.

The source directory contains `<table>.parquet` and is never modified. Each change is written to a
new numbered directory, `<target>/<table>/<number>-<kind>`, and is committed only once Spark writes
its `_SUCCESS` marker. A failed write therefore leaves the table unchanged, and the cost of a load
scales with the batch size rather than the table size. Each table supports one writer at a time.
See the `changes` module for how each kind of change affects earlier ones.

Sidecar files next to each directory record its maximum ids and the responses it loaded. They only
serve to avoid a scan; if a sidecar is missing, the directory itself is read.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterator
from copy import copy
from datetime import UTC, date, datetime
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    regexp_extract,
    substring_index,
)

from chartloom import files
from chartloom.functions.parsing import parse_date
from chartloom.operators.keyed import last_by_key
from chartloom.operators.ordering import unique_id
from chartloom.operators.staging import repartition_for_write
from chartloom.schemas import (
    CATALOG_TABLES,
    DATE,
    INT,
    TEXT,
    Table,
    ddl,
    empty_dataframe,
)
from chartloom.session import run_concurrently, map_concurrently, new_scratch_path
from chartloom.sources.changes import (
    DAY_PARTITION_COLUMN,
    CHANGE_KINDS_GLOB,
    Change,
    DayPartitions,
    expiry_kind,
    get_active_upserts,
)

log = logging.getLogger(__name__)

# Compact the affected day partitions after this many upserts. A table without day partitions needs
# a full rewrite, so it is compacted only once upserts reach the threshold fraction of its bytes.
UPSERTS_BETWEEN_CHECKS = 16
COMPACTION_THRESHOLD = 0.1

_RESPONSE_ID_SCHEMA = {"response_id": INT}
_LANDED_FILE_SCHEMA = {"landed_file": TEXT}


class TableIncrement(NamedTuple):
    """An incremental read: the new `rows` (all rows if `starts_over`) and current `version`."""

    rows: DataFrame
    version: list[str]
    starts_over: bool


def get_partition_day(table: Table) -> Column:
    """Return the partition date expression of a date-partitioned table; null for undated rows."""
    is_text = table.columns[table.dated_by] == TEXT
    return parse_date(table.dated_by) if is_text else col(table.dated_by).cast("date")


def _in_day_partitions(days: Collection[date | None]) -> Column:
    """Return a predicate for the given day partitions; None matches the null partition."""
    return coalesce(
        col(DAY_PARTITION_COLUMN).isin(*(str(day) for day in days if day)),
        lit(None in days),
    )


def _max_id_exprs(table: Table) -> list[Column]:
    id_columns = [name for name in ("id", *table.foreign_keys) if name in table.columns]
    return [greatest(F.max(name), lit(0)).alias(name) for name in id_columns]


def _iter_json_chunks(report: dict[str, Any]) -> Iterator[str]:
    """Yield a report as JSON chunks. DataFrames become arrays, fetched one partition at a time."""
    encode = partial(json.dumps, default=str)
    for field_index, (name, value) in enumerate(report.items()):
        yield f"{',' if field_index else '{'}\n  {encode(name)}: "
        if isinstance(value, DataFrame):
            yield "["
            for row_index, row in enumerate(value.toLocalIterator()):
                yield f"{',' if row_index else ''}\n    {encode(row.asDict(recursive=True))}"
            yield "\n  ]"
        else:
            yield encode(value, indent=2).replace("\n", "\n  ")
    yield "\n}\n"


class Warehouse:
    """The tables in `source`, merged with the changes committed to `target`.

    Without a target, changes go to a new directory under `spark.checkpoint.dir`. In that case
    `lasting` is False, and jobs do not persist state that only a later run would use.
    """

    def __init__(self, spark: SparkSession, source: str, target: str | None = None):
        if not files.exists(spark, source):
            raise FileNotFoundError(f"no such input folder: {source}")
        self.spark = spark
        self.source = source.rstrip("/")
        self.target = (target or new_scratch_path(spark, "tables")).rstrip("/")
        self.lasting = target is not None
        self._left_out: Collection[str] = ()

    def without_files(self, paths: Collection[str]) -> Warehouse:
        """Return a copy of this warehouse that never opens the given landed files."""
        filtered_warehouse = copy(self)
        filtered_warehouse._left_out = paths
        return filtered_warehouse

    def source_path(self, table: Table) -> str:
        """Return the path of the table's source file or directory."""
        return f"{self.source}/{table.name}.parquet"

    def exists(self, table: Table) -> bool:
        """Return whether the table has source data or a committed write."""
        return bool(self._live_changes(table))

    def read(
        self,
        table: Table,
        provenance: bool = False,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Read the table's current rows with its declared schema; a missing table reads as empty.

        For a date-partitioned table, `days` restricts the read to those partitions.
        """
        return self._assemble(table, table.layout(provenance), days=days)

    def read_since(
        self, table: Table, version: list[str], kinds: Collection[str]
    ) -> TableIncrement:
        """Read rows written since a previously returned `version`, scanning only new directories.

        Falls back to a full read if the table changed other than by writes of the given `kinds`.
        """
        changes = self._live_changes(table)
        current_version = [
            f"{number}-{kind if number else files.path_fingerprint(self.spark, path)}"
            for number, kind, path in changes
        ]
        new_changes = changes[len(version) :]
        is_incremental = current_version[: len(version)] == version and all(
            change.kind in kinds for change in new_changes
        )
        rows = self._assemble(
            table, table.columns, changes=new_changes if is_incremental else changes
        )
        return TableIncrement(rows, current_version, not is_incremental)

    def loaded(self, table: Table) -> DataFrame:
        """Return the `response_id` of every source or appended row, including deleted rows."""
        with_sidecar = self._folders(table, ".loaded/_SUCCESS")
        without_sidecar = {
            change for change in self._changes(table) if change.kind == "append"
        } - {*with_sidecar}
        paths = [f"{change.path}.loaded" for change in with_sidecar]
        paths += [change.path for change in (*without_sidecar, *self._delivered(table))]
        return self._scan(paths, _RESPONSE_ID_SCHEMA, recursiveFileLookup=True).dropna()

    def next_id(self, table: Table) -> int:
        """Return an id greater than every id in the table and every foreign key referencing it."""
        id_columns = [(table, "id")] + [
            (child, name)
            for child in CATALOG_TABLES
            for name, parent in child.foreign_keys.items()
            if parent is table
        ]

        def get_max_id(owning_table: Table, name: str) -> int:
            change_stats = (
                self._noted_ids(owning_table, change)
                for change in self._live_changes(owning_table)
            )
            return max((stats[name] for stats in change_stats), default=0)

        return (
            max(
                run_concurrently(
                    self.spark, *(partial(get_max_id, *pair) for pair in id_columns)
                )
            )
            + 1
        )

    def with_ids(self, table: Table, rows: DataFrame) -> DataFrame:
        """Fill missing ids with unused ones, in arbitrary order, before the rows are written."""
        new_id = unique_id(self.next_id(table))
        return rows.withColumn(
            "id", coalesce("id", new_id) if "id" in rows.columns else new_id
        )

    def create_missing(self, *tables: Table) -> list[str]:
        """Create any missing tables as empty tables and return their names."""
        missing = [table for table in tables if not self.exists(table)]
        map_concurrently(self.spark, missing, self.compact)
        return [table.name for table in missing]

    def add_missing_columns(self, table: Table) -> list[str]:
        """Migrate an older schema by adding its missing columns, backfilled with their defaults."""
        base_paths = [
            change.path
            for change in self._live_changes(table)
            if change.kind == "replace"
        ]
        stored_columns = (
            self.spark.read.parquet(*base_paths).columns
            if base_paths
            else table.columns
        )
        missing = {
            name: table.defaults.get(name, "null")
            for name in table.columns
            if name not in stored_columns
        }
        if missing:
            self.replace(
                table, self._assemble(table, table.layout(provenance=True), missing)
            )
        return list(missing)

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the table with `rows`. Like all writes, return the number of rows written."""
        if table.landed:
            return self.rewrite(table, lambda _: rows)
        return self._write(table, "replace", rows)

    def rewrite(self, table: Table, change: Callable[[DataFrame], DataFrame]) -> int:
        """Overwrite the table with the result of applying `change` to its current rows.

        For a landed table, the result supersedes the files seen so far; later files are still read.
        """
        layout = table.layout(provenance=True)
        if not (table.landed and self._delivered(table)):
            return self._write(table, "replace", change(self._assemble(table, layout)))
        landed = self._landed(table, layout)
        covered_files = (
            landed.select(*_LANDED_FILE_SCHEMA)
            .union(self._covered_files(table))
            .distinct()
        )
        rows = change(self._assemble(table, layout, landed=landed))
        return self._write(table, "replace", rows, covered_files)

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append rows. Their keys must not already exist in the table."""
        return self._write(table, "append", rows)

    def upsert(self, table: Table, rows: DataFrame) -> int:
        """Insert or replace rows by key. The input must have at most one row per key."""
        rows_written = self._write(table, "upsert", rows)
        if self._worth_compacting(table):
            self.compact(table)
        return rows_written

    def compact(self, table: Table) -> int:
        """Compact the table's changes so that reads are a plain scan again.

        For a date-partitioned table, only partitions spread over several locations are rewritten.
        """
        changes = self._live_changes(table)
        if table.landed or not (table.dated_by and changes):
            return self.rewrite(table, lambda rows: rows)
        fragmented_days = self.day_folders(table, changes).untidy()
        if not (fragmented_days or get_active_upserts(changes)):
            return 0
        rows = self._assemble(
            table, table.layout(provenance=True) | {DAY_PARTITION_COLUMN: DATE}
        )
        return self._write(
            table, "days", rows.filter(_in_day_partitions(fragmented_days))
        )

    def expire(self, table: Table, cutoff_date: date) -> int:
        """Expire day partitions before `cutoff_date` and return the number of rows copied.

        Only source rows that are not yet in day partitions need to be copied.
        """
        changes = self._live_changes(table)
        is_retained = get_partition_day(table) >= cutoff_date
        if any(not change.number for change in changes):
            return self.rewrite(table, lambda rows: rows.filter(is_retained))
        kind = expiry_kind(cutoff_date)
        layout = table.layout(provenance=True)
        if not (table.landed and self._delivered(table)):
            return self._write(table, kind, empty_dataframe(self.spark, layout))
        newly_landed = self._uncovered(table, self._landed(table, layout))
        return self._write(
            table,
            kind,
            newly_landed.filter(is_retained),
            newly_landed.select(*_LANDED_FILE_SCHEMA).distinct(),
        )

    def day_folders(
        self, table: Table, changes: list[Change] | None = None
    ) -> DayPartitions:
        """Return the table's day partition directories; empty if it is not date-partitioned."""
        folder = f"{self.target}/{table.name}"
        paths = (
            files.glob_paths(self.spark, folder, f"*/{DAY_PARTITION_COLUMN}=*")
            if table.dated_by
            else []
        )
        return DayPartitions(
            self._live_changes(table) if changes is None else changes, paths
        )

    def superseded(self, table: Table) -> list[str]:
        """List directories that are no longer read: old versions, old partitions, failed writes.

        The library never deletes them. Their sidecar files must be retained.
        """
        changes = self._live_changes(table)
        active_numbers = {change.number for change in changes}
        stale_changes = [
            change
            for change in self._folders(table, "")
            if change.number not in active_numbers
        ]
        stale_partitions = self.day_folders(table, changes).outdated
        return [folder.path for folder in (*stale_changes, *stale_partitions)]

    def export(self, folder: str, *tables: Table) -> None:
        """Write each table's current rows to `<folder>/<table>.parquet`, which must not exist."""
        for table in tables:
            self.read(table, provenance=True).write.parquet(
                f"{folder}/{table.name}.parquet"
            )

    def write_report(self, name: str, report: dict[str, Any]) -> str:
        """Save a report as a timestamped JSON file and return its path."""
        now = datetime.now(UTC)
        path = f"{self.target}/reports/{name}_{now:%Y%m%d_%H%M%S_%f}.json"
        timestamped_report = {"timestamp": now.isoformat(), **report}
        files.write_text(self.spark, path, _iter_json_chunks(timestamped_report))
        log.info("wrote report %s", path)
        return path

    def _write(
        self,
        table: Table,
        kind: str,
        rows: DataFrame,
        covered_files: DataFrame | None = None,
    ) -> int:
        write_attempts = self._folders(table, "") + self._folders(table, ".covers")
        next_number = max((change.number for change in write_attempts), default=0) + 1
        path = f"{self.target}/{table.name}/{next_number:08d}-{kind}"
        if covered_files is not None:
            covered_files.write.parquet(f"{path}.covers")

        rows = table.conform(rows)
        partition_columns = table.partition_by
        observation = Observation()
        if table.dated_by:
            rows = repartition_for_write(
                rows.withColumn(DAY_PARTITION_COLUMN, get_partition_day(table)),
                DAY_PARTITION_COLUMN,
            )
            partition_columns = [DAY_PARTITION_COLUMN]
        rows = rows.observe(
            observation, expr("count(1) as written"), *_max_id_exprs(table)
        )
        write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        rows.write.options(**write_options).partitionBy(*partition_columns).parquet(
            path
        )

        stats = observation.get
        files.write_text(self.spark, f"{path}.ids", [json.dumps(stats)])
        if kind == "append" and "response_id" in table.provenance:
            response_ids = self._scan(
                [path], _RESPONSE_ID_SCHEMA, recursiveFileLookup=True
            ).distinct()
            response_ids.write.options(**write_options).parquet(f"{path}.loaded")
        log.info("%s: %s of %d rows", table.name, kind, stats["written"])
        return stats["written"]

    def _noted_ids(self, table: Table, change: Change) -> dict[str, int]:
        """Return a change's maximum ids. A source's sidecar is invalidated if its size changes."""
        sidecar_path = f"{change.path}.ids"
        if not change.number:
            sidecar_path = f"{self.target}/{table.name}/delivered-{files.size(self.spark, change.path)}.ids"
        if files.exists(self.spark, sidecar_path):
            return json.loads(files.read_text(self.spark, sidecar_path))
        max_ids = (
            self._scan([change.path], table.columns)
            .select(_max_id_exprs(table))
            .first()
            .asDict()
        )
        files.write_text(self.spark, sidecar_path, [json.dumps(max_ids)])
        return max_ids

    def _worth_compacting(self, table: Table) -> bool:
        changes = self._live_changes(table)
        upserts = get_active_upserts(changes)
        if len(upserts) % UPSERTS_BETWEEN_CHECKS:
            return False
        if table.dated_by:
            return True
        sizes = {change: files.size(self.spark, change.path) for change in changes}
        return sum(map(sizes.get, upserts)) >= COMPACTION_THRESHOLD * sum(
            sizes.values()
        )

    def _folders(self, table: Table, suffix: str) -> list[Change]:
        pattern = f"[0-9]*-{CHANGE_KINDS_GLOB}{suffix}"
        paths = files.glob_paths(self.spark, f"{self.target}/{table.name}", pattern)
        return [Change.at(path.removesuffix(suffix)) for path in paths]

    def _changes(self, table: Table) -> list[Change]:
        return self._folders(table, "/_SUCCESS")

    def _delivered(self, table: Table) -> list[Change]:
        path = self.source_path(table)
        return [Change(0, "replace", path)] if files.exists(self.spark, path) else []

    def _live_changes(self, table: Table) -> list[Change]:
        """Return the latest full snapshot (source data or overwrite) and all later changes."""
        changes = self._delivered(table) + self._changes(table)
        snapshot_number = max(
            (change.number for change in changes if change.kind == "replace"), default=0
        )
        return [change for change in changes if change.number >= snapshot_number]

    def _scan(
        self, paths: list[str], layout: dict[str, str], **options: bool
    ) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, layout)
        rows = self.spark.read.options(**options).schema(ddl(layout)).parquet(*paths)
        if self._left_out:
            rows = rows.filter(~col("_metadata.file_path").isin(*self._left_out))
        # Restore the column order, since Spark moves partition columns to the end.
        return rows.select(*layout)

    def _scan_days(
        self,
        table: Table,
        layout: dict[str, str],
        days: Collection[date] | None,
        paths: list[str],
    ) -> DataFrame:
        """Scan `days`, using partition pruning for written data and a filter for source data."""
        if not table.dated_by:
            return self._scan(paths, layout)
        if paths == [self.source_path(table)]:
            rows = self._scan(paths, layout).withColumn(
                DAY_PARTITION_COLUMN, get_partition_day(table)
            )
            day = col(
                table.dated_by
                if layout[table.dated_by] == TEXT
                else DAY_PARTITION_COLUMN
            )
        else:
            rows = self._scan(paths, layout, ignoreInvalidPartitionPaths=True)
            day = col(DAY_PARTITION_COLUMN)
        return rows if days is None else rows.filter(day.isin(*map(str, days)))

    def _landed(self, table: Table, layout: dict[str, str]) -> DataFrame:
        """Read the source rows, adding each row's file path relative to the table directory."""
        relative_path = substring_index(
            "_metadata.file_path", f"/{table.name}.parquet", -1
        )
        return self._scan([self.source_path(table)], layout).withColumn(
            *_LANDED_FILE_SCHEMA, relative_path
        )

    def _covered_files(self, table: Table) -> DataFrame:
        """Return the landed files superseded by the latest overwrite and any later expiries."""
        covering_changes = {*self._live_changes(table)} & {
            *self._folders(table, ".covers")
        }
        return self._scan(
            [f"{change.path}.covers" for change in covering_changes],
            _LANDED_FILE_SCHEMA,
        )

    def _uncovered(self, table: Table, landed: DataFrame) -> DataFrame:
        return landed.join(
            self._covered_files(table), list(_LANDED_FILE_SCHEMA), "left_anti"
        )

    def _assemble(
        self,
        table: Table,
        columns: dict[str, str],
        backfill_values: dict[str, str] | None = None,
        days: Collection[date] | None = None,
        landed: DataFrame | None = None,
        changes: list[Change] | None = None,
    ) -> DataFrame:
        changes = self._live_changes(table) if changes is None else changes
        layout = columns | {DAY_PARTITION_COLUMN: DATE} if table.dated_by else columns
        is_append_only = all(change.kind in ("replace", "append") for change in changes)
        partitions = (
            DayPartitions(changes, [])
            if is_append_only
            else self.day_folders(table, changes)
        )
        stale_paths = [
            "/".join(folder.path.split("/")[-2:]) for folder in partitions.outdated
        ]

        def scan_changes(selected_changes: list[Change]) -> DataFrame:
            rows = self._scan_days(
                table, layout, days, [change.path for change in selected_changes]
            )
            if selected_changes and not selected_changes[0].number:
                return (
                    rows.filter(~_in_day_partitions(partitions.rewritten))
                    if partitions.rewritten
                    else rows
                )
            partition_path = regexp_extract(
                "_metadata.file_path", "([^/]+/[^/]+)/[^/]+$", 1
            )
            return (
                rows.filter(~partition_path.isin(*stale_paths))
                if selected_changes and stale_paths
                else rows
            )

        base = [change for change in changes if change.kind == "replace"]
        rows = scan_changes(base)
        for name, value in (backfill_values or {}).items():
            rows = rows.withColumn(name, expr(f"cast({value} as {layout[name]})"))
        if table.landed and self._delivered(table) not in ([], base):
            landed = self._landed(table, columns) if landed is None else landed
            newly_landed = self._uncovered(table, landed)
            if table.dated_by:
                newly_landed = newly_landed.withColumn(
                    DAY_PARTITION_COLUMN, get_partition_day(table)
                )
                newly_landed = (
                    newly_landed
                    if days is None
                    else newly_landed.filter(_in_day_partitions(days))
                )
            rows = rows.union(newly_landed.select(*layout))
        upserts, merge_days = get_active_upserts(changes), partitions.contested()
        if table.dated_by and not merge_days:
            upserts = []
        if appended_changes := [
            change for change in changes if change not in (*base, *upserts)
        ]:
            rows = rows.union(scan_changes(appended_changes))
        if upserts:
            rows = self._overlaid(
                table, rows, scan_changes(upserts), len(upserts), merge_days
            )
        return rows.select(*columns)

    @staticmethod
    def _overlaid(
        table: Table,
        rows: DataFrame,
        updates: DataFrame,
        num_upserts: int,
        days: set[date | None],
    ) -> DataFrame:
        """Merge `updates` into `rows` by key. If date-partitioned, only `days` are joined."""
        if num_upserts > 1:
            versioned_updates = updates.selectExpr(
                "*", "_metadata.file_path as _written"
            )
            updates = last_by_key(versioned_updates, table.key, ["_written"]).drop(
                "_written"
            )
        is_affected = _in_day_partitions(days) if table.dated_by else lit(True)
        unmatched_rows = rows.filter(is_affected).join(
            updates.select(*table.key), list(table.key), "left_anti"
        )
        return (
            rows.filter(~is_affected).unionByName(unmatched_rows).unionByName(updates)
        )

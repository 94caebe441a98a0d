"""Change kinds for stored tables, and resolution of the day partitions that remain live.

replace      overwrite the whole table
append       add rows
upsert       add rows, replacing earlier rows with the same key
days         overwrite whole day partitions; compacts all earlier upserts
from<date>   add rows, if any, and expire earlier changes' partitions before that date
"""

from __future__ import annotations

from collections import Counter
from datetime import date
from typing import NamedTuple

DAY_PARTITION_COLUMN = "stored_day"

# Glob pattern matching every change kind.
CHANGE_KINDS_GLOB = "{replace,append,upsert,days,from????????}"


def expiry_kind(cutoff_date: date) -> str:
    """Return the change kind that expires partitions before `cutoff_date`."""
    return f"from{cutoff_date}".replace("-", "")


class Change(NamedTuple):
    """A numbered change directory of a table. Number 0 is the source data, with no day partitions."""

    number: int
    kind: str
    path: str

    @classmethod
    def at(cls, path: str) -> Change:
        """Parse a change from its directory path."""
        number, kind = path.rpartition("/")[2].split("-")
        return cls(int(number), kind, path)

    @property
    def oldest_kept(self) -> date:
        """The retention cutoff: the earliest day retained from preceding changes."""
        _, is_expiry, day = self.kind.partition("from")
        return date.fromisoformat(day) if is_expiry else date.min


def get_active_upserts(changes: list[Change]) -> list[Change]:
    """Return the uncompacted upserts, which may still replace rows at read time."""
    last_compaction = max(
        (change.number for change in changes if change.kind == "days"), default=0
    )
    return [
        change
        for change in changes
        if change.kind == "upsert" and change.number > last_compaction
    ]


class DayPartition(NamedTuple):
    """A day partition written by one change. `day` is None for the null partition."""

    change: Change
    day: date | None
    path: str


class DayPartitions:
    """The partitions in `paths` that belong to `changes`, split into `live` and `outdated`.

    `rewritten` maps each compacted day to the number of the last change that compacted it.
    """

    def __init__(self, changes: list[Change], paths: list[str]):
        self._changes = changes
        changes_by_path = {change.path: change for change in changes}
        partitions = []
        for path in paths:
            parent, _, day = path.rpartition(f"/{DAY_PARTITION_COLUMN}=")
            if parent in changes_by_path:
                day = date.fromisoformat(day) if day[0].isdigit() else None
                partitions.append(DayPartition(changes_by_path[parent], day, path))
        partitions.sort(key=lambda partition: partition.change)
        self.rewritten = {
            day: change.number for change, day, _ in partitions if change.kind == "days"
        }

        cutoff_by_change, max_cutoff = {}, date.min
        for change in reversed(changes):
            cutoff_by_change[change], max_cutoff = max_cutoff, max(
                max_cutoff, change.oldest_kept
            )
        self.live: list[DayPartition] = []
        self.outdated: list[DayPartition] = []
        for partition in partitions:
            is_rewritten = partition.change.number < self.rewritten.get(
                partition.day, 0
            )
            is_expired = (partition.day or date.min) < cutoff_by_change[
                partition.change
            ]
            (self.outdated if is_rewritten or is_expired else self.live).append(
                partition
            )

    def untidy(self) -> set[date | None]:
        """Return the days with multiple live partitions or an upsert on top of source data."""
        partition_counts = Counter(partition.day for partition in self.live)
        has_source_data = any(not change.number for change in self._changes)
        unmerged_days = (
            self._upserted() - self.rewritten.keys() if has_source_data else set()
        )
        return {
            day for day, count in partition_counts.items() if count > 1
        } | unmerged_days

    def contested(self) -> set[date | None]:
        """Return the days on which an upsert may replace other rows."""
        return self._upserted() & self.untidy()

    def _upserted(self) -> set[date | None]:
        upserts = set(get_active_upserts(self._changes))
        return {partition.day for partition in self.live if partition.change in upserts}

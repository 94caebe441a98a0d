"""Greedy fuzzy deduplication without materializing the matching row pairs.

The result is equivalent to visiting matching pairs ordered by lower id, then higher id, and
removing the lower-scoring row of each pair (the later row on a tie). A pair is skipped if
either row has already been removed.

In practice, each remaining row is processed in id order. It removes every later matching row up
to the first with a higher score, which then removes it; if there is no such row, it survives.
Rows with the same spelling match the same rows, so processing a row produces just one *claim*
per spelling, which assigns the ids in [`start`, `stop`) to that row, the `taker`.

Three properties make this efficient:

* Connected components of the spelling graph can be resolved independently.
* Rows after a spelling's first top-scoring row can neither make nor end a claim. Only the rows
  up to and including that one are *candidates*, usually one or two per spelling.
* A row can be processed out of order if no earlier row matches any spelling that it matches.

Components within the size limit are resolved in a single task. Larger ones are resolved with
joins, in rounds of independent claims, until no rows remain or they split into smaller components.
"""

from __future__ import annotations

import heapq
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema

from chartloom.operators.components import (
    EDGES_PER_TASK,
    connected_components,
    resolve_roots,
)
from chartloom.operators.keyed import first_by_key, lookup_join, union_all
from chartloom.operators.staging import stage, stage_with_count
from chartloom.session import register_module_by_value

register_module_by_value(__name__)

WITHIN_CLAIM = "(id >= start and (stop is null or id < stop))"

_CLAIM_COLUMNS = ["spelling", "start", "stop", "taker"]
_ROUNDS_BETWEEN_SPLITS = 4


@dataclass(frozen=True)
class MatchGraph:
    """Graph of matching spellings: a row of `spelling` matches every later row of `partner`."""

    links: DataFrame
    link_count: int
    task_limit: int

    @classmethod
    def of(cls, links: DataFrame, task_limit: int = EDGES_PER_TASK) -> MatchGraph:
        """Stage the links and build a graph with at most `task_limit` links per task."""
        return cls(*stage_with_count(links), task_limit)

    @cached_property
    def components(self) -> DataFrame:
        """The (spelling, component) mapping for spellings that have links."""
        edges = self.links.select("spelling", "partner")
        labels = connected_components(edges, self.link_count, self.task_limit)
        return labels.toDF("spelling", "component")

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add a `component` column. A spelling without links forms its own component."""
        joined = lookup_join(rows, self.components, ["spelling"])
        return joined.withColumn("component", coalesce("component", "spelling"))


class DedupCandidates(NamedTuple):
    """Rows (spelling, id, score) that can make or end a claim, and an upper bound on their count."""

    rows: DataFrame
    at_most: int

    @classmethod
    def by_score(
        cls, rows: DataFrame, max_score: int, first_rows: DataFrame | None = None
    ) -> DedupCandidates:
        """Select each spelling's rows up to its first with `max_score`, or all if there is none.

        Pass `first_rows` to save a scan. It must include the first row of each spelling and score.
        """
        top_rows = (rows if first_rows is None else first_rows).where(
            f"score = {max_score}"
        )
        cutoffs = top_rows.groupBy("spelling", "score").agg(expr("min(id) as id"))
        lower_scoring = lookup_join(
            rows.where(f"score < {max_score}"),
            cutoffs.selectExpr("spelling", "id as last_id"),
            ["spelling"],
        )
        before_cutoff = lower_scoring.where("last_id is null or id < last_id").select(
            *cutoffs.columns
        )
        return cls(*stage_with_count(cutoffs.union(before_cutoff)))

    @classmethod
    def by_order(cls, rows: DataFrame, spelling_count: int) -> DedupCandidates:
        """Select each spelling's first row, for unscored data where the earlier row always wins."""
        first_rows = rows.groupBy("spelling").agg(
            expr("min(id) as id"), expr("0 as score")
        )
        return cls(first_rows, spelling_count)


@dataclass(frozen=True)
class DedupResult:
    """The result of `remove_duplicates`."""

    claims: DataFrame
    contenders: DataFrame

    def survivors(self) -> DataFrame:
        """Return (id, spelling) for the rows retained after deduplication."""
        survivor_claims = self.claims.where("start = taker and stop is null")
        return survivor_claims.selectExpr("taker as id", "spelling")

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `taker` (the id of the claiming row) and `removed_by` (null for retained rows)."""
        claimed = lookup_join(rows, self.claims, ["spelling"], "inner").where(
            WITHIN_CLAIM
        )
        removed_by = "if(id = taker, stop, taker) as removed_by"
        return claimed.selectExpr("* except (start, stop)", removed_by)

    def heirs(self) -> DataFrame:
        """Return (taker, heir), transitively mapping each removed taker to its surviving row."""
        assigned = self.assign(self.contenders)
        removals = assigned.where("id = taker").selectExpr(
            "taker as beaten", "removed_by as id"
        )
        successors = lookup_join(
            removals, assigned.select("id", "taker"), ["id"], "inner"
        )
        return resolve_roots(successors.select("beaten", "taker")).toDF("taker", "heir")


def remove_duplicates(candidates: DedupCandidates, graph: MatchGraph) -> DedupResult:
    """Run greedy deduplication. The result covers all rows, not just the candidates."""
    claims, pending = [], candidates
    while True:
        small, large = _split_by_size(pending, graph)
        claims.append(stage(_resolve_in_tasks(small)))
        if large is None:
            break
        new_claims, pending, links = _resolve_with_joins(large)
        claims += new_claims
        if not pending.at_most:
            break
        graph = MatchGraph.of(
            _filter_pending_links(links, pending.rows), graph.task_limit
        )
    return DedupResult(union_all(claims), candidates.rows)


def _split_by_size(
    pending: DedupCandidates, graph: MatchGraph
) -> tuple[DataFrame, DataFrame | None]:
    """Split components into those that fit in one task and the rest (None if they all fit).

    Each DataFrame is a union of candidates and links; only links have a non-null `partner`.
    """
    graph_rows = union_all([pending.rows, graph.links.select("spelling", "partner")])
    if pending.at_most + graph.link_count <= graph.task_limit:
        return graph_rows.withColumn("component", lit(0)), None
    graph_rows = graph.locate(graph_rows)
    oversized = (
        graph_rows.groupBy("component").count().where(f"count > {graph.task_limit}")
    )
    large, large_count = stage_with_count(oversized.select("component"))
    if not large_count:
        return graph_rows, None
    return tuple(
        lookup_join(graph_rows, large, ["component"], how)
        for how in ("left_anti", "left_semi")
    )


def _resolve_component(component: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the claims for one component, given its links and its candidates sorted by id."""
    neighbours = defaultdict(list)
    queues = defaultdict(deque)
    candidates = []
    for _, spelling, row_id, score, neighbour in component:
        if neighbour is None:
            queues[spelling].append((row_id, score))
            candidates.append((spelling, row_id, score))
        else:
            neighbours[spelling].append(neighbour)

    for current_spelling, current_id, score in candidates:
        if not queues[current_spelling] or queues[current_spelling][0][0] != current_id:
            continue
        match_queues = {
            spelling: queues[spelling]
            for spelling in (current_spelling, *neighbours[current_spelling])
        }
        sorted_matches = heapq.merge(*match_queues.values())
        stop = next(
            (
                match_id
                for match_id, match_score in sorted_matches
                if match_score > score
            ),
            None,
        )
        for spelling, queue in match_queues.items():
            claimed_ids = []
            while queue and (stop is None or queue[0][0] < stop):
                claimed_ids.append(queue.popleft()[0])
            if claimed_ids:
                yield spelling, claimed_ids[0], stop, current_id


def _resolve_partition(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    claims = (
        claim
        for _, component in groupby(rows, lambda row: row[0])
        for claim in _resolve_component(component)
    )
    while chunk := list(islice(claims, 10_000)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _resolve_in_tasks(graph_rows: DataFrame) -> DataFrame:
    schema = (
        graph_rows.selectExpr("spelling", "id", "id", "id")
        .toDF(*_CLAIM_COLUMNS)
        .schema.toNullable()
    )
    arrow_schema = to_arrow_schema(schema)
    return (
        graph_rows.select("component", "spelling", "id", "score", "partner")
        .repartition("component")
        .sortWithinPartitions("component", "id")
        .mapInArrow(lambda batches: _resolve_partition(batches, arrow_schema), schema)
    )


def _resolve_with_joins(
    graph_rows: DataFrame,
) -> tuple[list[DataFrame], DedupCandidates, DataFrame]:
    """Run a few join-based rounds and return their claims, the pending candidates and the links."""
    pending = graph_rows.where("partner is null").select("spelling", "id", "score")
    links = graph_rows.select("spelling", "partner")
    claims = []
    for _ in range(_ROUNDS_BETWEEN_SPLITS):
        links = stage(_filter_pending_links(links, pending))
        claims.append(stage(_find_independent_claims(pending, links)))
        unclaimed = lookup_join(pending, claims[-1], ["spelling"]).where(
            "taker is null or id >= stop"
        )
        pending, count = stage_with_count(unclaimed.select(*pending.columns))
        if not count:
            break
    return claims, DedupCandidates(pending, count), links


def _filter_pending_links(links: DataFrame, pending: DataFrame) -> DataFrame:
    """Keep only links where both spellings still have a pending row."""
    pending_spellings = pending.select("spelling").distinct()
    for endpoint in ("spelling", "partner"):
        links = lookup_join(
            links, pending_spellings.toDF(endpoint), [endpoint], "left_semi"
        )
    return links


def _find_independent_claims(pending: DataFrame, links: DataFrame) -> DataFrame:
    """Return the claims of each row that is the earliest match for every spelling it matches.

    This uses the deterministic reservations technique of Blelloch, Fineman, Gibbons and Shun
    ("Internally Deterministic Parallel Algorithms Can Be Fast", 2012).
    """
    first_rows = stage(first_by_key(pending, ["spelling"], ["id"]))
    matches = lookup_join(
        links.union(first_rows.select("spelling", "spelling")),
        first_rows,
        ["spelling"],
        "inner",
    )
    matches = matches.selectExpr(
        "partner as spelling", "id as taker", "score as taker_score"
    )
    earliest = matches.groupBy("spelling").agg(expr("min(taker) as earliest"))
    blocked = lookup_join(matches, earliest, ["spelling"], "inner").where(
        "taker > earliest"
    )
    reservations = stage(
        lookup_join(matches, blocked.select("taker").distinct(), ["taker"], "left_anti")
    )

    higher_scoring = lookup_join(pending, reservations, ["spelling"], "inner").where(
        "score > taker_score"
    )
    stop_ids = higher_scoring.groupBy("taker").agg(expr("min(id) as stop"))
    claims = lookup_join(reservations, stop_ids, ["taker"]).join(
        first_rows.selectExpr("spelling", "id as start"), "spelling"
    )
    return claims.where("stop is null or start < stop").select(*_CLAIM_COLUMNS)

"""Spelling matches, stored as *equivalence classes* rather than as pairwise links.

Spellings in a class all match each other and share the same incoming and outgoing neighbours. The
merge rule can treat them as one spelling, so k mutually similar spellings need k rows, not k * k.

* A *family* is a large group of one artist's titles that differ in one short substring, such as the
  numbered parts of a series. They are known to match (see `families`), so no pairs are generated.
* A family, or a class from a previous search, is split according to its members' other links.
* If there are still too many links for one task, classes with the same neighbours are merged.

Neighbour sets are compared by 128-bit hashes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from chartloom.operators.components import EDGES_PER_TASK
from chartloom.operators.duplicates import MatchGraph
from chartloom.operators.families import with_families
from chartloom.operators.keyed import lookup_join, union_all
from chartloom.operators.search import Search
from chartloom.operators.similarity_join import NAME_COLUMNS, find_similar_spellings
from chartloom.operators.staging import stage, stage_with_count, stage_with_metrics

# Below this size, titles that share a core are cheaper to compare pairwise than to group.
MIN_FAMILY_SIZE = 64

_EDGE_COLUMNS = ("spelling", "partner")
_HASH_COLUMNS = ("low_mark", "high_mark")


class PreviousMatches(NamedTuple):
    """Previous search results: `spellings` (track, artist, class) and `links` between classes."""

    spellings: DataFrame
    links: DataFrame


class Matches(NamedTuple):
    """A match `graph` of classes, each identified by its minimum spelling id.

    `classes` holds (spelling, class) for non-representative spellings, or is None if there are
    none. `searched` is the number of new spellings in an incremental search.
    """

    graph: MatchGraph
    classes: DataFrame | None
    searched: int | None = None

    def classed(self, rows: DataFrame) -> DataFrame:
        """Replace each `spelling` in `rows` with its class id."""
        if self.classes is None:
            return rows
        joined = lookup_join(rows, self.classes, ["spelling"])
        return joined.withColumn("spelling", coalesce("class", "spelling")).drop(
            "class"
        )


def match_spellings(
    spellings: DataFrame,
    threshold: float,
    task_limit: int = EDGES_PER_TASK,
    known: PreviousMatches | None = None,
) -> Matches:
    """Find all matches among staged, distinct (spelling, track, artist) rows.

    With `known`, which must use the same threshold, only new spellings are searched. Spellings
    in `known` that are missing from `spellings` are dropped.
    """
    spellings, groups, new_count = (
        with_families(spellings, threshold, MIN_FAMILY_SIZE),
        [],
        None,
    )
    if "family" in spellings.columns:
        groups.append(_group_memberships(spellings, "family"))
    if known is None:
        pairs = find_similar_spellings(spellings, Search(threshold))
    else:
        spellings, metrics = stage_with_metrics(
            spellings.join(known.spellings, NAME_COLUMNS, "left"),
            new="count_if(class is null)",
        )
        new, old = (
            spellings.filter(f"class is {check}").drop("class")
            for check in ("null", "not null")
        )
        pairs = find_similar_spellings(new, Search(threshold), known=old)
        new_count = metrics["new"]
        groups.append(_group_memberships(spellings, "class"))

    links = pairs.selectExpr("first.spelling", "second.spelling as partner")
    matches = Matches(MatchGraph.of(links, task_limit), None)
    if groups:
        matches = _split_groups(union_all(groups), known and known.links, matches.graph)
    if matches.graph.link_count > task_limit:
        matches = merge_equivalent_classes(matches)
    return matches._replace(searched=new_count)


def _group_struct_sql(kind: str, id_column: str) -> str:
    return f"struct('{kind}' as kind, {id_column} as number)"


def _group_memberships(spellings: DataFrame, kind: str) -> DataFrame:
    members = spellings.filter(f"{kind} is not null")
    return members.selectExpr("spelling", f"{_group_struct_sql(kind, kind)} as group")


def _neighbour_memberships(links: DataFrame) -> DataFrame:
    """Assign each link endpoint to the other endpoint's incoming or outgoing neighbour `group`."""
    return links.selectExpr(
        f"""stack(2, spelling, {_group_struct_sql("to", "partner")}, partner, {_group_struct_sql("from", "spelling")})
            as (spelling, group)"""
    )


def _find_equivalent_spellings(memberships: DataFrame) -> DataFrame:
    """Return (spelling, class) for each spelling in exactly the same groups as a lower id."""
    hashes = (
        expr(f"bit_xor(xxhash64('{name}', group)) as {name}") for name in _HASH_COLUMNS
    )
    signatures = memberships.groupBy("spelling").agg(*hashes)
    representatives = signatures.groupBy(*_HASH_COLUMNS).agg(
        F.min("spelling").alias("class")
    )
    joined = lookup_join(signatures, representatives, _HASH_COLUMNS, "inner")
    return joined.filter("spelling != class").select("spelling", "class")


def _filter_class_links(links: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep only links between class representatives; the others are redundant."""
    for col in _EDGE_COLUMNS:
        links = lookup_join(
            links, classes.select(F.col("spelling").alias(col)), [col], "left_anti"
        )
    return links


def _split_groups(
    groups: DataFrame, class_links: DataFrame | None, graph: MatchGraph
) -> Matches:
    """Split `groups` (spelling, group) of mutually similar spellings into equivalence classes.

    `class_links` connects groups that are classes from a previous search; `graph` holds all
    other links.
    """
    ungrouped = graph.links.selectExpr(
        "explode(array(spelling, partner)) as spelling"
    ).distinct()
    ungrouped = ungrouped.join(groups, "spelling", "left_anti").selectExpr(
        "*", _group_struct_sql("own", "spelling")
    )
    classes, count = stage_with_count(
        _find_equivalent_spellings(
            groups.union(ungrouped).union(_neighbour_memberships(graph.links))
        )
    )

    representatives = groups.join(classes, "spelling", "left_anti")
    adjacency = (
        representatives.select("group", "group").toDF("group", "reached").distinct()
    )
    if class_links is not None:
        adjacency = adjacency.union(
            class_links.selectExpr(
                *(_group_struct_sql("class", col) for col in _EDGE_COLUMNS)
            )
        )
    adjacency = lookup_join(adjacency, representatives, ["group"], "inner")
    adjacency = lookup_join(
        adjacency, representatives.toDF("partner", "reached"), ["reached"], "inner"
    )
    links = adjacency.filter("spelling != partner").select(*_EDGE_COLUMNS)
    links = links.union(_filter_class_links(graph.links, classes)).distinct()
    return Matches(MatchGraph.of(links, graph.task_limit), classes if count else None)


def merge_equivalent_classes(matches: Matches) -> Matches:
    """Merge classes that match each other and share all other neighbours."""
    links = matches.graph.links
    vertices = links.selectExpr(
        "explode(array(spelling, partner)) as spelling"
    ).distinct()
    with_self_loops = links.union(vertices.select("spelling", "spelling"))
    class_map, count = stage_with_count(
        _find_equivalent_spellings(_neighbour_memberships(with_self_loops))
    )
    if not count:
        return matches
    merged = Matches(
        MatchGraph.of(_filter_class_links(links, class_map), matches.graph.task_limit),
        class_map,
    )
    if matches.classes is None:
        return merged
    members = merged.classed(matches.classes.toDF("member", "spelling")).toDF(
        "spelling", "class"
    )
    return merged._replace(classes=stage(class_map.union(members)))

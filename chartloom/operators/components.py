"""Connected components and pointer jumping on edge lists."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chartloom.operators.keyed import lookup_join
from chartloom.operators.staging import stage, stage_with_count, stage_with_metrics
from chartloom.session import register_module_by_value

register_module_by_value(__name__)

EDGES_PER_TASK = 100_000


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent, node_type = {}, None

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        node_type = batch.schema.types[0]
        for src, dst in zip(*(column.to_pylist() for column in batch.columns)):
            low, high = sorted((find_root(src), find_root(dst)))
            parent[high] = low
    if nodes := list(parent):
        columns = [
            pa.array(values, node_type) for values in (nodes, map(find_root, nodes))
        ]
        yield pa.record_batch(columns, names=["node", "component"])


def connected_components(
    edges: DataFrame,
    edge_count: int | None = None,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return (node, component) for every node in a two-column edge list.

    Each component is labelled with one of its nodes. The graph is contracted until the remaining
    edges are known to fit in one task. Each iteration merges every node into the neighbour with
    the lowest hash, so a clique collapses in one iteration and a chain
    shrinks by a constant factor (Łącki, Mirrokni and Włodarczyk, "Connected Components at
    Scale via Local Contractions", 2018).
    """
    edges = edges.toDF("one", "other")
    remaining_count = edges.count() if edge_count is None else edge_count
    contractions = []
    while remaining_count > edges_per_task:
        endpoints = edges.selectExpr(
            "explode(array(one, other)) as node", "array(one, other) as ends"
        )
        leaders = stage(
            endpoints.selectExpr("node", "explode(ends) as near")
            .groupBy("node")
            .agg(expr(f"min_by(near, xxhash64(near, {len(contractions)})) as leader"))
        )
        for endpoint in ("one", "other"):
            edges = lookup_join(
                edges, leaders.toDF(endpoint, "leader"), [endpoint], "inner"
            )
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges, remaining_count = stage_with_count(
            edges.filter("one != other")
            .selectExpr("least(one, other) as one", "greatest(one, other) as other")
            .distinct()
        )
        contractions.append(leaders)

    node_type = edges.dtypes[0][1]
    labels = edges.coalesce(1).mapInArrow(
        _union_find, f"node {node_type}, component {node_type}"
    )
    for leaders in reversed(contractions):
        labels = lookup_join(leaders, labels.toDF("leader", "component"), ["leader"])
        labels = labels.selectExpr("node", "coalesce(component, leader) as component")
    return stage(labels)


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Return (node, end), mapping each node in an acyclic two-column pointer list to its root.

    Each iteration doubles the distance covered, so a chain of n pointers takes log n iterations.
    """
    pointers = pointers.toDF("node", "end")
    updated_count = True
    while updated_count:
        joined = lookup_join(pointers, pointers.toDF("end", "further"), ["end"])
        joined, metrics = stage_with_metrics(joined, moved="count(further)")
        pointers = joined.selectExpr("node", "coalesce(further, `end`) as `end`")
        updated_count = metrics["moved"]
    return pointers

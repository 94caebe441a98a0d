"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a ring of 64-bit hashes. A row maps to the first node
clockwise from its key's hash. A shard accepts its own rows in ring order until it reaches
capacity; overflow rows move clockwise to the first shard with spare capacity. This bounds the load
regardless of key skew, and changing the shard count reassigns close to the minimum number of rows.

Rows are ranked by ring position with a single range sort. Placement only needs the row counts
between adjacent nodes, so its cost depends on the ring size rather than the data size.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, spark_partition_id, xxhash64

from chartloom.llm.frames import named, row_hash, unwrap, wrap
from chartloom.llm.words import hash_ngrams
from chartloom.operators.ordering import number_rows
from chartloom.session import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring of `shards` shards, each with `virtual_nodes` virtual nodes.

    Each shard holds up to 1 + `slack` times the mean load. With zero slack, shard row counts
    differ by at most one. More slack means fewer rows overflow.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs shards, virtual nodes, and a slack of 0 or more"
            )

    def nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the virtual node positions in clockwise order and the shard that owns each."""
        shard_ids, replica_ids = np.indices(
            (self.shards, self.virtual_nodes), np.uint64
        ).reshape(2, -1)
        positions = hash_ngrams([shard_ids, replica_ids]).view(np.int64)
        ring_order = np.argsort(positions)
        return positions[ring_order], shard_ids[ring_order].astype(np.int64)

    def capacities(self, num_rows: int) -> list[int]:
        """Return each shard's row capacity, given `num_rows` rows in total."""
        if self.slack:
            return [ceil((1 + self.slack) * num_rows / self.shards)] * self.shards
        return [
            (num_rows + self.shards - 1 - shard) // self.shards
            for shard in range(self.shards)
        ]

    def place(self, rows_per_node: dict[int, int]) -> list[tuple[int, int, int]]:
        """Assign row ranges to shards and return (first row, shard, first slot) in ring order.

        `rows_per_node` holds row counts keyed by the index of the next node clockwise. Rows past
        the last node are keyed by the last index plus one and wrap around to node 0.
        """
        node_shards = self.nodes()[1].tolist()
        capacities = self.capacities(sum(rows_per_node.values()))
        loads = [0] * self.shards
        assignments, overflow, first_row = [], [], 0

        def assign_range(node: int, start: int, end: int) -> int:
            shard = node_shards[node % len(node_shards)]
            num_assigned = min(end - start, capacities[shard] - loads[shard])
            if num_assigned:
                assignments.append((start, shard, loads[shard]))
                loads[shard] += num_assigned
            return start + num_assigned

        for node, count in sorted(rows_per_node.items()):
            overflow.append(
                (
                    node,
                    assign_range(node, first_row, first_row + count),
                    first_row + count,
                )
            )
            first_row += count
        # Skipped nodes stay full, so each probe can resume where the previous one stopped.
        probe_node = 0
        for node, start, end in overflow:
            probe_node = max(probe_node, node)
            while (start := assign_range(probe_node, start, end)) < end:
                probe_node += 1
        return sorted(assignments)


def assign_shards(
    df: DataFrame, ring: HashRing, key_column: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Null keys are treated like any other key. Every row counts towards the load, so rows with the
    same key can overflow into other shards. The assignment is deterministic.
    """
    sc = df.sparkSession.sparkContext
    node_positions_bc = sc.broadcast(ring.nodes()[0])
    keyed_df = wrap(
        df,
        xxhash64(named(key_column)).alias("position"),
        row_hash(df).alias("content"),
        # Duplicate rows are interchangeable, so this salt spreads them without changing the result.
        spark_partition_id().alias("origin"),
    )
    ranked_df = number_rows(
        keyed_df, ["position", "content", "origin"], "rank", start=0
    )

    @arrow_udf("long")
    def find_next_node(positions: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(node_positions_bc.value, positions.to_numpy()))

    rows_per_node = dict(
        ranked_df.groupBy(find_next_node("position")).count().collect()
    )
    assignments_bc = sc.broadcast(
        np.array(ring.place(rows_per_node), np.int64).reshape(-1, 3).T.copy()
    )

    @arrow_udf("shard int, slot long")
    def get_shard_and_slot(rank_batch: pa.Array) -> pa.Array:
        ranks = rank_batch.to_numpy()
        first_rows, shard_ids, first_slots = assignments_bc.value[
            :, np.searchsorted(assignments_bc.value[0], ranks, "right") - 1
        ]
        columns = [shard_ids.astype(np.int32), first_slots + ranks - first_rows]
        return pa.StructArray.from_arrays(columns, ["shard", "slot"])

    assigned_df = ranked_df.select("row", get_shard_and_slot("rank").alias("place"))
    return unwrap(assigned_df.select("row", "place.*"), "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet partitioned by shard, without a shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )

"""Near-duplicate detection for embeddings using an exact, tiled similarity join in PCA order.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and
concentrates variance in the leading dimensions. Vectors are sorted along the leading axes and
partitioned into tiles; two tiles are compared only if their bounding boxes are within the search
radius. Dot products are accumulated starting from the leading dimensions. By Cauchy-Schwarz the
remaining dimensions add at most the product of the two suffix norms, so a pair is pruned as soon as
its upper bound falls below the threshold.

No link is missed. Comparing two tiles returns link counts and a spanning forest, never the pairs.

If vectors are spread evenly in all directions, no tile pair can be pruned. For such data, a
`recall` below 1 first hashes the vectors into the cells of an LSH index (see `cells`), then runs
the same search within each cell, whatever its size. A pair is counted only in its first shared cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)

from chartloom.llm.cells import CellIndex
from chartloom.llm.frames import named
from chartloom.llm.words import from_list_array, concat_ranges, to_list_array
from chartloom.operators.components import connected_components
from chartloom.operators.keyed import lookup_join
from chartloom.operators.ordering import number_rows
from chartloom.operators.staging import stage, stage_with_count, stage_result
from chartloom.session import register_module_by_value, get_parallelism

register_module_by_value(__name__)

# Each vector is replicated to every neighbouring tile, so tiles are as large as comfortably fits in
# a task: at most TILE_SIZE vectors, or fewer if they would exceed TILE_VALUES values in total.
TILE_SIZE = 8_192
TILE_VALUES = 1 << 22

# Longer vectors are not rotated, which caps the rotation matrix at 128 MiB.
MAX_ROTATED_DIMENSIONS = 4_096

# Cells are smaller than tiles by this factor, so that few cells cross a tile boundary.
_CELLS_PER_TILE = 8

# Only vectors that match on these columns are compared.
_BLOCKING_KEY = ("label", "length", "cell")

_AXES = ("x", "y", "z")
_DIMENSIONS_PER_STEP = 16
_ROW_BATCH_SIZE = 64
_PAIR_BATCH_SIZE = 2_048

# Bounds are relaxed by this much, so that rounding error in the rotation never drops a link.
_TOLERANCE = 1e-9


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = np.divide(
        vectors, np.abs(vectors).max(axis=1, keepdims=True), dtype=np.float64
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _normalise_and_rotate(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return (
        _l2_normalise(vectors) @ basis
        if len(basis) == vectors.shape[1]
        else _l2_normalise(vectors)
    )


def _group_by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix of vectors) for each distinct vector length."""
    values, offsets = from_list_array(vectors)
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[concat_ranges(offsets[rows], lengths[rows])].reshape(
            -1, length
        )


def _principal_axes(nodes: DataFrame) -> np.ndarray:
    """Compute the principal axes of the unit vectors with the most common length.

    The axes are returned as columns, ordered by descending variance.
    """
    length_counts = (
        nodes.filter(col("length") <= MAX_ROTATED_DIMENSIONS).groupBy("length").count()
    )
    length, count = length_counts.orderBy(desc("count"), "length").first() or (0, 0)
    if not count:
        return np.zeros((0, 0))

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((length + 1, length))
        for batch in batches:
            unit_vectors = _l2_normalise(
                from_list_array(batch["vector"])[0].reshape(-1, length)
            )
            sums += np.vstack([unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)])
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    vectors = nodes.filter(col("length") == length).select("vector")
    moment_sums = (
        vectors.mapInArrow(sum_moments, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    means = (
        moment_sums.toArrow().sort_by("cell").column(1).to_numpy().reshape(-1, length)
        / count
    )
    return np.linalg.eigh(means[:-1] - np.outer(means[-1], means[-1]))[1][:, ::-1]


def _suffix_norms(unit_vectors: np.ndarray) -> np.ndarray:
    """Return a matrix whose column s is the norm of the dimensions left after s + 1 steps."""
    squared_norms = np.add.reduceat(
        unit_vectors**2,
        np.arange(0, unit_vectors.shape[1], _DIMENSIONS_PER_STEP),
        axis=1,
    )
    suffix_sums = np.cumsum(squared_norms[:, :0:-1], axis=1)[:, ::-1]
    return np.sqrt(np.pad(suffix_sums, ((0, 0), (0, 1))))


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (left row, right row, dot product) for all pairs at or above `threshold`."""
    right_suffix_norms = _suffix_norms(right)
    for start in range(0, len(left), _ROW_BATCH_SIZE):
        batch = left[start : start + _ROW_BATCH_SIZE]
        batch_suffix_norms = _suffix_norms(batch)
        rows = np.arange(len(batch))
        columns = np.arange(len(right))
        products = np.zeros((len(rows), len(columns)))
        for step, start_dim in enumerate(range(0, left.shape[1], _DIMENSIONS_PER_STEP)):
            dimensions = slice(start_dim, start_dim + _DIMENSIONS_PER_STEP)
            products += batch[rows, dimensions] @ right[columns, dimensions].T
            suffix_bound = np.outer(
                batch_suffix_norms[rows, step], right_suffix_norms[columns, step]
            )
            is_candidate = products + suffix_bound >= threshold
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            products = products[np.ix_(row_mask, column_mask)]
            if not products.size:
                break
        match_rows, match_columns = np.nonzero(products >= threshold)
        yield start + rows[match_rows], columns[match_columns], products[
            match_rows, match_columns
        ]


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity directly. Scaling by powers of two loses no precision."""
    left, right = (
        np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
        for vectors in (left.astype(np.float64), right.astype(np.float64))
    )
    return (left * right).sum(axis=1) / np.sqrt(
        (left**2).sum(axis=1) * (right**2).sum(axis=1)
    )


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges (`src`, `dst`) into a union-find forest and return it fully path-compressed."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _compare_tiles(
    tile_pair: pa.Table, basis: np.ndarray, threshold: float
) -> pa.Table:
    """Return the link count and local root of each linked node across two tiles (or within one)."""
    nodes, copies, on_left, on_right = (
        tile_pair[name].to_numpy() for name in ("node", "copies", "on_left", "on_right")
    )
    vectors = from_list_array(tile_pair["vector"])[0].reshape(len(nodes), -1)
    earlier_cells = from_list_array(tile_pair["earlier_cells"])[0].reshape(
        len(nodes), -1
    )
    unit_vectors = _normalise_and_rotate(vectors, basis)
    left = np.flatnonzero(on_left)
    right = np.flatnonzero(on_right)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for rows, columns, similarities in find_similar_pairs(
        unit_vectors[left], unit_vectors[right], threshold - _TOLERANCE
    ):
        src, dst = left[rows], right[columns]
        borderline = np.flatnonzero(similarities < threshold + _TOLERANCE)
        for batch in np.array_split(
            borderline, len(borderline) // _PAIR_BATCH_SIZE + 1
        ):
            similarities[batch] = _cosine_similarities(
                vectors[src[batch]], vectors[dst[batch]]
            )
        is_linked = (similarities >= threshold) & ((src < dst) | ~on_right[src])
        for cells in earlier_cells.T:
            is_linked &= cells[src] != cells[dst]
        src, dst = src[is_linked], dst[is_linked]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = _union_roots(roots, src, dst)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _assign_cells(nodes: DataFrame, index: CellIndex) -> DataFrame:
    """Return one row per node and hash table, with its `cell` there and its `earlier_cells`."""

    @arrow_udf("array<long>")
    def compute_cells(vectors: pa.Array) -> pa.Array:
        cells = np.zeros((len(vectors), index.tables), np.int64)
        for rows, matrix in _group_by_length(vectors):
            cells[rows] = index.of(_l2_normalise(matrix))
        return to_list_array(cells.ravel(), np.arange(len(vectors) + 1) * index.tables)

    return (
        nodes.withColumn(
            "cells", compute_cells("vector") if index.bits else expr("array(0L)")
        )
        .selectExpr("*", "posexplode(cells) as (number, cell)")
        .selectExpr(
            *_BLOCKING_KEY,
            "node",
            "copies",
            "vector",
            "slice(cells, 1, number) as earlier_cells",
        )
    )


def _assign_tiles(
    nodes: DataFrame, row_count: int, basis, radius: float, tile_size: int
) -> DataFrame:
    """Add each node's leading coordinates and `tile`, and stage the result."""

    @arrow_udf(", ".join(f"{axis} double" for axis in _AXES))
    def project_vectors(vectors: pa.Array) -> pa.Array:
        coordinates = np.zeros((len(_AXES), len(vectors)))
        for rows, matrix in _group_by_length(vectors):
            coordinates[: matrix.shape[1], rows] = _normalise_and_rotate(
                matrix, basis.value
            )[:, : len(_AXES)].T
        return pa.StructArray.from_arrays(list(coordinates), _AXES)

    projected = nodes.withColumn("at", project_vectors("vector")).select(
        *nodes.columns, "at.*"
    )
    sort_keys = [
        *_BLOCKING_KEY,
        floor(col("x") / radius),
        floor(col("y") / radius),
        "z",
    ]
    numbered = number_rows(
        projected, [*sort_keys, xxhash64("vector")], "place", 0, at_most=row_count
    )
    rows_per_tile = f"greatest(least({tile_size}, {TILE_VALUES} div length), 1)"
    return stage(
        numbered.withColumn("tile", expr(f"place div {rows_per_tile}")).drop("place")
    )


def _meetings(tiled: DataFrame, radius: float) -> DataFrame:
    """Return (blocking key, `tile`, `met`) for tile pairs within `radius`, including self-pairs."""
    bounds = [
        expr(f"{agg}({axis}) as {agg}_{axis}")
        for axis in _AXES
        for agg in ("min", "max")
    ]
    bounding_boxes = stage(tiled.groupBy(*_BLOCKING_KEY, "tile").agg(*bounds))

    def bin_by_x(margin: float) -> DataFrame:
        low = (col("min_x") - margin) / radius
        high = (col("max_x") + margin) / radius
        return bounding_boxes.withColumn(
            "slab", explode(sequence(floor(low), floor(high)))
        )

    squared_gaps = (
        f"pow(greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0), 2)"
        for axis in _AXES
    )
    return (
        bin_by_x(0)
        .alias("a")
        .join(bin_by_x(radius).alias("b"), [*_BLOCKING_KEY, "slab"])
        .filter(expr(" + ".join(squared_gaps)) <= radius**2)
        .selectExpr(*_BLOCKING_KEY, "a.tile", "b.tile as met")
        .distinct()
    )


def _build_cell_index(
    nodes: DataFrame, threshold: float, recall: float, tile_size: int
) -> CellIndex:
    """Size an LSH index for the largest (label, length) group, or use one cell if `recall` is 1."""
    if recall == 1:
        return CellIndex()
    max_group_size = (
        nodes.groupBy("label", "length").count().agg(F.max("count")).first()[0] or 0
    )
    return CellIndex.planned(
        max_group_size, max(tile_size // _CELLS_PER_TILE, 1), threshold, recall
    )


def _linked_nodes(
    nodes: DataFrame, threshold: float, recall: float, tile_size: int
) -> DataFrame:
    """Return `digest`, `n_links` and `component_id` for each distinct vector."""
    nodes, node_count = stage_with_count(
        nodes.withColumn("node", monotonically_increasing_id())
    )
    index = _build_cell_index(nodes, threshold, recall, tile_size)
    basis = nodes.sparkSession.sparkContext.broadcast(_principal_axes(nodes))
    # Maximum distance between linked unit vectors, clamped because finer bins would only add rows.
    radius = max(sqrt(2 - 2 * (threshold - _TOLERANCE)), 0.01)
    tiled = _assign_tiles(
        _assign_cells(nodes, index), node_count * index.tables, basis, radius, tile_size
    )

    tile_pair_key = [*_BLOCKING_KEY, "low", "high"]
    local_links = stage(
        tiled.join(_meetings(tiled, radius), [*_BLOCKING_KEY, "tile"])
        .selectExpr(
            *(
                *_BLOCKING_KEY,
                "least(tile, met) as low",
                "greatest(tile, met) as high",
                "earlier_cells",
            ),
            *(
                "node",
                "copies",
                "vector",
                "tile <= met as on_left",
                "tile >= met as on_right",
            ),
        )
        .repartition(get_parallelism(nodes.sparkSession), *tile_pair_key)
        .groupBy(*tile_pair_key)
        .applyInArrow(
            lambda tile_pair: _compare_tiles(tile_pair, basis.value, threshold),
            "node long, links long, root long",
        )
    )
    forest_edges = local_links.filter("node != root").select("node", "root").distinct()
    linked = stage(
        nodes.join(
            connected_components(*stage_with_count(forest_edges)), "node", "left"
        )
        .join(
            local_links.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .selectExpr(
            "digest",
            "id",
            "coalesce(component, node) as component",
            "coalesce(links, 0) + copies - 1 as n_links",
        )
    )
    component_ids = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    return lookup_join(linked, component_ids, ["component"], "inner").select(
        "digest", "n_links", "component_id"
    )


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.98,
    label_column: str | None = "label",
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_size: int = TILE_SIZE,
    recall: float = 1.0,
) -> DataFrame:
    """Return each row's id, `n_links` and `component_id` (the lowest id in its connected component).

    Two rows are linked if they have the same label and vector length, and their double-precision
    cosine similarity is at least `threshold`. Without a `label_column`, all rows are compared.
    With a `recall` below 1, each link is found with at least that probability, at a cost nearly
    linear in the number of vectors per label; there are no false positives.

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or contains
    a null or non-finite value. Duplicate rows count as separate vectors linked to each other.
    `component_id` is null only if every id in the component is null. Other columns are ignored,
    and an empty input returns no rows.
    """
    if not 0 < recall <= 1:
        raise ValueError("a recall lies above 0 and is at most 1")
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    is_valid_sql = """label is not null and exists(vector, value -> value != 0)
        and forall(vector, value -> abs(value) < double('inf'))"""
    # Keep single-precision vectors as they are to halve the shuffle size; tasks upcast them.
    is_float32 = embeddings.select(named(vector_column)).dtypes[0][1] == "array<float>"
    rows = embeddings.select(
        named(id_column).alias("id"),
        (named(label_column) if label_column else lit(0)).alias("label"),
        named(vector_column)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    ).selectExpr(
        "*",
        "size(vector) as length",
        f"""case when {is_valid_sql}
            then struct(xxhash64(label, vector), xxhash64(1, label, vector)) end as digest""",
    )
    nodes = (
        rows.filter("digest is not null")
        .groupBy("digest", "label", "length", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    linked = stage_result(
        rows.sparkSession, lambda: _linked_nodes(nodes, threshold, recall, tile_size)
    )
    return lookup_join(rows.select("id", "digest"), linked, ["digest"]).select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
    )

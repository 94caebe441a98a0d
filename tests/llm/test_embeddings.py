"""Test embedding groups against brute-force pairwise cosine similarity."""

from collections import Counter
from itertools import combinations
from math import fsum, hypot, inf, isfinite, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartloom.llm.cells import CellIndex
from chartloom.llm.embeddings import _meetings, find_similar_pairs, embedding_groups
from tests.llm.support import min_component_ids, table, with_conflicting_columns

EMBEDDING_SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("label", pa.int32()),
        ("embedding", pa.list_(pa.float64())),
    ]
)


def reference_duplicate_groups(rows, threshold):
    def normalise(vector):
        if (
            vector
            and any(vector)
            and all(x is not None and isfinite(x) for x in vector)
        ):
            return [x / hypot(*vector) for x in vector]

    unit_vectors = {
        n: normalise(row[2])
        for n, row in enumerate(rows)
        if row[1] is not None and normalise(row[2])
    }
    edges = [
        (i, j)
        for i, j in combinations(unit_vectors, 2)
        if (rows[i][1], len(unit_vectors[i])) == (rows[j][1], len(unit_vectors[j]))
        and fsum(x * y for x, y in zip(unit_vectors[i], unit_vectors[j])) >= threshold
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(node for edge in edges for node in edge)
    return Counter(
        zip(ids, (degrees[n] for n in range(len(ids))), min_component_ids(ids, edges))
    )


def vectors():
    """Build rows with near-threshold clusters, a long chain, duplicates and invalid vectors."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(6, 40)) * np.linspace(2, 0.2, 40)
    points = rng.normal(centroids[rng.choice([0, 0, 0, 1, 2, 3, 4, 5], 240)], 0.17)
    points *= rng.uniform(0.1, 9, (240, 1))
    labelled = [(n % 2, vector) for n, vector in enumerate(points.tolist())]
    labelled += [(0, [np.cos(angle), np.sin(angle)]) for angle in np.arange(0, 5, 0.19)]
    labelled += [labelled[0]] * 30 + [(None, labelled[0][1])] * 2
    labelled += [(2, [1e200, 1e200]), (2, [1e-200, 1e-200]), (2, [3.0]), (2, [-3.0])]
    labelled += [
        (0, vector) for vector in (None, [], [0, 0], [1, None], [1, nan], [1, inf])
    ] * 2
    rows = [(int(n), *row) for n, row in zip(rng.permutation(len(labelled)), labelled)]
    return rows + [rows[1], (None, *labelled[2]), (None, 5, [1.0])]


@pytest.mark.parametrize("threshold, tile_size", [(0.98, 2048), (0.98, 16), (0.5, 50)])
def test_links_and_components_match_brute_force(spark, threshold, tile_size):
    rows = vectors()
    embeddings = with_conflicting_columns(table(spark, rows, EMBEDDING_SCHEMA))
    actual = embedding_groups(embeddings, threshold, tile_size=tile_size)
    assert Counter(map(tuple, actual.collect())) == reference_duplicate_groups(
        rows, threshold
    )


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    # The cosine similarities are too close to the threshold to distinguish in float32.
    start_angles = np.random.default_rng(3).uniform(0, 6, 200)
    rows = [
        (2 * label + offset, label, np.float32([np.cos(angle), np.sin(angle)]).tolist())
        for label, start in enumerate(start_angles)
        for offset, angle in enumerate([start, start + np.arccos(0.98)])
    ]
    float32_schema = EMBEDDING_SCHEMA.set(
        2, pa.field("embedding", pa.list_(pa.float32()))
    )
    actual = embedding_groups(table(spark, rows, float32_schema)).collect()
    assert Counter(map(tuple, actual)) == reference_duplicate_groups(rows, 0.98)
    assert 100 < sum(row["n_links"] for row in actual) < 300


def test_smaller_tiles_for_high_dimensional_vectors_preserve_links(spark, monkeypatch):
    monkeypatch.setattr("chartloom.llm.embeddings.TILE_VALUES", 800)
    actual = embedding_groups(table(spark, vectors(), EMBEDDING_SCHEMA))
    assert Counter(map(tuple, actual.collect())) == reference_duplicate_groups(
        vectors(), 0.98
    )


@pytest.mark.parametrize("dimensions", [1, 16, 17, 100])
def test_early_pruning_has_no_false_negatives(dimensions):
    sample = np.random.default_rng(2).normal(size=(600, dimensions)) * 0.7 ** np.arange(
        dimensions
    )
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    actual = [
        pair
        for *indices, _ in find_similar_pairs(unit_vectors, unit_vectors, 0.9)
        for pair in zip(*indices)
    ]
    assert sorted(actual) == list(
        zip(*np.nonzero(unit_vectors @ unit_vectors.T >= 0.9))
    )


def test_threshold_is_inclusive_and_label_column_is_optional(spark):
    rows = [(1, 1, [1.0, 0.0]), (2, None, [4.0, 3.0]), (3, 1, [4.0, -3.000000001])]
    actual = embedding_groups(
        table(spark, rows, EMBEDDING_SCHEMA), 0.8, label_column=None
    )
    assert sorted(map(tuple, actual.collect())) == [(1, 1, 1), (2, 1, 1), (3, 0, 3)]


@pytest.mark.parametrize("recall", [1.0, 0.9])
def test_empty_input_returns_no_rows(spark, recall):
    assert (
        embedding_groups(table(spark, [], EMBEDDING_SCHEMA), recall=recall).collect()
        == []
    )


def test_vectors_above_rotation_dimension_limit_match_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(rng.normal(size=(3, 4_100)).repeat(6, axis=0), 0.143)
    rows = [(n, 0, vector) for n, vector in enumerate(points.tolist())]
    actual = embedding_groups(table(spark, rows, EMBEDDING_SCHEMA)).collect()
    assert Counter(map(tuple, actual)) == reference_duplicate_groups(rows, 0.98)
    assert 0 < sum(row["n_links"] for row in actual) < 18 * 5


def test_pairs_are_deduplicated_across_cells(spark):
    assert CellIndex.planned(120, 2, 0.98, 1 - 1e-7).tables > 10
    actual = embedding_groups(
        table(spark, vectors(), EMBEDDING_SCHEMA), tile_size=16, recall=1 - 1e-7
    )
    assert Counter(map(tuple, actual.collect())) == reference_duplicate_groups(
        vectors(), 0.98
    )


@pytest.mark.parametrize(
    "count, threshold", [(0, 0.98), (100, 0.98), (10**6, 0.0), (10**6, -1.0)]
)
def test_index_skips_partitioning_when_it_saves_no_work(count, threshold):
    assert CellIndex.planned(count, 1_024, threshold, 0.99) == CellIndex()


def make_near_threshold_pairs(count):
    """Generate random unit vectors where rows 2n and 2n + 1 have cosine similarity just above 0.98."""
    base, orthogonal = np.random.default_rng(count).normal(size=(2, count // 2, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    orthogonal *= np.sqrt(1 - 0.9801**2) / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )
    flat = np.hstack([base, 0.9801 * base + orthogonal]).astype(np.float32).ravel()
    embeddings = pa.ListArray.from_arrays(
        np.arange(count + 1, dtype=np.int32) * 64, flat
    )
    return pa.table({"vec_id": np.arange(count), "embedding": embeddings})


def test_index_has_high_recall_and_subquadratic_shuffle_volume(
    spark, tmp_path, monkeypatch, record_property
):
    shuffled_counts = []

    def count_shuffled_rows(tiled, reach):
        tile_pairs = _meetings(tiled, reach)
        shuffled_counts.append(tiled.join(tile_pairs, tile_pairs.columns[:-1]).count())
        return tile_pairs

    monkeypatch.setattr("chartloom.llm.embeddings._meetings", count_shuffled_rows)
    for count in (32_768, 131_072):
        path = str(tmp_path / f"{count}.parquet")
        pq.write_table(make_near_threshold_pairs(count), path, row_group_size=8_192)
        embeddings = spark.read.parquet(path)
        actual = embedding_groups(embeddings, label_column=None, recall=0.99).toPandas()
        expected_components = np.where(
            actual["n_links"], actual["vec_id"] // 2 * 2, actual["vec_id"]
        )
        assert (
            actual["n_links"].max() == 1
            and (actual["component_id"] == expected_components).all()
        )
        record_property(
            f"recall and rows sent of {count}",
            (actual["n_links"].mean(), shuffled_counts[-1]),
        )
        assert len(actual) == count and actual["n_links"].mean() >= 0.985
    assert shuffled_counts[1] < 2.4**2 * shuffled_counts[0]

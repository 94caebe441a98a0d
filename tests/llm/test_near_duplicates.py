"""Test near-duplicate groups against brute-force Jaccard similarity, and check sketch statistics."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from chartloom.llm import frames, hyperminhash, near_duplicates
from chartloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    min_component_ids,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def by_hand(rows, shingle_size):
    shingle_sets = []
    for _, text in rows:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) > 0
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    )
    ids = [row[0] for row in rows]
    return Counter(zip(ids, map(len, shingle_sets), min_component_ids(ids, edges)))


def corpus(shingle_size):
    """Build clusters above and below the threshold, a chain, exact duplicates and edge-case rows."""
    rng, texts = Random(shingle_size), []

    def replace_random_words(words, num_edits):
        replacements = {
            rng.randrange(len(words)): str(rng.random()) for _ in range(num_edits)
        }
        return " ".join(replacements.get(pos, word) for pos, word in enumerate(words))

    for cluster_size, length in ((70, 30), (12, 10), (12, 100), (3, 4000)):
        words = generate_text(rng, length * shingle_size).split()
        texts += [
            replace_random_words(words, rng.randint(0, length // 6))
            for _ in range(cluster_size)
        ]
    chain = generate_text(rng, 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    at_threshold_words = [f"w{n}" for n in range(shingle_size + 4)]
    texts += [" ".join(at_threshold_words), " ".join(at_threshold_words[1:]).upper()]
    texts += [texts[0]] * 60 + EDGE_CASE_TEXTS * 2 + ["É", "é", "two\nWORDS"]
    rows = list(zip(rng.sample(range(len(texts)), len(texts)), texts))
    return (
        rows
        + [(-1, texts[80])] * 2
        + [(-1, "other"), (None, texts[3]), (None, "nameless")]
    )


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(2), SimilarityConfig(5, tile_weight=9_000)]
)
def test_groups_match_brute_force(spark, likeness):
    rows = corpus(likeness.shingle_words)
    actual = near_duplicate_groups(
        with_conflicting_columns(table(spark, rows)), likeness
    )
    assert Counter(map(tuple, actual.collect())) == by_hand(
        rows, likeness.shingle_words
    )


def make_near_duplicates(count, max_edits):
    """Yield copies of a 60-word text, each with 1 to `max_edits` words replaced."""
    rng = Random(count)
    words = [f"w{pos}" for pos in range(60)]
    for doc_id in range(count):
        positions = rng.sample(range(60), rng.randint(1, max_edits))
        replacements = {pos: f"x{rng.randrange(2_000)}" for pos in positions}
        yield doc_id, " ".join(
            replacements.get(pos, word) for pos, word in enumerate(words)
        )


def test_large_cluster_matches_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    rows = list(make_near_duplicates(500, 7))
    rows += [(-1 - doc_id, f"{text} and more") for doc_id, text in rows[:150]]
    actual = near_duplicate_groups(
        table(spark, rows), SimilarityConfig(2, tile_weight=20_000)
    )
    assert Counter(map(tuple, actual.collect())) == by_hand(rows, 2)


@pytest.mark.parametrize("most_edits", [3, 6])
def test_join_input_scales_near_linearly_with_cluster_size(
    spark, monkeypatch, most_edits
):
    row_counts = Counter()
    original_join_groups = near_duplicates._join_groups

    def count_and_join(tiles, *args):
        row_counts[size] += tiles.count()
        return original_join_groups(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_join_groups", count_and_join)
    for size in (4_000, 16_000):
        near_duplicate_groups(
            table(spark, make_near_duplicates(size, most_edits)), SimilarityConfig(2)
        )
    assert row_counts[16_000] < 2.2**2 * row_counts[4_000]


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(Random(1), 200)
    other_text = generate_text(Random(2), 200)
    expected = [
        (1, text),
        (None, other_text),
        (5, None),
        (5, None),
        (6, " "),
        (2, "short"),
    ]
    duplicates = [(1, text), (2, f"{text} more"), (None, text), (None, other_text)]
    documents = table(spark, expected + duplicates)
    deduplicated = drop_near_duplicates(with_conflicting_columns(documents))
    assert Counter(
        map(tuple, deduplicated.select("doc_id", "text").collect())
    ) == Counter(expected)
    assert deduplicated.columns == with_conflicting_columns(documents).columns


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def make_sketch_pairs(num_pairs, set_size, overlap):
    """Return two arrays of sketches for pairs of random sets sharing `overlap` elements."""
    hashes = np.random.default_rng(set_size).integers(
        0, 2**64, (2, num_pairs, set_size), np.uint64
    )
    hashes[1, :, :overlap] = hashes[0, :, :overlap]
    offsets = np.arange(2 * num_pairs + 1) * set_size
    return hyperminhash.sketch(np.sort(hashes).ravel(), offsets).reshape(
        2, num_pairs, -1
    )


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = 7 << 56 | 0b0001_1010000001_1 << 41
    registers = hyperminhash.sketch(
        np.array([min_hash, min_hash + 2**55], np.uint64), [0, 2]
    )
    assert registers[0, 7] == registers.sum() == 4 << 10 | 0b1010000001


def test_expected_collisions_match_observed_for_disjoint_sets():
    left, right = make_sketch_pairs(4000, 1000, 0)
    collisions = ((left == right) & (left > 0)).sum(axis=1).mean()
    assert collisions == pytest.approx(
        hyperminhash.expected_collisions(1000, 1000), rel=0.2
    )


@pytest.mark.parametrize("size", [9, 90, 900])
def test_jaccard_estimate_and_lsh_recall_at_threshold_across_set_sizes(size):
    left, right = make_sketch_pairs(2000, size, size * 8 // 9)
    estimates, _ = hyperminhash.estimate_jaccard(left, right, size, size)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    band_size = hyperminhash.band_size_for(0.8, 0.001)
    band_matches = hyperminhash.band_keys(left, band_size) == hyperminhash.band_keys(
        right, band_size
    )
    assert band_matches.any(axis=1).mean() >= 0.998

"""Test the source audit against Python and SQL references, and node sharing in its count trees."""

import re
from collections import Counter, defaultdict
from random import Random

import duckdb
import numpy as np
import pytest

from chartloom.llm import queries
from chartloom.llm.count_trees import CountForest
from chartloom.llm.divergence import SourceAudit, smoothed_probabilities
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def reference_divergence(rows, min_documents, top_k):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-@\[-`{-\x7f]+", (text or "").encode().lower().decode()
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def rank_by_score(group, scores):
        ordered = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (*group, item, scores[item], rank) for rank, item in enumerate(ordered, 1)
        ]

    def compute_probs(term_counts, vocab):
        total = sum(term_counts[term] + 5 for term in vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 5) // total for term in vocab}

    pairs, typical_terms = [], []
    for lang, sources in counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        source_probs = {
            source: compute_probs(term_counts, vocab)
            for source, term_counts in sources.items()
        }
        lang_probs = compute_probs(sum(sources.values(), Counter()), vocab)
        for source, probs in source_probs.items():
            others, source_terms = (
                source_probs.keys() - {source},
                sources[source].keys() & vocab,
            )
            distances = {
                other: sum(abs(probs[t] - source_probs[other][t]) for t in vocab)
                for other in others
            }
            excess = {
                t: probs[t] - lang_probs[t]
                for t in source_terms
                if probs[t] > lang_probs[t]
            }
            pairs += rank_by_score((lang, source), distances)
            typical_terms += rank_by_score((lang, source), excess)[:top_k]
    return sorted(pairs), sorted(typical_terms)


def corpus():
    """Build rows with source skew, tied sources, a long text, and groups and languages with no terms."""
    rng = Random(1)
    sources = ["hot"] * 5 + ["a", "b", "é", "Z", "", None]
    texts = [
        generate_text(rng, rng.randint(1, 80)) for _ in range(300)
    ] + EDGE_CASE_TEXTS * 4
    rows = [
        (1, text, rng.choice(["en", "de", None]), rng.choice(sources)) for text in texts
    ]
    rows += [
        (2, "Twin twins, TWIN's é É", "en", source) for source in ("left", "right")
    ] * 3
    rows += [
        (None, generate_text(rng, 900_000), "en", "long"),
        (3, "123 ...", "en", "silent"),
    ]
    return rows + [
        (4, "rare", "xx", "a"),
        (5, None, "xx", "b"),
        (6, "alone", "yy", "a"),
    ]


@pytest.mark.parametrize("limits", [{}, {"span_height": 5, "sources_per_tile": 3}])
def test_distances_and_typical_terms_match_reference(spark, limits):
    audit = SourceAudit(
        with_conflicting_columns(table(spark, corpus())), min_documents=3, **limits
    )
    expected_distances, expected_terms = reference_divergence(corpus(), 3, 7)
    assert collect_sorted_tuples(audit.distances()) == expected_distances
    assert collect_sorted_tuples(audit.typical_terms(7)) == expected_terms
    assert ("xx", "a", "b", 0, 1) in expected_distances


def test_empty_input_returns_no_rows(spark):
    audit = SourceAudit(table(spark, []))
    assert audit.distances().collect() == audit.typical_terms().collect() == []


def test_query_matches_reference_sql(spark, samples):
    data_dir = samples / "sf0.01"
    with duckdb.connect() as connection:
        connection.execute(
            f"create view documents as from '{data_dir}/documents.parquet'"
        )
        expected = sorted(connection.sql(queries.SOURCE_DIVERGENCE_SQL).fetchall())
    actual = queries.source_divergence(spark, str(data_dir))
    assert actual.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert collect_sorted_tuples(actual) == expected and len(expected) > 1_000


def test_smoothed_probabilities_are_exact_when_products_exceed_int64():
    counts = [0, 10**10 + 7, 3 * 10**14 + 1]
    total = 8 * 10**15 + 3
    expected = [1 + 10**9 * (count + 5) // total for count in counts]
    assert smoothed_probabilities(np.array(counts), total, 5).tolist() == expected


def test_forest_deduplicates_subtrees_and_evaluates_each_distinct_pair_once():
    dense = np.array(
        [np.tile([3, 0, 1, 1], 256), np.tile([0, 0, 2, 1], 256), np.zeros(1024, int)]
    )
    trees, leaves = np.nonzero(dense)
    forest = CountForest(3, 10, trees, leaves, dense[trees, leaves])
    evaluated_pairs = []

    def compute_cost(left, right):
        evaluated_pairs.extend(zip(left.tolist(), right.tolist()))
        return abs(7 * left - right) + 1

    assert forest.total(0, 1, compute_cost) == (abs(7 * dense[0] - dense[1]) + 1).sum()
    assert sorted(evaluated_pairs) == [(0, 0), (1, 1), (1, 2), (3, 0)]
    assert forest.total(2, 1, compute_cost) == (dense[1] + 1).sum()
    assert forest.node_count < 40

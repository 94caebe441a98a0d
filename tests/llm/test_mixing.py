"""Test source mixing against sequential sampling and manually computed targets."""

from math import log
from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit

from chartloom.llm.mixing import mix_sources, repeat_rows, source_targets, text_measures
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, group_rows, collect_dicts, collect_sorted_tuples

WEIGHTS = [("hot", 1.0), ("small", 3.0), ("plain", 2.0), (None, 1.0), ("absent", 9.0)]


def run_mix_sources(spark, documents, quality, **options):
    weights = make_df(spark, WEIGHTS, "source string, weight double")
    return mix_sources(documents, weights, text_measures()["size"], quality, **options)


@pytest.mark.parametrize(
    "share, expected",
    [(0.1, [20, 47, 47, 0, 0]), (1, [20, 200, 920, 0, 0]), (5, [20, 200, 2000, 0, 0])],
)
def test_redistributes_excess_budget_from_capped_sources(spark, share, expected):
    rows = [
        ("a", 10, 3.0),
        ("b", 100, 1.0),
        ("c", 1000, 1.0),
        ("d", 30, 0.0),
        ("e", 0, 5.0),
    ]
    sources = make_df(spark, rows, "source string, source_size bigint, weight double")
    targets = collect_sorted_tuples(
        source_targets(sources, share, 2).select("source", "target")
    )
    assert [target for _, target in targets] == pytest.approx(expected)


def test_samples_full_epochs_then_fills_remainder_by_lowest_key(spark):
    rng = Random(1)
    sources = (
        ["hot"] * 300 + ["plain"] * 110 + [None] * 40 + ["small", "unweighted"] * 3
    )
    rows = [
        (n, generate_text(rng, rng.randint(1, 60)), None, name)
        for n, name in enumerate(sources)
    ]
    quality = col("doc_id") % 3 + 1
    result = run_mix_sources(
        spark, table(spark, rows), quality, total_share=0.7, max_epochs=2
    )
    mixed_rows = collect_dicts(
        result.selectExpr("*", "xxhash64(0, doc_id, text) as bits")
    )

    def sampling_key(row):
        return -log((row["bits"] % 2**64 // 2**12 + 0.5) / 2**52) / (
            row["doc_id"] % 3 + 1
        )

    for source_rows in group_rows(mixed_rows, "source").values():
        size = sum(len(split_words(row["text"])) for row in source_rows)
        (epochs, budget), cumulative_size = divmod(source_rows[0]["target"], size), 0
        for row in sorted(source_rows, key=sampling_key):
            assert row["repeats"] == epochs + (
                cumulative_size + row["size"] / 2 < budget
            )
            assert row["source_size"] == size
            cumulative_size += row["size"]
    repeats = {
        name: {r["repeats"] for r in group}
        for name, group in group_rows(mixed_rows, "source").items()
    }
    assert (
        repeats.items()
        >= dict(hot={0, 1}, plain={1, 2}, small={2}, unweighted={0}).items()
    )
    assert repeat_rows(result).count() == sum(row["repeats"] for row in mixed_rows)


def test_higher_quality_documents_are_sampled_more_often(spark):
    documents = table(spark, [(n, "word", None, "hot") for n in range(4000)])
    result = run_mix_sources(
        spark, documents, expr("if(doc_id % 2 = 0, 1, 4)"), total_share=0.1
    )
    (_, low_count), (_, high_count) = collect_sorted_tuples(
        result.groupBy(col("doc_id") % 2).sum("repeats")
    )
    assert low_count + high_count == 400 and 2.8 < high_count / low_count < 5


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [(None, text, None, None) for text in EDGE_CASE_TEXTS] + [
        (1, "a b", None, "hot")
    ] * 3
    documents = with_conflicting_columns(table(spark, rows))
    quality = expr("array(null, 0, -1, double('nan'), 1)[pmod(hash(text), 5)]")
    first, second = (
        collect_dicts(run_mix_sources(spark, documents.repartition(n), quality))
        for n in (1, 5)
    )
    assert sorted(first, key=repr) == sorted(second, key=repr) and len(first) == len(
        rows
    )
    assert all(
        row["size"] == len(split_words(row["text"])) and row["Key"] == "own"
        for row in first
    )
    assert run_mix_sources(spark, table(spark, []), lit(1)).collect() == []

"""Test winnowing against a pure-Python rolling hash and sliding window."""

from random import Random

import pytest
import regex
import xxhash
from pyspark.sql.functions import col

from chartloom.llm.fingerprints import (
    Winnowing,
    add_fingerprints,
    fingerprint_index,
    resemblance,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import group_rows, collect_dicts


def reference_fingerprints(text, k, window):
    spaced = regex.sub(r"\p{Han}|\p{Hiragana}", r" \g<0> ", (text or "").lower())
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", spaced)
    tokens = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
    tokens += [0] * (k - len(tokens)) * bool(tokens)
    hashes, rolling_hash = [], 0
    for pos, token in enumerate(tokens):
        outgoing = tokens[pos - k] << (k - 1) if pos >= k else 0
        rolling_hash = ((rolling_hash ^ outgoing) << 1 ^ token) % 2**64
        hashes += [(rolling_hash + 2**63) % 2**64 - 2**63] * (pos >= k - 1)
    positions = range(len(hashes))
    starts = positions[: max(len(hashes) - window + 1, 1)]
    selected = {
        min(reversed(positions[start : start + window]), key=hashes.__getitem__)
        for start in starts
    }
    return [{"position": pos, "hash": hashes[pos]} for pos in sorted(selected)]


@pytest.mark.parametrize("k, window", [(5, 8), (1, 1), (2, 5), (3, 11)])
def test_fingerprints_are_rightmost_window_minima(spark, k, window):
    rng = Random(k)
    texts = [generate_text(rng, num_words) for num_words in (*range(18), 20_000)]
    texts += [*EDGE_CASE_TEXTS, "tie " * 40, "tie " * 40, "a b " * 20]
    documents = with_conflicting_columns(table(spark, [(None, text) for text in texts]))
    rows = collect_dicts(add_fingerprints(documents, Winnowing(k, window)))
    assert len(rows) == len(texts)
    for row in rows:
        assert row["fingerprints"] == reference_fingerprints(row["text"], k, window)


def test_locates_shared_passage_of_guaranteed_length(spark):
    rng, winnowing = Random(1), Winnowing()
    passage = " ".join(f"word{n}" for n in range(winnowing.guarantee))
    texts = [
        f"{generate_text(rng, n)}, {passage.upper()}! {generate_text(rng, 30)}"
        for n in range(40)
    ]
    index = collect_dicts(fingerprint_index(table(spark, enumerate(texts)), winnowing))
    aligned = ({**row, "within": row["position"] - row["doc_id"]} for row in index)
    assert max(map(len, group_rows(aligned, "hash", "within").values())) == len(texts)


def test_resemblance_reflects_text_overlap(spark):
    first, second, third = (generate_text(Random(seed), 600) for seed in range(3))
    pairs = [
        (first, first),
        (f"{first} {second}", f"{first} {third}"),
        (first, second),
        ("", None),
    ]
    pairs_df = table(spark, [(n, *pair) for n, pair in enumerate(pairs)])
    similarity = resemblance(
        *(Winnowing().fingerprints(col(name)) for name in ("text", "lang"))
    )
    actual = dict(pairs_df.select("doc_id", similarity).collect())
    assert actual == {0: 1, 1: pytest.approx(1 / 3, abs=0.05), 2: 0, 3: 1}


def test_plan_has_no_udf_or_shuffle_and_empty_input_returns_no_rows(spark):
    fingerprinted = add_fingerprints(spark.range(0).selectExpr("string(id) as text"))
    plan = fingerprinted._jdf.queryExecution().executedPlan().toString()
    assert (
        not regex.search("Python|Arrow|Exchange", plan)
        and fingerprinted.collect() == []
    )

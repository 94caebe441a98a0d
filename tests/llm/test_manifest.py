"""Test the Merkle manifest against a pure-Python reference implementation."""

from collections import Counter
from dataclasses import replace
from random import Random

import pytest

from chartloom.llm.manifest import (
    ManifestLayout,
    build_manifest,
    root_from_proof,
    proof_digest,
    read_manifest,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_manifest,
    generate_text,
    table,
    with_conflicting_columns,
)

LAYOUT = ManifestLayout(("doc_id", "text", "lang", "source"), "doc_id", "lang")


def corpus():
    """Build single-leaf partitions, partitions at and one past a full subtree, and edge-case rows."""
    rng = Random(1)
    sizes = {
        "en": 130,
        "de": 64,
        "é": 9,
        "Z": 8,
        "": 2,
        None: 65,
        "one": 1,
        "🎵": 1,
        "￿": 3,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(-500, 500), len(langs))
    rows = [
        (n, generate_text(rng, 5), lang, rng.choice(["a", None]))
        for n, lang in zip(ids, langs)
    ]
    rows += [(1_000 + i, text, "en", "-") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(2_000, generate_text(rng, 200_000), "en", ""), (None, None, "en", None)]
    return rows + [(3_000, text, "en", "a") for text in ("same", "same", "other")]


def entries(manifest):
    proofs = manifest.proofs()
    entries_df = proofs.select(
        "id", "leaf", "subroot", "root", proof_digest(), root_from_proof("leaf")
    )
    return Counter(map(tuple, entries_df.collect()))


@pytest.mark.parametrize(
    "rows, fanout",
    [(corpus(), 8), (corpus()[125:150], 3), (corpus()[:1], 8), (corpus()[:3], 8)],
)
def test_entries_match_reference(spark, rows, fanout):
    manifest = build_manifest(
        with_conflicting_columns(table(spark, rows)), replace(LAYOUT, fanout=fanout)
    )
    expected = reference_manifest([(row[2], row[0], row, row) for row in rows], fanout)
    assert entries(manifest) == Counter(expected)


def test_saved_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = corpus()
    build_manifest(table(spark, rows), LAYOUT).write(str(tmp_path / "manifest"))
    manifest = read_manifest(spark, str(tmp_path / "manifest"))
    changed = (rows[0][0], "changed", *rows[0][2:])
    added = (9_000, "added", "en", None)
    current_df = with_conflicting_columns(table(spark, [changed, added, *rows[2:]]))

    results = manifest.verify(current_df).collect()
    expected = reference_manifest(
        [(r[2], r[0], r, changed if r is rows[0] else r) for r in rows], 8
    )
    recomputed_roots = {entry[0]: entry[-1] for entry in expected}
    assert len(results) == len(rows) and manifest.layout == LAYOUT
    assert {row.id: row.folded_root for row in results if not row.verified} == {
        rows[0][0]: recomputed_roots[rows[0][0]],
        rows[1][0]: None,
    }
    assert {tuple(row[:4]) for row in manifest.unlisted(current_df).collect()} == {
        changed,
        added,
    }


def test_empty_input_has_no_root(spark):
    manifest = build_manifest(table(spark, []), LAYOUT)
    assert manifest.root is None
    assert manifest.verify(table(spark, [(1, "text")])).collect() == []

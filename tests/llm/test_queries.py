"""The corpus queries and the pipeline on the sample tables."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from chartloom.llm import queries
from chartloom.operators.staging import stage
from tests.llm import test_embeddings, test_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_packing import assert_contiguous_offsets
from tests.llm.test_tokens import BYTES, PIECES, library
from tests.support import group_rows, sort_rows, collect_dicts, values

QUERIES = (
    corpus_pipeline.run,
    queries.token_counts,
    queries.source_mix,
    queries.document_shards,
    queries.quality_scores,
    queries.embedding_duplicates,
    queries.text_duplicates,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.packed_pieces,
)


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


def read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts(folder):
    return {row["doc_id"]: row["text"] for row in read(folder, "documents")}


@pytest.fixture(scope="module")
def result(spark, samples):
    """A query's rows by its name. They run several at a time, since each leaves most cores idle."""
    sizes = {corpus_pipeline.run: "sf0.001", queries.toxicity_scores: "sf0.1"}

    def run(query):
        return collect_dicts(query(spark, str(samples / sizes.get(query, "sf0.01"))))

    with ThreadPoolExecutor(4) as pool:
        running = {query.__name__: pool.submit(run, query) for query in QUERIES}
        yield lambda name: running[name].result()
        pool.shutdown(cancel_futures=True)


def as_tuples(rows):
    return sorted(tuple(row.values()) for row in rows)


def test_token_counts(result, folder, texts):
    counts = {doc_id: len(library(PIECES)(text)) for doc_id, text in texts.items()}
    expected = [
        (key, len(texts[key].encode()), n, n > 4096) for key, n in counts.items()
    ]
    assert [row[:4] for row in as_tuples(result("token_counts"))] == sorted(expected)


def test_source_mix(result, folder, texts):
    rows = result("source_mix")
    assert {r["doc_id"]: r["size"] for r in rows} == {
        k: len(split_words(t)) for k, t in texts.items()
    }
    targets, shares = [], set()
    for members, weight in zip(
        group_rows(sort_rows(rows, "source"), "source").values(), [3, 1, 2] * 9
    ):
        target = members[0]["target"]
        sizes = values(members, "size")
        assert abs(sum(values(members, "taken")) - target) <= max(sizes) / 2
        targets.append(target)
        shares |= {round(target / weight, 3)} if target < 2 * sum(sizes) else set()
    assert (
        sum(targets) == pytest.approx(1.5 * sum(values(rows, "size")))
        and len(shares) == 1
    )
    assert all(row["taken"] <= 2 * row["size"] for row in rows)


def test_document_shards(result, folder, texts):
    rows = result("document_shards")
    expected = {
        key: (len(t.encode()) + 1, zlib.crc32(t.encode())) for key, t in texts.items()
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == expected
    assert sorted(row["slot"] * 8 + row["shard"] for row in rows) == list(
        range(len(texts))
    )


def test_quality_scores(result, folder):
    kept = {row["doc_id"]: row["kept"] for row in result("quality_scores")}
    outcomes = Counter(
        (row["quality"], kept[row["doc_id"]]) for row in read(folder, "labels")
    )
    assert outcomes[1, False] < 0.01 * outcomes[1, True]
    assert outcomes[0, True] < 0.1 * outcomes[0, False]


def test_embedding_duplicates(result, folder):
    rows = [
        (row["vec_id"], row["label"], row["embedding"])
        for row in read(folder, "embeddings")
    ]
    expected = [
        (*row, row[0] == row[2])
        for row in test_embeddings.reference_duplicate_groups(rows, 0.98)
    ]
    assert as_tuples(result("embedding_duplicates")) == sorted(expected)


def test_text_duplicates(result, folder, texts):
    expected = [
        (*row, row[0] == row[2])
        for row in test_near_duplicates.by_hand(texts.items(), 2)
    ]
    assert as_tuples(result("text_duplicates")) == sorted(expected)


def test_url_verdicts(result, folder):
    rows = result("url_verdicts")
    assert sorted(values(rows, "page_id")) == sorted(
        values(read(folder, "pages"), "page_id")
    )
    agrees = [
        (r["block_score"] > 0.5) == (r["verdict"] == "block") for r in rows if r["rule"]
    ]
    assert np.mean(agrees) > 0.95 and len(values(rows, "verdict")) == len(rows)


def test_toxicity_scores_on_the_held_out_documents(result, samples):
    folder = str(samples / "sf0.1")
    rows = {row["doc_id"]: row for row in result("toxicity_scores")}
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % key) % 5 == 0)
        for key, row in rows.items()
    )
    labels = (row for row in read(folder, "labels") if rows[row["doc_id"]]["held_out"])
    outcomes = Counter(
        (row["toxic"], rows[row["doc_id"]]["predicted"]) for row in labels
    )
    assert (
        outcomes[0, 1] < 0.01 * outcomes[0, 0]
        and outcomes[1, 0] < 0.15 * outcomes[1, 1]
    )


def test_packed_pieces(result, folder, texts):
    pieces = result("packed_pieces")
    ids = {
        key: np.array(library(BYTES)(text) + [2], "<u4") for key, text in texts.items()
    }
    for piece in pieces:
        held = ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(held)
    tokens = sum(map(len, ids.values()))
    assert sum(values(pieces, "length")) == tokens
    assert len(group_rows(pieces, "sequence_id")) < 1.01 * tokens / 1024
    assert_contiguous_offsets(pieces, 1024)


def test_every_stage_of_the_pipeline_takes_effect(spark, folder, texts):
    english = {
        row["doc_id"] for row in read(folder, "documents") if row["lang"] == "en"
    }
    labelled = [row for row in read(folder, "labels") if row["doc_id"] in english]
    clean, junk, toxic = (
        max(
            (
                texts[row["doc_id"]]
                for row in group_rows(labelled, "quality", "toxic")[kind]
            ),
            key=len,
        )
        for kind in ((1, 0), (0, 0), (1, 1))
    )
    planted = {-5: clean, -4: clean, -3: f"{clean} the end", -2: junk, -1: toxic}
    others = [tuple(row.values()) for row in read(folder, "documents")[:300]]
    rows = [(key, text, "en", "planted") for key, text in planted.items()]
    rows += others + others[:3] + [(None, text) for text in EDGE_CASE_TEXTS]

    docs, seen = with_conflicting_columns(table(spark, rows)), {}
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs, columns = stage(step(spark, docs, folder)), docs.dtypes
        assert docs.dtypes == columns
        seen[name] = Counter(row["doc_id"] for row in docs.select("doc_id").collect())
    assert [sorted(ids.keys() & planted.keys()) for ids in seen.values()] == [
        [-5, -4, -3, -1],
        [-5, -4, -3],
        [-5],
        [-5],
    ]
    assert len(seen["near_duplicates"]) > 200 and seen["mixing"][-5] == 2
    pieces = collect_dicts(corpus_pipeline.pack(spark, docs, folder))
    assert (
        Counter(piece["doc_id"] for piece in pieces if not piece["piece"])
        == seen["mixing"]
    )


def test_toxicity_is_learnt_from_all_labels_up_to_the_bound(spark, folder):
    labelled = {
        row["doc_id"] for row in read(folder, "labels") if row["toxic"] is not None
    }
    every, some = (
        set(
            values(
                collect_dicts(
                    queries.toxicity_examples(spark, folder, lit(True), most)
                ),
                "doc_id",
            )
        )
        for most in (len(labelled), 100)
    )
    assert every == labelled and some < labelled and 70 < len(some) < 130


def test_every_stage_of_the_pipeline_passes_an_empty_table(spark, samples):
    def run(named_stage):
        return named_stage[1](
            spark, table(spark, []), str(samples / "sf0.001")
        ).collect()

    with ThreadPoolExecutor() as pool:
        assert list(pool.map(run, corpus_pipeline.STAGES)) == [[]] * 5


def test_the_whole_pipeline_gives_packed_sequences(result):
    pieces = result("run")
    assert_contiguous_offsets(pieces, 1024)
    assert len(pieces) > 100 and all(len(p["ids"]) == 4 * p["length"] for p in pieces)
    assert len(group_rows(pieces, "doc_id", "piece")) < len(pieces)
    for apart in ("sequence_id", "epoch"):
        assert len(group_rows(pieces, "doc_id", "piece", apart)) == len(pieces)


def test_a_very_long_text_is_mixed_and_sharded_whole(spark, tmp_path):
    texts = ["wört " * 1_000_000, *EDGE_CASE_TEXTS]
    table(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    mixed = sort_rows(collect_dicts(queries.source_mix(spark, str(tmp_path))), "doc_id")
    assert values(mixed, "size") == [len(split_words(text)) for text in texts]
    assert mixed[0]["taken"] in (1_000_000, 2_000_000)
    sharded = sort_rows(
        collect_dicts(queries.document_shards(spark, str(tmp_path))), "doc_id"
    )
    assert values(sharded, "text_crc32") == [
        zlib.crc32((text or "").encode()) for text in texts
    ]

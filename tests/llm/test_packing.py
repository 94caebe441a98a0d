"""Test bin completion against exhaustive search, and packed sequences against their documents."""

from collections import Counter
from functools import cache
from itertools import accumulate, chain
from math import inf
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from chartloom.llm import frames
from chartloom.llm.bin_completion import (
    UnpackedItems,
    best_fit_decreasing,
    complete_bins,
)
from chartloom.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import make_df, group_rows, sort_rows, collect_dicts, values


@cache
def fewest_bins(sizes, capacity, room=0):
    """Return the minimum bin count by trying every permutation of the items."""
    bin_counts = (
        (size > room)
        + fewest_bins(
            sizes[:n] + sizes[n + 1 :], capacity, (capacity, room)[size <= room] - size
        )
        for n, size in enumerate(sizes)
    )
    return min(bin_counts, default=0)


def assert_valid_packing(bins, sizes, capacity):
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(items) <= capacity for items in bins
    )


def assert_contiguous_offsets(chunks, capacity):
    for sequence_chunks in group_rows(
        sort_rows(chunks, "offset"), "sequence_id"
    ).values():
        *starts, end = accumulate(values(sequence_chunks, "length"), initial=0)
        assert values(sequence_chunks, "offset") == starts and end <= capacity


def test_unbounded_search_is_optimal():
    rng, wins_over_best_fit = Random(1), 0
    for _ in range(300):
        low, high = rng.choice([(1, 60), (10, 30), (14, 26)])
        sizes = sorted(rng.randint(low, high) for _ in range(rng.randint(0, 10)))
        bins = complete_bins(sizes, 60, inf)
        assert_valid_packing(bins, sizes, 60)
        assert len(bins) == fewest_bins(tuple(sizes), 60)
        wins_over_best_fit += len(bins) < len(best_fit_decreasing(sizes, 60))
    assert wins_over_best_fit >= 5


def test_dominated_completions_are_pruned():
    assert list(UnpackedItems([60, 40, 30, 10, 5], 100, inf).completions(99)) == [
        [60, 40]
    ]
    assert list(UnpackedItems([60, 35, 20, 18, 4], 100, inf).completions(99)) == [
        [60, 35, 4],
        [60, 20, 18],
    ]


@pytest.mark.parametrize("steps, saved", [(0, 0), (300, 0), (60_000, 10)])
def test_step_limited_search_packs_all_items_no_worse_than_best_fit(steps, saved):
    sizes = Random(2).choices(range(150, 500), k=2000)
    bins = complete_bins(sizes, 1024, steps)
    assert_valid_packing(bins, sizes, 1024)
    assert len(bins) <= len(best_fit_decreasing(sizes, 1024)) - saved


def test_packed_sequences_preserve_document_tokens(spark):
    rng = Random(3)
    path = tokenizer_file("byte_bpe_50k.json")
    texts = [generate_text(rng, num_words) for num_words in (*range(60), 5000)] + [
        " a" * 63,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[50])]
    chunked = chunk_documents(
        with_conflicting_columns(table(spark, rows)), path, capacity=64, end_token=2
    )
    packed = pack_pieces(chunked, 64, pieces_per_group=30)
    chunks = collect_dicts(packed)
    tokenizer = Tokenizer.from_file(str(path))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"
        )
        ends = range(len(ids), 0, -64)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id, chunk_index, start, end - start, ids[start:end].tobytes()
            ] += 1
    assert Counter(tuple(chunk.values())[:5] for chunk in chunks) == expected
    assert_contiguous_offsets(chunks, 64)

    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed))
    }
    assert len(sequences) <= sum(values(chunks, "length")) / 64 + 4
    assert all(
        sequences[c["sequence_id"]].startswith(c["ids"], 4 * c["offset"])
        for c in chunks
    )


def test_packing_tied_and_invalid_lengths_is_independent_of_partitioning(spark):
    lengths = make_df(
        spark, [(n,) for n in [3] * 90 + [10, 7, 7, 0, -1, None]], "tokens bigint"
    )
    first, second = (
        collect_dicts(
            pack_pieces(
                with_conflicting_columns(lengths).repartition(n), 10, "tokens", 40
            )
        )
        for n in (1, 4)
    )
    assert sorted(first, key=repr) == sorted(second, key=repr) and len(first) == 96
    assert {row["tokens"] for row in first if row["sequence_id"] is None} == {
        0,
        -1,
        None,
    }
    packed_rows = [
        dict(row, length=row["tokens"]) for row in first if row["offset"] is not None
    ]
    assert_contiguous_offsets(packed_rows, 10)
    with pytest.raises(ValueError, match="longer than 9"):
        pack_pieces(lengths, 9, "tokens")


def test_empty_input_returns_no_rows(spark):
    chunks = chunk_documents(
        table(spark, []), tokenizer_file("byte_bpe_50k.json"), 64, 2
    )
    assert pack_pieces(chunks, 64).collect() == []


def test_repeated_chunks_get_consecutive_epochs_and_separate_sequences(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    chunks = spark.range(40).selectExpr(
        "id as doc_id",
        "id % 11 as length",
        "X'' as ids",
        "explode(sequence(0, id % 4)) as copy",
    )
    packed = pack_pieces(chunks.drop("copy"), 10, epochs=True)
    packed_rows = collect_dicts(packed.filter("length > 0"))
    assert_contiguous_offsets(packed_rows, 10)
    for doc_id, copies in group_rows(packed_rows, "doc_id").items():
        assert sorted(copy["epoch"] for copy in copies) == list(range(doc_id % 4 + 1))
        assert len(group_rows(copies, "sequence_id")) == len(copies)
    assert assemble_sequences(packed).count() == len(
        group_rows(packed_rows, "sequence_id")
    )
    assert assemble_sequences(packed.filter("false")).isEmpty()

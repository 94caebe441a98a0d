"""Tests for token files: exact round trips against the tokenizer library, and the binary format."""

from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from chartloom.llm import queries, vbyte
from chartloom.llm.token_files import (
    Block,
    pack_block,
    read_token_files,
    unpack_blocks,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    crc_of_ids,
    generate_text,
    table,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

WORD_TOKENIZER_PATH = tokenizer_file("word_bpe_49k.json")


def reference_token_ids(texts):
    encodings = Tokenizer.from_file(str(WORD_TOKENIZER_PATH)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [(*encoding.ids, 2) for encoding in encodings]


def test_files_store_all_documents_in_id_order(spark, tmp_path):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        *(generate_text(rng, size) for size in range(200)),
    ]
    rows = list(zip(rng.sample(range(-300, 300), len(texts)), texts))
    rows += [
        (None, "nameless"),
        (None, None),
        (2**63 - 1, "last"),
        (7, "one"),
        *[(7, "two")] * 90,
    ]
    output_dir = tmp_path / "corpus"
    tokens_written = write_token_files(
        with_conflicting_columns(table(spark, rows)),
        str(output_dir),
        WORD_TOKENIZER_PATH,
        2,
    )

    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    stored_tokens = [
        tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    doc_ids = [row.doc_id for row in stored_rows]
    expected = reference_token_ids(text for _, text in rows)
    assert Counter(zip(doc_ids, stored_tokens)) == Counter(
        zip((row[0] for row in rows), expected)
    )
    assert doc_ids[:2] == [None, None] and doc_ids[2:] == sorted(doc_ids[2:])
    assert [row.n_tokens for row in stored_rows] == list(map(len, stored_tokens))
    assert [*(row.start for row in stored_rows), tokens_written] == [
        0,
        *accumulate(map(len, stored_tokens)),
    ]

    ranks = pq.read_table(output_dir / "ranks").sort_by("rank")
    token_stream = [token for document in stored_tokens for token in document]
    sorted_counts = sorted(
        Counter(token_stream).items(), key=lambda item: (-item[1], item[0])
    )
    assert (
        list(zip(ranks["token_id"].to_pylist(), ranks["count"].to_pylist()))
        == sorted_counts
    )
    paths = sorted(output_dir.glob("tokens/*/part-*"))
    blocks = [
        block for path in paths for block in unpack_blocks(np.memmap(path, mode="r"))
    ]
    stored_ranks = np.concatenate([block.ranks for block in blocks])
    assert (
        len(paths) > 1
        and ranks["token_id"].to_numpy()[stored_ranks].tolist() == token_stream
    )
    assert sum(path.stat().st_size for path in paths) < 1.4 * tokens_written


def test_handles_empty_input_and_does_not_overwrite_output(spark, tmp_path):
    output_dir = str(tmp_path / "corpus")
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, output_dir)
    assert write_token_files(table(spark, []), output_dir, WORD_TOKENIZER_PATH, 2) == 0
    assert read_token_files(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, []), output_dir, WORD_TOKENIZER_PATH, 2)


def test_stored_tokens_query_matches_reference_tokenizer(spark, samples):
    documents = pq.read_table(samples / "sf0.01" / "documents.parquet").sort_by(
        "doc_id"
    )
    token_ids = reference_token_ids(documents["text"].to_pylist())
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = zip(
        documents["doc_id"].to_pylist(),
        offsets,
        map(len, token_ids),
        map(crc_of_ids, token_ids),
    )
    assert collect_sorted_tuples(
        queries.stored_tokens(spark, str(samples / "sf0.01"))
    ) == list(expected)


def test_vbyte_separates_control_and_data_bytes():
    control, data = vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 0]), 2)
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 0]
    control, data = vbyte.encode(np.array([255, 256, 7]), 1)
    assert (control.tolist(), data.tolist()) == ([0b010], [255, 0, 1, 7])
    with pytest.raises(ValueError):
        vbyte.encode(np.array([2**16]), 1)


@pytest.mark.parametrize("bits", [1, 2])
@pytest.mark.parametrize("count", [0, 1, 7, 8, 9, 5_000])
def test_vbyte_round_trips_all_byte_lengths(bits, count):
    rng = np.random.default_rng(count)
    bit_width = 8 << bits
    values = rng.integers(0, 2**bit_width, count) >> rng.integers(0, bit_width, count)
    assert (
        vbyte.decode(*vbyte.encode(values, bits), count, bits).tolist()
        == values.tolist()
    )


def test_detects_corrupted_blocks():
    block = Block(5, pa.array([None, 4]), np.array([1, 2]), np.array([0, 300, 0]))
    content = pack_block(block, 1) + b"\n"
    assert [
        decoded.documents.to_pylist() for decoded in unpack_blocks(content * 2)
    ] == [[None, 4]] * 2
    # These files are corrupted on purpose for the test.
    for corrupted in (content[:-3], content[:-2] + b"\x07\n", b"x" + content[1:]):
        with pytest.raises(ValueError):
            list(unpack_blocks(corrupted))

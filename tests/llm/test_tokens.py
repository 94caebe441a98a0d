"""Tests for token counts and IDs against the reference tokenizer libraries."""

from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartloom.llm import tokens
from chartloom.llm.tokens import Encoder, count_tokens, build_encoder_config
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import collect_dicts

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"

FRAGMENTS = [
    *"  \n\n\r\t\xa0\u2003▁.,;')é0ß漢",
    "the",
    "s",
    "'ll",
    "<|endoftext|>",
    "<s>",
    "ing",
]
FRAGMENTS += [*"SÉΣİ<\u0301\u0338\x1c", "<|ENDOFTEXT|>"]
TEXTS = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)


@cache
def library(name):
    if name == PIECES:
        return SentencePieceProcessor(model_file=str(tokenizer_file(name))).encode
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name):
    return Encoder(**build_encoder_config(tokenizer_file(name)))


def encode_to_lists(name, texts):
    token_ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(token_ids, offsets[1:])[:-1]]


@pytest.mark.parametrize("name", [PIECES, BYTES, WORDS])
@settings(deadline=None, derandomize=True, database=None, max_examples=150)
@given(texts=TEXTS)
@example(texts=EDGE_CASE_TEXTS[1:])
def test_token_ids_match_reference_tokenizer(name, texts):
    assert encode_to_lists(name, texts) == list(map(library(name), texts))


def test_whole_tokens_contain_only_single_token_strings():
    whole_tokens = build_encoder_config(tokenizer_file(PIECES))["whole_tokens"]
    assert [whole_tokens[" the"]] == library(PIECES)("the")
    assert not {"<s>", "<unk>", "<0x41>"} & whole_tokens.keys()


def test_whole_tokens_are_counted_without_merging(monkeypatch):
    piece_encoder = encoder(PIECES)
    monkeypatch.setattr(piece_encoder._model, "merge", None)
    assert np.array(
        piece_encoder.count(pa.array(["the house, the tree."]))
    ).tolist() == [[6], [6]]


def test_merge_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 0)
    for seed in range(3):
        texts = [generate_text(Random(seed), 200)]
        assert encode_to_lists(BYTES, texts) == list(map(library(BYTES), texts))


def test_counts_tokens_for_all_rows_and_preserves_columns(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(1), 900_000), "again", "again"]
    docs_df = with_conflicting_columns(table(spark, [(None, text) for text in texts]))
    rows = collect_dicts(count_tokens(docs_df, tokenizer_file(PIECES)))
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row["n_whole_tokens"]
            <= row["n_tokens"]
            == len(library(PIECES)(row["text"] or ""))
        )
        assert row["row"] == row["counts"] == row["odd.name"] == "own"


def test_handles_empty_input_and_rejects_unsupported_tokenizer_format(spark):
    assert count_tokens(table(spark, []), tokenizer_file(BYTES)).collect() == []
    with pytest.raises(ValueError, match="ends in"):
        build_encoder_config(tokenizer_file("byte_bpe_50k.tiktoken"))

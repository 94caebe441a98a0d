"""Compute token counts and ids that match the tokenizer library, using a whole-token fast path.

Two things are derived from the tokenizer file before any text is read: the byte pairs that no token
can span, and the vocabulary strings that encode to exactly one token (*whole tokens*). Texts are
split into *pre-tokens* at those byte pairs. Pre-tokens that are whole tokens skip merging. The rest
go through the library's merges and are cached, so each distinct one is merged once per task.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from chartloom.llm.frames import text_of, unwrap, wrap
from chartloom.llm.words import (
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
    to_binary_array,
    segment_sums,
)
from chartloom.session import register_module_by_value

register_module_by_value(__name__)

# A task evicts its merged pre-tokens once its cache of distinct pre-tokens exceeds this many bytes.
REMEMBERED_BYTES = 8 << 20

_MERGE_BATCH = 1_000


def _forbid_cuts_inside(cuts: np.ndarray, strings: Iterable[str]) -> np.ndarray:
    for encoded in map(str.encode, strings):
        for left_byte, right_byte in zip(encoded, encoded[1:]):
            cuts[left_byte, right_byte] = False
    return cuts


class _SentencePieceModel:
    """Adapter for a SentencePiece model, which writes spaces as U+2581 and adds a prefix space."""

    _SPACE = "▁"

    def __init__(self, content: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        probe = f"  {''.join(map(chr, range(1, 0xD800)))}  "
        preserves_text = self._library.normalize(probe) == f" {probe}".replace(
            " ", self._SPACE
        )
        newline_ids = self._library.encode("\n")
        self._cuttable = (
            preserves_text
            and self._library.is_byte(newline_ids[-1])
            and not any("\n" in piece for piece in self.strings())
        )
        self._lead_tokens = len(newline_ids)

    def strings(self) -> list[str]:
        pieces = self._library.id_to_piece(list(range(self._library.get_piece_size())))
        return [piece.replace(self._SPACE, " ") for piece in pieces]

    def cuts(self) -> np.ndarray:
        """Return a mask of the byte pairs that are safe to split.

        Merges only produce vocabulary pieces, so they never join a pair that occurs in no piece.
        """
        cuts = np.zeros((256, 256), bool)
        cuts[:, [byte for byte in range(128) if not chr(byte).isalpha()]] = (
            self._cuttable
        )
        cuts[ord("\n"), :] = self._cuttable
        return _forbid_cuts_inside(cuts, self.strings())

    def prepare(self, texts: pa.Array) -> pa.Array:
        if not self._cuttable:
            return texts
        prefixed_texts = pc.binary_replace_slice(
            pc.replace_substring(texts, self._SPACE, " "), 0, 0, " "
        )
        return pc.if_else(pc.equal(texts, ""), texts, prefixed_texts)

    def confirm_cuts(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return positions

    def merge(self, pre_tokens: list[str]) -> list[list[int]]:
        if not self._cuttable:
            return self._library.encode(pre_tokens, num_threads=1)
        # A newline never merges, so prepending one isolates the pre-token from the prefix space.
        prefixed_ids = self._library.encode(
            [f"\n{text}" for text in pre_tokens], num_threads=1
        )
        return [ids[self._lead_tokens :] for ids in prefixed_ids]


class _JsonModel:
    """Adapter for a `tokenizers` file. Splitting needs byte-level BPE with the standard regex."""

    # The second-to-last UTF-8 byte of each non-ASCII whitespace character.
    _WIDE_SPACE = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

    # The regex never splits a word of Latin letters, so such words can skip pre-tokenization.
    _PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

    def __init__(self, content: bytes):
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self._added = list(self._library.get_added_tokens_decoder().values())
        pre_tokenizer = self._library.pre_tokenizer
        self._cuttable = (
            self._library.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip
                or token.rstrip
                or token.single_word
                or self._PLAIN_WORD.fullmatch(token.content)
                for token in self._added
            )
        )
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._spellings = [
            pre_tokenize(chr(code_point))[0][0] for code_point in range(256)
        ]

    def strings(self) -> list[str]:
        ids = range(self._library.get_vocab_size())
        return [
            self._library.decode([token_id], skip_special_tokens=False)
            for token_id in ids
        ]

    def cuts(self) -> np.ndarray:
        """Return a mask of the byte pairs that are safe to split.

        The regex ends a match where whitespace begins, and between a letter and punctuation.
        """
        cuts = np.zeros((256, 256), bool)
        cuts[ord("!") :, list(b" \n")] = self._cuttable
        letters = string.ascii_letters.encode()
        punctuation = string.punctuation.encode()
        cuts[np.ix_(list(letters), list(punctuation))] = self._cuttable
        return _forbid_cuts_inside(cuts, (token.content for token in self._added))

    def prepare(self, texts: pa.Array) -> pa.Array:
        return texts

    def confirm_cuts(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return positions[
            (data[positions - 1] < 128)
            | ~np.isin(data[positions - 2], self._WIDE_SPACE)
        ]

    def merge(self, pre_tokens: list[str]) -> list[list[int]]:
        tokenize_word = self._library.model.tokenize
        is_plain_word = self._PLAIN_WORD.fullmatch
        return [
            (
                [token.id for token in tokenize_word(text.translate(self._spellings))]
                if self._cuttable and is_plain_word(text)
                else self._library.encode(text, add_special_tokens=False).ids
            )
            for text in pre_tokens
        ]


class _WordModel(_JsonModel):
    """Adapter for a `tokenizers` file that lowercases, drops whitespace and marks word ends."""

    # The split rules below are only valid for these normalizers and pre-tokenizers.
    _PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    _NORMALIZERS = [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ]
    _SPLITTERS = [
        {
            "type": "Split",
            "pattern": {"Regex": _PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ]

    # Lowercase Latin-1 letters, which all share the same UTF-8 lead byte.
    _ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ".encode()

    _FOLDING = bytes(range(256)).lower().replace(b"\n", b" ")

    @classmethod
    def describes(cls, content: bytes) -> bool:
        config = json.loads(content)
        flags = ("lstrip", "rstrip", "single_word", "normalized")
        return (
            (config.get("normalizer") or {}).get("normalizers") == cls._NORMALIZERS
            and (config.get("pre_tokenizer") or {}).get("pretokenizers")
            == cls._SPLITTERS
            and not any(
                token[flag] for token in config["added_tokens"] for flag in flags
            )
        )

    def strings(self) -> list[str]:
        suffix = self._library.model.end_of_word_suffix or ""
        tokens = sorted(self._library.get_vocab())
        return [
            f" {token.removesuffix(suffix)}"
            for token in tokens
            if token.endswith(suffix)
        ]

    def cuts(self) -> np.ndarray:
        """Return a mask of the byte pairs that are safe to split.

        No regex match contains whitespace or continues from a letter into punctuation, and NFC
        does not compose characters across either boundary.
        """
        cuts = np.zeros((256, 256), bool)
        cuts[:, list(b" \n")] = True
        letter_end_bytes = [*string.ascii_letters.encode(), *self._ACCENTED[1::2]]
        cuts[np.ix_(letter_end_bytes, list(string.punctuation.encode()))] = True
        return _forbid_cuts_inside(cuts, (token.content for token in self._added))

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Lowercase A-Z and replace newlines with spaces, so word variants share a cache entry.

        Added tokens are matched before normalization, so texts that may contain one are unchanged.
        """
        data, offsets = from_binary_array(texts)
        normalized = data.tobytes().translate(self._FOLDING)
        has_added_token = np.zeros(len(texts), bool)
        for token in self._added:
            normalized_token = token.content.encode().translate(self._FOLDING)
            position = normalized.find(normalized_token)
            while position >= 0:
                has_added_token[np.searchsorted(offsets, position, "right") - 1] = True
                position = normalized.find(normalized_token, position + 1)
        normalized = to_binary_array(np.frombuffer(normalized, np.uint8), offsets)
        return (
            pc.if_else(has_added_token, texts.cast(pa.binary()), normalized)
            if has_added_token.any()
            else normalized
        )

    def confirm_cuts(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        follows_accented = data[positions - 2] == self._ACCENTED[0]
        return positions[
            (data[positions] <= ord(" "))
            | (data[positions - 1] < 128)
            | follows_accented
        ]

    def merge(self, pre_tokens: list[str]) -> list[list[int]]:
        tokenize_word = self._library.model.tokenize
        is_plain_word = self._PLAIN_WORD.fullmatch
        return [
            (
                [
                    token.id
                    for token in tokenize_word(
                        text.lstrip().lower().translate(self._spellings)
                    )
                ]
                if is_plain_word(text) and not self._adds_words
                else self._library.encode(text, add_special_tokens=False).ids
            )
            for text in pre_tokens
        ]

    @cached_property
    def _adds_words(self) -> bool:
        return any(
            self._PLAIN_WORD.fullmatch(f"{token.content}a") for token in self._added
        )


_SUFFIXES = (".model", ".json")
_MODELS = {".model": _SentencePieceModel, ".json": _JsonModel, "words": _WordModel}


def build_encoder_config(path: str | os.PathLike) -> dict:
    """Build the `Encoder` arguments from a tokenizer file, which only the driver needs to read.

    If the tokenizer's normalization prevents deriving safe split points, each text is treated as
    a single pre-token. This is slower, but the results still match the library.
    """
    kind = Path(path).suffix
    content = Path(path).read_bytes()
    if kind not in _SUFFIXES:
        raise ValueError(f"a tokenizer file ends in {' or '.join(_SUFFIXES)}: {path}")
    if kind == ".json" and _WordModel.describes(content):
        kind = "words"
    model = _MODELS[kind](content)
    vocabulary = list(dict.fromkeys(model.strings()))
    whole_tokens = {
        text: ids[0]
        for text, ids in zip(vocabulary, model.merge(vocabulary))
        if len(ids) == 1
    }
    return {
        "kind": kind,
        "content": content,
        "cuts": model.cuts(),
        "whole_tokens": whole_tokens,
    }


def broadcast_tokenizer(spark: SparkSession, path: str | os.PathLike) -> Broadcast:
    """Broadcast the result of `build_encoder_config`, whose size is bounded by the vocabulary."""
    return spark.sparkContext.broadcast(build_encoder_config(path))


class Encoder:
    """Batch text encoder with a pre-token cache, seeded with whole tokens and filled on demand."""

    def __init__(
        self, kind: str, content: bytes, cuts: np.ndarray, whole_tokens: dict[str, int]
    ):
        self._model = _MODELS[kind](content)
        self._cuts = cuts.ravel()
        self._whole = len(whole_tokens)
        self._known = pa.array(list(whole_tokens), pa.binary())
        self._ids = np.array(list(whole_tokens.values()), np.uint32)
        self._lengths = np.ones(self._whole, np.int64)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's total token count and the number of tokens that skipped merging."""
        cache_indices, offsets = self._look_up(texts)
        return segment_sums(self._lengths[cache_indices], offsets), segment_sums(
            cache_indices < self._whole, offsets
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        cache_indices, offsets = self._look_up(texts)
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        return ids, lengths_to_offsets(segment_sums(lengths, offsets))

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = from_binary_array(self._model.prepare(texts))
        split_positions = (
            np.flatnonzero(self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]) + 1
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._model.confirm_cuts(data, split_positions)] = is_boundary[
            offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's cache index and the per-text offsets, encoding cache misses."""
        if self._known.nbytes > REMEMBERED_BYTES:
            self._known, self._ids, self._lengths = (
                column[: self._whole]
                for column in (self._known, self._ids, self._lengths)
            )
        pre_tokens, offsets = self._pre_tokens(texts)
        # Dictionary encoding orders values by first occurrence, so existing indices are stable.
        num_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, pre_tokens]).dictionary_encode()
        self._known = dict_encoded.dictionary

        cache_misses = (
            self._known[num_cached:]
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids, lengths = [self._ids], [self._lengths]
        for start in range(0, len(cache_misses), _MERGE_BATCH):
            merged = self._model.merge(cache_misses[start : start + _MERGE_BATCH])
            ids.append(np.fromiter(chain.from_iterable(merged), np.uint32))
            lengths.append(np.fromiter(map(len, merged), np.int64))
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(lengths)
        return dict_encoded.indices.to_numpy()[num_cached:], offsets


def count_tokens(
    documents: DataFrame, tokenizer_path: str | os.PathLike, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens` (total tokens) and `n_whole_tokens` (tokens counted by the fast path).

    Texts are not truncated, and no BOS or EOS tokens are added. Special tokens within a text get
    the library's default handling. A null or empty text has zero tokens. All rows are preserved,
    including duplicates, and no shuffle is required.
    """
    tokenizer_bc = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    count_columns = ["n_tokens", "n_whole_tokens"]

    @arrow_udf("n_tokens long, n_whole_tokens long")
    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(**tokenizer_bc.value)
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield pa.StructArray.from_arrays(
                    encoder.count(texts[row_slice]), count_columns
                )

    counts_df = wrap(documents, compute_counts(text_of(text_column)).alias("counts"))
    return unwrap(counts_df.select("row", "counts.*"), *count_columns)

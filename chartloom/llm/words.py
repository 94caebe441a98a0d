"""Vectorised tokenisation of Arrow text batches into hashed words and n-grams.

Nested lists are stored as a flat array plus `offsets`: list i is flat[offsets[i]:offsets[i + 1]].
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from chartloom.session import register_module_by_value

register_module_by_value(__name__)

WHITESPACE = b" \t\n\v\f\r"

# Intermediate arrays are about 20 times the size of the text, so batches are processed in slices.
SLICE_BYTES = 4 << 20


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive lists to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def to_list_array(
    values: np.ndarray | pa.Array, offsets: Sequence[int] | np.ndarray
) -> pa.Array:
    """Build an Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list column without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: Sequence[int] | np.ndarray) -> pa.Array:
    """Build an Arrow binary column from the bytes of each list. `offsets` index rows of `data`."""
    byte_offsets = pa.array(np.multiply(offsets, data[:1].nbytes), pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow binary or string column without nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, raw_offsets, data = column.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about `target_bytes` each, without splitting any text."""
    if len(texts):
        bounds = run_offsets(from_binary_array(texts)[1][:-1] // target_bytes).tolist()
        for row_slice in map(slice, bounds, bounds[1:]):
            yield row_slice
            # Workers are reused across tasks and would otherwise retain Arrow's peak allocation.
            pa.default_memory_pool().release_unused()


def byte_class_mask(data: np.ndarray, byte_class: bytes) -> np.ndarray:
    """Return a mask of the bytes that are in `byte_class`."""
    lookup_table = bytes(byte in byte_class for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def word_start_mask(in_word: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the first byte of each word, given a mask of all word bytes."""
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    is_start[text_starts] = in_word[text_starts]
    return is_start


class TokenizedTexts(NamedTuple):
    """Tokenised texts, with each word dictionary-encoded as an index into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Split texts into words on the ASCII `separators`."""
    data, offsets = from_binary_array(texts)
    in_word = ~byte_class_mask(data, separators)
    is_start = word_start_mask(in_word, offsets)
    word_bytes = data[in_word]
    byte_offsets = np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    encoded = to_binary_array(word_bytes, byte_offsets).dictionary_encode()
    word_offsets = np.searchsorted(np.flatnonzero(is_start), offsets)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), word_offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    as_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(columns: Sequence[np.ndarray], seed: int = 1) -> np.ndarray:
    """Return a 64-bit hash of each n-gram, given one column of word hashes per position."""
    hashes = np.uint64(seed)
    for column in columns:
        hashes = mix64(column + hashes)
    return hashes

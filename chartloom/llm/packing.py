"""Pack documents into fixed-length training sequences with as few splits as possible.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Chunks that fill a sequence need no packing. The rest are sorted by length and
assigned round-robin to groups of bounded size, so all groups have the same length distribution.
Each group is then packed by `bin_completion`. Bin packing uses only lengths and moves no token ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from chartloom.llm.bin_completion import complete_bins
from chartloom.llm.frames import (
    prepare_join_side,
    named,
    row_hash,
    text_of,
    unwrap,
    wrap,
)
from chartloom.llm.tokens import Encoder, broadcast_tokenizer
from chartloom.llm.words import (
    lengths_to_offsets,
    parent_indices,
    iter_slices,
    to_binary_array,
)
from chartloom.operators.keyed import lookup_join
from chartloom.operators.ordering import number_rows
from chartloom.operators.staging import stage_with_metrics
from chartloom.session import register_module_by_value, get_parallelism

register_module_by_value(__name__)

PIECES_PER_GROUP = 20_000
STEPS_PER_PIECE = 30


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str | os.PathLike,
    capacity: int,
    end_token: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents into one row per chunk: document id, `piece`, `start`, `length` and `ids`.

    `end_token` is appended to every document, so a null or empty text yields only that token.
    The first chunk holds the remainder, and all later chunks have `capacity` tokens. `ids` holds
    little-endian unsigned 32-bit integers. Duplicate rows are chunked independently.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    texts = documents.select(
        named(id_column).alias("id"), text_of(text_column).alias("text")
    )
    schema_exprs = ("id", "0 as piece", "0L as start", "0L as length", "X'' as ids")
    schema = texts.selectExpr(*schema_exprs).schema

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(**tokenizer.value)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], end_token)
                sizes = np.diff(offsets) + 1
                chunk_offsets = lengths_to_offsets(-(-sizes // capacity))
                doc_idx = parent_indices(chunk_offsets)
                chunk_idx = np.arange(len(doc_idx)) - chunk_offsets[doc_idx]
                end = ((sizes - 1) % capacity + 1)[doc_idx] + chunk_idx * capacity
                length = np.minimum(end, capacity)
                columns = [
                    batch["id"][row_slice].take(doc_idx),
                    chunk_idx.astype(np.int32),
                    end - length,
                ]
                binary_ids = to_binary_array(
                    ids.astype("<u4", copy=False), lengths_to_offsets(length)
                )
                yield pa.record_batch(
                    [*columns, length, binary_ids], names=schema.names
                )

    return texts.mapInArrow(chunk_batches, schema.toNullable()).withColumnRenamed(
        "id", id_column
    )


def _pack_group(group: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Assign each chunk a sequence and offset. A sequence's id is the rank of its first chunk."""
    group = group.sort_by("rank")
    max_steps = steps_per_piece * (len(group) + capacity)
    bins = complete_bins(group["length"].to_pylist(), capacity, max_steps)
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    # Chunks are ranked by length, so the n-th shortest slot maps to the n-th chunk.
    packed = group.take(np.argsort(np.argsort(lengths, kind="stable")))
    bin_offsets = lengths_to_offsets(list(map(len, bins)))
    token_offsets = lengths_to_offsets(lengths)[:-1]
    first_chunk_idx = bin_offsets[parent_indices(bin_offsets)]
    return pa.table(
        {
            "handle": packed["handle"],
            "sequence_id": packed["rank"].take(first_chunk_idx),
            "offset": token_offsets - token_offsets[first_chunk_idx],
        }
    )


def _number_repeats(ranked: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Return (handle, epoch) for duplicate chunks, and the max copy count of any partial chunk."""
    key_columns = ["length", "content"]
    copy_counts = ranked.groupBy(*key_columns).agg(
        F.min("rank").alias("first"), count("*").alias("copies")
    )
    duplicate_keys, metrics = stage_with_metrics(
        copy_counts.filter("copies > 1"),
        most=f"coalesce(max(if(length < {capacity}, copies, 1)), 1)",
    )
    duplicates = lookup_join(ranked, duplicate_keys, key_columns, "inner")
    return duplicates.selectExpr("handle", "rank - first as epoch"), metrics["most"]


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    length_column: str = "length",
    pieces_per_group: int = PIECES_PER_GROUP,
    steps_per_piece: int = STEPS_PER_PIECE,
    epochs: bool = False,
) -> DataFrame:
    """Add each chunk's `sequence_id` and `offset`, laying out sequences contiguously from 0.

    Every row is a separate chunk, including duplicates, and the result is deterministic. Rows with
    a null or non-positive length are not packed and get nulls. A length over `capacity` raises
    ValueError. `steps_per_piece` limits the search for a better packing but never drops chunks.

    With `epochs`, identical rows get a zero-based `epoch` number and never share a sequence.
    Other columns are preserved, regardless of their names, and empty input returns no rows.
    """
    rows, metrics = stage_with_metrics(
        wrap(
            pieces,
            named(length_column).cast("long").alias("length"),
            row_hash(pieces).alias("content"),
            monotonically_increasing_id().alias("handle"),
        ),
        pieces="count(1)",
        partial=f"count_if(length < {capacity})",
        too_long=f"count_if(length > {capacity})",
    )
    if metrics["too_long"]:
        raise ValueError(f"{metrics['too_long']} pieces are longer than {capacity}")

    lengths = rows.filter("length > 0").select("handle", "length", "content")
    sort_columns = ["length", "content", "handle"]
    ranked = number_rows(lengths, sort_columns, "rank", 0, at_most=metrics["pieces"])
    num_groups = metrics["partial"] // pieces_per_group + 1
    added_columns = ["sequence_id", "offset"]
    if epochs:
        # Duplicates have consecutive ranks, so with enough groups each lands in a different one.
        duplicate_epochs, max_copies = _number_repeats(ranked, capacity)
        num_groups = max(num_groups, max_copies)
    partial_placements = (
        ranked.filter(col("length") < capacity)
        .drop("content")
        .withColumn("group", col("rank") % num_groups)
        .repartition(get_parallelism(pieces.sparkSession), "group")
        .groupBy("group")
        .applyInArrow(
            lambda group: _pack_group(group, capacity, steps_per_piece),
            "handle long, sequence_id long, offset long",
        )
    )
    full_placements = ranked.filter(col("length") == capacity).selectExpr(
        "handle", "rank", "0L"
    )
    placements = partial_placements.union(full_placements)
    if epochs:
        placements = placements.join(duplicate_epochs, "handle", "left").fillna(
            {"epoch": 0}
        )
        added_columns.append("epoch")
    return unwrap(
        rows.join(prepare_join_side(placements), "handle", "left"), *added_columns
    )


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Aggregate packed `chunk_documents` output into `ids`, `documents` and `lengths` per sequence.

    Chunks with a null `sequence_id` were not packed and are skipped. Empty input returns no rows.
    """
    chunk = struct("offset", "length", "ids", named(id_column).alias("id"))
    sorted_chunks = sort_array(collect_list(chunk)).alias("pieces")
    sequences = (
        packed.filter("sequence_id is not null")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) as ids",
        "pieces.id as documents",
        "pieces.length as lengths",
    )

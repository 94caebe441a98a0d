"""Read and write a tokenized corpus as compact binary files, ordered by document id.

Tokens are stored as their frequency rank in the corpus, so most take one byte (`vbyte`).

    ranks/                          Parquet: rank, token_id and count of every token in the corpus
    tokens/start=<position>/part-*  one flat file; in path order, the files form the full corpus

A file is a sequence of blocks, each containing whole documents. All numbers are little-endian:

    header    "TOK1"; uint32 control bits, document count, null id count, data size and CRC-32 of
              the body; uint64 corpus offset of the block's first token
    ids       an int64 per document; null ids come first and are stored as 0
    lengths   a uint32 per document
    control   the control bytes
    data      the data bytes
    end       a newline, excluded from the CRC

Blocks are written with Spark's text writer, which passes bytes through unchanged. The files
therefore use Spark's standard commit protocol on any file system, and task retries leave no
partial or duplicate output.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from chartloom import files
from chartloom.llm.frames import named, text_of
from chartloom.llm.tokens import Encoder, broadcast_tokenizer
from chartloom.llm.vbyte import control_field_bits, control_size, decode, encode
from chartloom.llm.words import (
    lengths_to_offsets,
    iter_slices,
    to_binary_array,
    to_list_array,
)
from chartloom.operators.staging import stage_result, temporary_stages
from chartloom.session import (
    run_concurrently,
    register_module_by_value,
    get_parallelism,
)

register_module_by_value(__name__)

# Roll over to a new file after the block that reaches this count. Readers load one file at a time.
TOKENS_PER_FILE = 16_000_000

_MAGIC, _HEADER, _END = b"TOK1", "<4s5IQ", b"\n"

_PLAIN_BLOCK = """before long, size long, documents array<long>, lengths array<long>,
    tokens array<long>, counts array<long>, ids binary"""


class Block(NamedTuple):
    """A block of consecutive documents: its token offset, document ids, lengths and token ranks."""

    start: int
    documents: pa.Array
    lengths: np.ndarray
    ranks: np.ndarray


def pack_block(block: Block, control_bits: int) -> bytes:
    """Serialize a block, excluding the trailing newline."""
    control, data = encode(block.ranks, control_bits)
    doc_ids = block.documents.fill_null(0).to_numpy().astype("<i8")
    body = b"".join(
        section.tobytes()
        for section in (doc_ids, block.lengths.astype("<u4"), control, data)
    )
    counts = len(doc_ids), block.documents.null_count, len(data)
    return (
        struct.pack(
            _HEADER, _MAGIC, control_bits, *counts, zlib.crc32(body), block.start
        )
        + body
    )


def unpack_blocks(content: bytes | memoryview | np.ndarray) -> Iterator[Block]:
    """Deserialize blocks from a buffer, which may be memory-mapped. Raise ValueError if corrupt."""
    remaining = np.frombuffer(content, np.uint8)

    def read_bytes(size: int) -> np.ndarray:
        nonlocal remaining
        if size > len(remaining):
            raise ValueError("a token file is cut off")
        chunk, remaining = remaining[:size], remaining[size:]
        return chunk

    while len(remaining):
        header = struct.unpack(_HEADER, read_bytes(struct.calcsize(_HEADER)))
        magic, control_bits, num_docs, num_null_ids, data_size, checksum, start = header
        if magic != _MAGIC:
            raise ValueError("not a block of a token file")
        body = remaining
        doc_ids, lengths = read_bytes(8 * num_docs).view("<i8"), read_bytes(
            4 * num_docs
        ).view("<u4").astype(np.int64)
        num_tokens = int(lengths.sum())
        control, data = read_bytes(control_size(num_tokens, control_bits)), read_bytes(
            data_size
        )
        if (
            zlib.crc32(body[: len(body) - len(remaining)]) != checksum
            or bytes(read_bytes(1)) != _END
        ):
            raise ValueError(f"the block at token {start} is damaged")
        nullable_doc_ids = pa.array(
            doc_ids.copy(), mask=np.arange(num_docs) < num_null_ids
        )
        yield Block(
            start,
            nullable_doc_ids,
            lengths,
            decode(control, data, num_tokens, control_bits),
        )


def _tokenize(
    batches: Iterator[pa.RecordBatch], tokenizer_bc: Broadcast, eos_token_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block: raw token ids, their counts and the partition offset (`before`)."""
    encoder = Encoder(**tokenizer_bc.value)
    token_offset = 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            token_ids, offsets = encoder.encode(batch["text"][row_slice])
            token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
            counts = np.bincount(token_ids)
            distinct_token_ids = np.flatnonzero(counts)
            list_columns = {
                "documents": batch["id"][row_slice],
                "lengths": np.diff(offsets) + 1,
                "tokens": distinct_token_ids,
                "counts": counts[distinct_token_ids],
            }
            yield pa.record_batch(
                {"before": [token_offset], "size": [len(token_ids)]}
                | {
                    name: to_list_array(values, [0, len(values)])
                    for name, values in list_columns.items()
                }
                | {
                    "ids": to_binary_array(
                        token_ids.astype(np.min_scalar_type(distinct_token_ids[-1])),
                        [0, len(token_ids)],
                    )
                }
            )
            token_offset += len(token_ids)


def _compress(
    batches: Iterator[pa.RecordBatch],
    rank_to_token: np.ndarray,
    partition_offsets: np.ndarray,
    tokens_per_file: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each serialized block with its file's `start` offset. Files hold contiguous blocks."""
    token_to_rank = np.zeros(rank_to_token.max(initial=0) + 1, np.uint32)
    token_to_rank[rank_to_token] = np.arange(len(rank_to_token))
    file_start = prev_block_end = -1
    for batch in batches:
        for row in batch.to_struct_array():
            num_tokens = row["size"].as_py()
            token_buffer = row["ids"].as_buffer()
            block_start = (
                int(partition_offsets[row["slice"].as_py()]) + row["before"].as_py()
            )
            if (
                block_start != prev_block_end
                or block_start - file_start >= tokens_per_file
            ):
                file_start = block_start
            prev_block_end = block_start + num_tokens
            ranks = token_to_rank[
                np.frombuffer(token_buffer, f"u{token_buffer.size // num_tokens}")
            ]
            block = Block(
                block_start,
                row["documents"].values,
                row["lengths"].values.to_numpy(),
                ranks,
            )
            block_bytes = pack_block(block, control_field_bits(len(rank_to_token)))
            yield pa.record_batch(
                {
                    "start": [f"{file_start:019d}"],
                    "at": [block_start],
                    "block": [block_bytes],
                }
            )


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str | os.PathLike,
    eos_token_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens_per_file: int = TOKENS_PER_FILE,
) -> int:
    """Tokenize documents into a new directory and return the number of tokens written.

    Each text is encoded without truncation and followed by `eos_token_id`. Documents are sorted by
    integer id, nulls first. Rows with duplicate ids are all written, ordered by text hash, and
    skewed ids are spread across tasks. A null or empty text produces only the EOS token. Empty
    input produces a directory with no documents. Other columns are ignored.

    Texts are shuffled once and tokenized once. The driver collects only one count per vocabulary
    token and one per partition.
    """
    spark = documents.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(f"token files need a new folder: {output_dir}")
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    num_partitions = get_parallelism(spark)
    tokenized_df = (
        documents.select(named(id_column).cast("long"), text_of(text_column))
        .toDF("id", "text")
        .withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(num_partitions, "id", "tie", "origin")
        .sortWithinPartitions("id", "tie")
        .select("id", "text")
        .mapInArrow(
            lambda batches: _tokenize(batches, tokenizer_bc, eos_token_id), _PLAIN_BLOCK
        )
    )
    with temporary_stages(spark):
        blocks_df = stage_result(
            spark, lambda: tokenized_df.withColumn("slice", spark_partition_id())
        )
        token_counts_df = (
            blocks_df.selectExpr(
                "inline(arrays_zip(tokens, counts)) as (token_id, count)"
            )
            .groupBy("token_id")
            .agg(F.sum("count").alias("count"))
        )
        partition_sizes = blocks_df.groupBy("slice").sum("size")
        rank_table, partition_sizes = run_concurrently(
            spark, token_counts_df.toArrow, partition_sizes.collect
        )
        rank_table = rank_table.sort_by(
            [("count", "descending"), ("token_id", "ascending")]
        )
        rank_table = rank_table.add_column(
            0, "rank", pa.array(np.arange(len(rank_table)))
        )
        spark.createDataFrame(rank_table).coalesce(1).write.parquet(
            f"{output_dir}/ranks"
        )

        rank_to_token, partition_sizes = rank_table["token_id"].to_numpy(), dict(
            partition_sizes
        )
        partition_offsets = lengths_to_offsets(
            [
                partition_sizes.get(partition_id, 0)
                for partition_id in range(num_partitions)
            ]
        )
        packed_df = blocks_df.drop("tokens", "counts").mapInArrow(
            lambda batches: _compress(
                batches, rank_to_token, partition_offsets, tokens_per_file
            ),
            "start string, at long, block binary",
        )
        lines_df = packed_df.sortWithinPartitions("start", "at").selectExpr(
            "start", "string(block)"
        )
        success_marker_options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"
        }
        lines_df.write.options(**success_marker_options).partitionBy("start").text(
            f"{output_dir}/tokens", "none", "\n"
        )
    return int(partition_offsets[-1])


def read_token_files(
    spark: SparkSession, input_dir: str, id_column: str = "doc_id"
) -> DataFrame:
    """Read `write_token_files` output as one row per document: id, `start`, `n_tokens` and `ids`.

    `start` is the document's token offset in the corpus. `ids` holds the original token ids as
    little-endian uint32 values. An incomplete write raises FileNotFoundError, and a corrupt block
    fails the action that reads it. No shuffle is required.
    """
    if not files.exists(spark, f"{input_dir}/tokens/_SUCCESS"):
        raise FileNotFoundError(f"no finished token files in {input_dir}")
    rank_table = spark.read.parquet(f"{input_dir}/ranks").toArrow().sort_by("rank")
    rank_to_token = rank_table["token_id"].to_numpy().astype("<u4")

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = (
            content.as_buffer() for batch in batches for content in batch["content"]
        )
        for block in (block for buffer in buffers for block in unpack_blocks(buffer)):
            offsets = lengths_to_offsets(block.lengths)
            token_ids = to_binary_array(rank_to_token[block.ranks], offsets)
            columns = [
                block.documents,
                block.start + offsets[:-1],
                block.lengths,
                token_ids,
            ]
            yield pa.record_batch(columns, ["id", "start", "n_tokens", "ids"])

    files_df = spark.read.load(
        f"{input_dir}/tokens", "binaryFile", recursiveFileLookup=True
    )
    schema = "id long, start long, n_tokens long, ids binary"
    return (
        files_df.select("content")
        .mapInArrow(decode_files, schema)
        .withColumnRenamed("id", id_column)
    )

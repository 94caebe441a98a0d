"""A sharded, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

The model is never broadcast, and no n-gram is pruned. N-grams are hash-partitioned into shards
and shuffled as packed arrays, one row per input block and shard.

*Training* takes one shuffle per order. Each distinct n-gram adds one to the continuation count of
its suffix, and its own count to the context statistics of its prefix.

*Scoring* takes two joins. The first looks up the distinct n-grams of each block of documents in
the shards; the second joins the counts back to the block for interpolation. Keys are aggregated
or deduplicated map-side to limit skew, so even a hot n-gram reaches its shard only once per block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from chartloom.llm.frames import named, text_of, unwrap
from chartloom.llm.words import (
    from_binary_array,
    hash_ngrams,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_start_mask,
    iter_slices,
    split_words,
    to_binary_array,
    to_list_array,
    segment_sums,
)
from chartloom.operators.keyed import union_all
from chartloom.operators.staging import stage, stage_with_metrics, stage_result
from chartloom.session import register_module_by_value

register_module_by_value(__name__)

GRAMS_PER_SHARD = 1_000_000

# Target bytes of text per scoring pass; passes grow beyond this once `max_passes` is reached.
PASS_BYTES = 64 << 20

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_BEGIN, _END = 0, 1
_REPEATED = np.uint32(0x9E3779B9)

_LOOKUP_SCHEMA = "shard int, keys binary, values binary, length long"


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained Kneser-Ney model.

    Each row of `table` packs the sorted `keys` of n-grams of one `length` with their `values`: the
    discounted count and, below the highest order, the n-gram's total count as a context and its
    backoff mass (the sum of the discounts). `root` holds the latter two for the empty context.
    """

    order: int
    table: DataFrame
    sizes: dict[int, int]
    vocabulary: int
    root: tuple[float, float]
    discounts: dict[int, tuple[float, ...]]


def _tokenize(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit word hashes padded with begin and end tokens, and each text's word count.

    Repeating a common word would give a text a low perplexity. To prevent this, the third and each
    later consecutive occurrence maps to a distinct token, as rare as such runs are in training.
    """
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    offsets = lengths_to_offsets(word_counts + order)
    tokens = np.full(offsets[-1], _BEGIN, np.uint32)
    tokens[offsets[1:] - 1] = _END
    positions = concat_ranges(offsets[:-1] + order - 1, word_counts)
    tokens[positions] = hash_words(words.vocabulary).astype(np.uint32)[words.codes]
    runs = run_offsets(tokens)
    is_long_run = (np.diff(runs) > 2) & (tokens[runs[:-1]] > _END)
    starts = runs[:-1][is_long_run] + 2
    repeats = np.diff(runs)[is_long_run] - 2
    repeat_indices = concat_ranges(np.ones_like(starts), repeats).astype(np.uint32)
    tokens[concat_ranges(starts, repeats)] += repeat_indices * _REPEATED
    return tokens, word_counts


def _target_positions(word_counts: np.ndarray, order: int) -> np.ndarray:
    """Return the positions of all words and end tokens in the output of `_tokenize`."""
    return concat_ranges(
        lengths_to_offsets(word_counts + order)[:-1] + order - 1, word_counts + 1
    )


def _split_into_shards(
    sorted_keys: np.ndarray, num_shards: int, **columns: np.ndarray | int
) -> pa.RecordBatch:
    """Range-partition columns aligned with `sorted_keys` into one packed row per shard."""
    shard_ids = (
        (sorted_keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
    ).astype(np.int32)
    offsets = run_offsets(shard_ids)
    packed = {
        name: (
            to_binary_array(column, offsets)
            if np.ndim(column)
            else np.full(len(offsets) - 1, column)
        )
        for name, column in columns.items()
    }
    return pa.record_batch({"shard": shard_ids[offsets[:-1]]} | packed)


def _aggregate_ngrams(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by n-gram and return the sorted keys, the distinct n-grams and their summed counts."""
    keys = hash_ngrams(ngrams.T)
    sort_indices = np.argsort(keys)
    starts = run_offsets(keys[sort_indices])[:-1]
    sums = np.add.reduceat(counts[sort_indices], starts, dtype=np.int64)
    return keys[sort_indices[starts]], ngrams[sort_indices[starts]], sums


def _unpack_ngrams(
    rows: pa.Table | pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode n-grams with their count and, below the highest order, four context statistics.

    These are the total count of the following words, and how many have a count of 1, 2 and 3+.
    """
    ngrams = from_binary_array(rows["grams"], np.uint32)[0].reshape(-1, length)
    return ngrams, from_binary_array(rows["tallies"], np.int64)[0].reshape(
        len(ngrams), -1
    )


def _single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _count_ngrams(texts: DataFrame, order: int, num_shards: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                tokens, word_counts = _tokenize(batch["text"][chunk], order)
                ngrams = tokens[
                    _target_positions(word_counts, order)[:, None]
                    + np.arange(1 - order, 1)
                ]
                keys, ngrams, counts = _aggregate_ngrams(
                    ngrams, np.ones((len(ngrams), 1), np.int8)
                )
                yield _split_into_shards(keys, num_shards, grams=ngrams, tallies=counts)

    return texts.mapInArrow(count_partition, "shard int, grams binary, tallies binary")


def _count_lower_order(
    ngram_counts: DataFrame, length: int, num_shards: int
) -> DataFrame:
    """Compute partial suffix continuation counts and prefix context statistics for one order."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _single_rows(batches):
            ngrams, stats = _unpack_ngrams(row, length)
            counts = stats[:, :1]
            keys, suffixes, sums = _aggregate_ngrams(ngrams[:, 1:], counts > 0)
            yield _split_into_shards(
                keys, num_shards, grams=suffixes, tallies=np.pad(sums, ((0, 0), (0, 4)))
            )
            context_stats = np.hstack([counts, counts == 1, counts == 2, counts > 2])
            keys, prefixes, sums = _aggregate_ngrams(ngrams[:, :-1], context_stats)
            yield _split_into_shards(
                keys, num_shards, grams=prefixes, tallies=np.pad(sums, ((0, 0), (1, 0)))
            )

    packed = ngram_counts.select("grams", "tallies")
    return packed.mapInArrow(count_partition, "shard int, grams binary, tallies binary")


def _count(partial_counts: DataFrame, length: int) -> tuple[DataFrame, dict[str, int]]:
    """Sum partial counts per shard; return the staged result and its count-of-counts metrics."""
    metric_names = ["size", "seen", "total", "n1", "n2", "n3", "n4"]

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        _, ngrams, stats = _aggregate_ngrams(*_unpack_ngrams(rows, length))
        counts = stats[:, 0]
        metric_values = [len(counts), np.count_nonzero(counts), counts.sum()]
        metric_values += [np.count_nonzero(counts == k) for k in (1, 2, 3, 4)]
        packed = {"grams": ngrams.tobytes(), "tallies": stats.tobytes()}
        return pa.Table.from_pylist([packed | dict(zip(metric_names, metric_values))])

    schema = "grams binary, tallies binary, " + ", ".join(
        f"{name} long" for name in metric_names
    )
    return stage_with_metrics(
        partial_counts.groupBy("shard").applyInArrow(aggregate_shard, schema),
        **{name: f"coalesce(sum({name}), 0)" for name in metric_names},
    )


def estimate_discounts(count_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate one order's three discounts from the number of n-grams with counts 1, 2, 3 and 4."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    n = dict(enumerate(count_of_counts, 1))
    base = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(k - (k + 1) * base * n[k + 1] / n[k] for k in (1, 2, 3))
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _apply_discounts(
    ngram_counts: DataFrame, length: int, discounts: dict
) -> DataFrame:
    """Discount the counts of one order and return them in the `KneserNeyModel.table` schema."""

    def discount_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _single_rows(batches):
            ngrams, stats = _unpack_ngrams(row, length)
            counts = stats[:, 0]
            values = [counts - np.take([0, *discounts[length]], counts.clip(0, 3))]
            if length + 1 in discounts:
                values += [stats[:, 1], stats[:, 2:] @ discounts[length + 1]]
            keys = hash_ngrams(ngrams.T)
            values = np.stack(values, axis=1, dtype=np.float32)
            yield _split_into_shards(keys, 1, keys=keys, values=values, length=length)

    packed = ngram_counts.select("grams", "tallies")
    return packed.mapInArrow(discount_partition, _LOOKUP_SCHEMA).drop("shard")


def _text_bytes(texts: DataFrame) -> int:
    return texts.select(F.sum(octet_length("text").cast("long") + 1)).first()[0] or 0


def train_kneser_ney(
    documents: DataFrame,
    order: int = 2,
    text_column: str = "text",
    grams_per_shard: int = GRAMS_PER_SHARD,
) -> KneserNeyModel:
    """Train a model on all n-grams of up to `order` words in `documents`.

    Words are split on whitespace and keep their case and punctuation. Each document is one
    sequence; null text is treated as empty. With no training documents, every perplexity is 1.
    """
    if order < 1:
        raise ValueError("the order must be 1 or more")
    texts = documents.select(text_of(text_column).alias("text"))
    metrics, discounts = {}, {}

    def count_all_orders() -> DataFrame:
        # Prose averages about six bytes per word; the minimum is two.
        partial_counts = _count_ngrams(
            texts, order, ceil((_text_bytes(texts) + 1) / 4 / grams_per_shard)
        )
        counts_by_order = {}
        for length in range(order, 0, -1):
            counts_by_order[length], metrics[length] = _count(partial_counts, length)
            discounts[length] = estimate_discounts(
                [metrics[length][f"n{k}"] for k in range(1, 5)]
            )
            num_shards = metrics[length]["size"] // grams_per_shard + 1
            partial_counts = _count_lower_order(
                counts_by_order[length], length, 2 * num_shards
            )
        return union_all(
            _apply_discounts(df, length, discounts)
            for length, df in counts_by_order.items()
        )

    table = stage_result(documents.sparkSession, count_all_orders)
    unigrams = metrics[1]
    count_of_counts = [
        unigrams["n1"],
        unigrams["n2"],
        unigrams["seen"] - unigrams["n1"] - unigrams["n2"],
    ]
    return KneserNeyModel(
        order=order,
        table=table,
        sizes={
            length: order_metrics["size"] for length, order_metrics in metrics.items()
        },
        vocabulary=unigrams["seen"] + 1,
        root=(unigrams["total"], float(np.dot(count_of_counts, discounts[1]))),
        discounts=discounts,
    )


def _build_token_blocks(documents: DataFrame, order: int) -> tuple[DataFrame, int]:
    """Tokenize (row, text) documents; return staged blocks with ids, and the total token count."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                tokens, word_counts = _tokenize(batch["text"][chunk], order)
                rows = to_list_array(batch["row"][chunk], [0, len(word_counts)])
                yield pa.record_batch(
                    {
                        "rows": rows,
                        "tokens": [tokens.tobytes()],
                        "counts": [word_counts.tobytes()],
                    }
                )

    schema = documents.selectExpr(
        "array(row) as rows", "X'' as tokens", "X'' as counts"
    ).schema
    blocks = documents.mapInArrow(tokenize_partition, schema.toNullable())
    blocks, metrics = stage_with_metrics(
        blocks.withColumn("block", monotonically_increasing_id()),
        size="coalesce(sum(octet_length(tokens) div 4), 0)",
    )
    return blocks, metrics["size"]


def _keys(block: pa.Table | pa.RecordBatch, length: int) -> np.ndarray:
    """Return the hash key of the n-gram ending at each token of a block."""
    tokens = from_binary_array(block["tokens"], np.uint32)[0]
    return hash_ngrams([np.roll(tokens, lag) for lag in reversed(range(length))])


def _decode_values(
    rows: pa.Table | pa.RecordBatch, length: int, order: int
) -> np.ndarray:
    return from_binary_array(rows["values"], np.float32)[0].reshape(
        -1, 3 if length < order else 1
    )


def _fetch_counts(
    blocks: DataFrame, model: KneserNeyModel, shard_counts: dict[int, int]
) -> DataFrame:
    """Look up each block's sorted distinct keys and return (shard, length, block, values) rows."""
    order = model.order

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _single_rows(batches):
            for length, num_shards in shard_counts.items():
                keys = np.sort(_keys(block, length))
                keys = keys[run_start_mask(keys)]
                yield _split_into_shards(
                    keys,
                    num_shards,
                    keys=keys,
                    length=length,
                    block=block["block"][0].as_py(),
                )

    def reshard_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _single_rows(batches):
            keys = from_binary_array(row["keys"], np.uint64)[0]
            length = row["length"][0].as_py()
            values = _decode_values(row, length, order)
            yield _split_into_shards(
                keys, shard_counts[length], keys=keys, values=values, length=length
            )

    def lookup_values(
        group_key: tuple, requests: pa.Table, model_rows: pa.Table
    ) -> pa.Table:
        request_keys, offsets = from_binary_array(requests["keys"], np.uint64)
        model_keys = from_binary_array(model_rows["keys"], np.uint64)[0]
        model_values = _decode_values(model_rows, group_key[0].as_py(), order)
        values = np.zeros((len(request_keys), model_values.shape[1]), np.float32)
        if len(model_keys):
            sort_indices = np.argsort(model_keys, kind="stable")
            candidates = sort_indices[
                np.searchsorted(model_keys[sort_indices], request_keys).clip(
                    max=len(model_keys) - 1
                )
            ]
            is_match = model_keys[candidates] == request_keys
            values[is_match] = model_values[candidates[is_match]]
        return requests.drop_columns("keys").append_column(
            "values", to_binary_array(values, offsets)
        )

    tokens = blocks.select("block", "tokens")
    requests = tokens.mapInArrow(
        build_requests, "shard int, keys binary, length long, block long"
    )
    model_rows = model.table.mapInArrow(reshard_model, _LOOKUP_SCHEMA)
    cogrouped = requests.groupBy("length", "shard").cogroup(
        model_rows.groupBy("length", "shard")
    )
    return stage(
        cogrouped.applyInArrow(
            lookup_values, "shard int, length long, block long, values binary"
        )
    )


def _score(
    documents: DataFrame, model: KneserNeyModel, grams_per_shard: int
) -> DataFrame:
    order = model.order
    vocab_size = model.vocabulary
    root = model.root

    def score_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        word_counts = from_binary_array(block["counts"], np.int64)[0]
        positions = _target_positions(word_counts, order)
        probability, (context_total, backoff_mass) = (
            np.full(len(positions), 1 / vocab_size),
            root,
        )
        for length in range(1, order + 1):
            order_results = lookup_results.filter(
                lookup_results["length"].to_numpy() == length
            ).sort_by("shard")
            inverse_indices = np.unique(_keys(block, length), return_inverse=True)[1]
            values = _decode_values(order_results, length, order)[inverse_indices]
            mass = values[positions, 0] + backoff_mass * probability
            np.divide(mass, context_total, out=probability, where=context_total > 0)
            if length < order:
                context_total, backoff_mass = values[positions - 1, 1:].T
        neg_log_likelihood = segment_sums(
            -np.log(probability), lengths_to_offsets(word_counts + 1), np.float64
        )
        perplexity = pa.array(
            np.exp(neg_log_likelihood / (word_counts + 1)), mask=word_counts == 0
        )
        rows = block["rows"].combine_chunks().flatten()
        return pa.table({"row": rows, "n_words": word_counts, "perplexity": perplexity})

    blocks, num_tokens = _build_token_blocks(
        documents.withColumn("text", text_of("text")), order
    )
    shard_counts = {
        n: (size + num_tokens) // grams_per_shard + 1 for n, size in model.sizes.items()
    }
    lookup_results = _fetch_counts(blocks, model, shard_counts)
    schema = documents.selectExpr("row", "0L as n_words", "0d as perplexity").schema
    cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
    return cogrouped.applyInArrow(score_block, schema.toNullable())


def perplexities(
    documents: DataFrame,
    model: KneserNeyModel,
    text_column: str = "text",
    max_passes: int = 6,
    pass_bytes: int = PASS_BYTES,
    grams_per_shard: int = GRAMS_PER_SHARD,
) -> DataFrame:
    """Return every row with its text column replaced by `n_words` and `perplexity`.

    Perplexity is per word, counting the end token as one more; it is null for a text with no
    words. An out-of-vocabulary word gets a uniform share of the unigram backoff mass.

    The joins shuffle several times the corpus size. They run in up to `max_passes` passes, each
    over a subset of the documents, so only that subset's intermediate data is on disk at a time.
    Fewer passes are faster; the result is the same.
    """
    passthrough_columns = [named(name) for name in documents.drop(text_column).columns]
    # The placeholder keeps the struct from being empty; the real word count replaces it.
    row = struct(*passthrough_columns or [lit(0).alias("n_words")])
    wrapped = documents.select(row.alias("row"), named(text_column).alias("text"))
    num_passes = min(max_passes, _text_bytes(wrapped) // pass_bytes + 1)
    subsets = (
        wrapped.filter(pmod(xxhash64("text"), num_passes) == i)
        for i in range(num_passes)
    )
    scored = [
        stage_result(
            documents.sparkSession, partial(_score, subset, model, grams_per_shard)
        )
        for subset in subsets
    ]
    return unwrap(union_all(scored), "n_words", "perplexity")

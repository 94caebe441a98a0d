"""A toxicity classifier: logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Each document is represented as a set of hashed features: unigrams, bigrams, skip-grams, word stems
and repeated stems. Every feature has its own learning rate, and L1 regularization keeps all but a
few thousand weights at exactly zero, so scoring needs only a small broadcast.

A single model is trained regardless of the shard count. Feature counts are aggregated across all
shards to compute feature values and select candidate features. In each epoch, all shards start
from the same optimizer state, and their updates are summed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, pmod, xxhash64

from chartloom.llm.frames import named, text_of
from chartloom.llm.words import (
    from_binary_array,
    hash_ngrams,
    hash_words,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    iter_slices,
    split_words,
    to_binary_array,
    segment_sums,
)
from chartloom.operators.staging import (
    stage_with_metrics,
    stage_result,
    temporary_stages,
)
from chartloom.session import register_module_by_value

register_module_by_value(__name__)

# Stem by truncation, since inflected forms of a word usually share a prefix.
STEM_LENGTH = 5

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SLICE_BYTES = 1 << 20

# Features are counted in this many hash ranges, each selecting an equal share of the candidates.
# The candidate limit is far above the number of weights L1 retains, but still fits a 16-bit index.
_RANGES = 64
_MAX_CANDIDATES = 1 << 16


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings: 2 ** `bits` buckets, with skip-gram gaps of up to `skips` words."""

    bits: int = 22
    skips: int = 1

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct feature ids as one flat array, with per-text offsets."""
        words = split_words(texts, _SEPARATORS)
        normalized_vocab = pc.utf8_lower(words.vocabulary.cast(pa.string()))
        normalized_vocab = pc.replace_substring_regex(normalized_vocab, r"\p{P}", "")
        word_hashes = hash_words(normalized_vocab)[words.codes]
        stem_hashes = hash_words(
            pc.utf8_slice_codeunits(normalized_vocab, 0, STEM_LENGTH)
        )[words.codes]
        doc_prefixes = parent_indices(words.offsets).astype(np.uint64) << np.uint64(
            self.bits
        )

        def build_feature_keys(
            columns: list[np.ndarray], feature_type: int
        ) -> np.ndarray:
            feature_ids = hash_ngrams(columns, feature_type) >> np.uint64(
                64 - self.bits
            )
            return doc_prefixes[: len(feature_ids)] | feature_ids

        stem_keys = np.sort(build_feature_keys([stem_hashes], 2))
        keys = [
            build_feature_keys([word_hashes], 1),
            stem_keys,
            stem_keys[~run_start_mask(stem_keys)] ^ np.uint64(1),
        ]
        for gap in range(1, self.skips + 2):
            pair_keys = build_feature_keys(
                [word_hashes[:-gap], word_hashes[gap:]], 2 + gap
            )
            keys.append(pair_keys[doc_prefixes[:-gap] == doc_prefixes[gap:]])
        keys = np.sort(np.concatenate(keys)).view(np.int64)
        keys = keys[run_start_mask(keys)]
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << self.bits)
        return (keys & ((1 << self.bits) - 1)).astype(np.int32), offsets


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with per-feature learning rate alpha / (beta + sqrt(sum(gradient ** 2))).

    A feature's value is its log-count ratio between the classes (Wang and Manning, 2012), smoothed
    with `smoothing` neutral pseudo-documents. This lets a few predictive words stand out among
    thousands. Benign words should not cancel out an insult, so features that indicate the clean
    class are scaled by `clean_share`. Toxic examples are rare and are upweighted by `toxic_weight`.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.1
    epochs: int = 6
    smoothing: float = 10.0
    clean_share: float = 0.3
    toxic_weight: float = 8.0

    def _weights(self, z: np.ndarray, n: np.ndarray, l1: float) -> np.ndarray:
        soft_thresholded = np.clip(z, -l1, l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def values(self, counts: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
        """Compute feature values from per-class counts and each class's total feature count."""
        clean_counts, toxic_counts = (
            counts * (class_totals.sum() / class_totals[:, None]) + self.smoothing
        )
        log_ratios = np.log(toxic_counts / clean_counts)
        return np.maximum(log_ratios, -self.clean_share * log_ratios)

    def epoch(
        self,
        examples: Iterable[tuple[np.ndarray, float]],
        feature_values: np.ndarray,
        state: np.ndarray,
    ) -> np.ndarray:
        """Train for one epoch on (features, label) pairs and return the updated state.

        The rows of `state` are the z and n accumulators. The last column is for the intercept.
        """
        z, n = state = state.copy()
        for feature_indices, label in examples:
            indices = np.append(feature_indices, len(feature_values) - 1)
            x = feature_values[indices]
            z_before = z[indices]
            n_before = n[indices]
            weights = self._weights(z_before, n_before, self.l1)
            weights[-1] = self._weights(z_before[-1], n_before[-1], 0)
            error = _sigmoid((weights * x).sum()) - label
            gradient = (1 + (self.toxic_weight - 1) * label) * error * x
            n[indices] = n_after = n_before + gradient * gradient
            sigma = (np.sqrt(n_after) - np.sqrt(n_before)) / self.alpha
            z[indices] = z_before + gradient - sigma * weights
        return state

    def log_odds(self, feature_values: np.ndarray, state: np.ndarray) -> np.ndarray:
        """Return each feature's log-odds contribution for `state`, followed by the intercept."""
        weights = self._weights(*state, self.l1)
        weights[-1] = self._weights(*state[:, -1], 0)
        return weights * feature_values


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: the features with nonzero weights, their weights and the intercept."""

    features: FeatureConfig
    active: np.ndarray
    weights: np.ndarray
    intercept: float


def _select_candidate_features(
    examples: DataFrame, features: FeatureConfig, learner: Ftrl
) -> pa.Table:
    """Return sorted (feature, value) rows for the features with the largest initial gradients.

    As in the strong rules (Tibshirani et al., 2012), all other weights are assumed to stay zero.
    """
    num_ranges = min(_RANGES, 1 << features.bits)
    range_size = (1 << features.bits) // num_ranges

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_ranges, range_size, 2), np.int32)
        for batch in batches:
            is_toxic = batch["label"].to_numpy() >= 0.5
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                feature_ids, offsets = features.of(batch["text"][row_slice])
                np.add.at(
                    counts.ravel(),
                    2 * feature_ids + is_toxic[row_slice][parent_indices(offsets)],
                    np.int32(1),
                )
        class_totals = np.array(
            [counts[..., label].sum() for label in (0, 1)], np.int64
        ).tobytes()
        for range_id, range_counts in enumerate(counts):
            yield pa.record_batch(
                {
                    "range": [range_id],
                    "counts": [range_counts.tobytes()],
                    "sums": [class_totals],
                }
            )

    def select_top_features(group: pa.Table) -> pa.Table:
        counts = (
            from_binary_array(group["counts"], np.int32)[0]
            .reshape(-1, range_size, 2)
            .sum(axis=0)
            .T
        )
        class_totals = (
            from_binary_array(group["sums"], np.int64)[0].reshape(-1, 2).sum(axis=0) + 1
        )
        observed = np.flatnonzero(counts.any(axis=0))
        feature_values = learner.values(counts[:, observed], class_totals)
        gradients = feature_values * np.abs(
            counts[1, observed] / class_totals[1]
            - counts[0, observed] / class_totals[0]
        )
        top_indices = np.argsort(-gradients, kind="stable")[
            : _MAX_CANDIDATES // num_ranges
        ]
        range_start = group["range"][0].as_py() * range_size
        return pa.table(
            {
                "feature": range_start + observed[top_indices],
                "value": feature_values[top_indices],
            }
        )

    counts_df = examples.mapInArrow(
        count_features, "range long, counts binary, sums binary"
    )
    candidates_df = counts_df.groupBy("range").applyInArrow(
        select_top_features, "feature long, value double"
    )
    return candidates_df.toArrow().sort_by("feature")


def _pack_shards(
    examples: DataFrame, features: FeatureConfig, chosen: np.ndarray, shards: int
) -> DataFrame:
    """Pack each shard into one row of `codes` (indices into `chosen`), `offsets` and `labels`."""

    @arrow_udf("binary")
    def encode_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_to_code = np.full(1 << features.bits, -1, np.int32)
        feature_to_code[chosen] = np.arange(len(chosen))
        for texts in batches:
            for row_slice in iter_slices(texts, _SLICE_BYTES):
                feature_ids, offsets = features.of(texts[row_slice])
                codes = feature_to_code[feature_ids]
                is_candidate = codes >= 0
                yield to_binary_array(
                    codes[is_candidate].astype(np.uint16),
                    lengths_to_offsets(segment_sums(is_candidate, offsets)),
                )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("hash")
        arrays = (
            *from_binary_array(shard["codes"], np.uint16),
            shard["label"].to_numpy(),
        )
        return pa.table(
            [[array.tobytes()] for array in arrays], ["codes", "offsets", "labels"]
        )

    return (
        examples.select(
            "shard", "hash", "label", encode_features("text").alias("codes")
        )
        .repartitionById(shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, "codes binary, offsets binary, labels binary")
    )


def _changes(
    packed_df: DataFrame,
    learner: Ftrl,
    feature_values: np.ndarray,
    state: np.ndarray,
    epoch: int,
) -> np.ndarray:
    """Train each shard for one epoch and return the sum of their updates to `state`."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        delta = np.zeros(state.size)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            labels = np.frombuffer(shard["labels"], np.float64)
            offsets = np.frombuffer(shard["offsets"], np.int64)
            feature_indices = np.split(
                np.frombuffer(shard["codes"], np.uint16), offsets[1:-1]
            )
            order = np.random.default_rng(epoch).permutation(len(labels))
            updated_state = learner.epoch(
                ((feature_indices[i], labels[i]) for i in order), feature_values, state
            )
            delta += (updated_state - state).ravel()
        state_indices = np.flatnonzero(delta)
        yield pa.record_batch({"cell": state_indices, "change": delta[state_indices]})

    deltas_df = packed_df.mapInArrow(train_partition, "cell long, change double")
    state_indices, summed_deltas = (
        deltas_df.groupBy("cell").sum("change").toArrow().columns
    )
    # Round to float32 to absorb differences in summation order and keep results reproducible.
    rounded_deltas = summed_deltas.to_numpy().astype(np.float32)
    return np.bincount(state_indices.to_numpy(), rounded_deltas, state.size).reshape(
        state.shape
    )


def train_toxicity(
    labeled_df: DataFrame,
    label_column: str = "toxic",
    text_column: str = "text",
    features: FeatureConfig = FeatureConfig(),
    learner: Ftrl = Ftrl(),
    shard_bytes: int = 32 << 20,
    max_shards: int = 256,
) -> ToxicityModel:
    """Train a classifier on texts labeled 1 (toxic) or 0 (clean), using only text features.

    Texts are deduplicated and hash-partitioned into shards of about `shard_bytes`, with one task
    per shard in each epoch. `max_shards` caps the training sample (8 GiB of text by default), and
    texts in any further shards are dropped.

    Unlabeled rows and other columns are ignored, null texts are treated as empty, and duplicate
    texts count once with their mean label. With no training data, the model flags nothing as toxic.
    """
    label = named(label_column).cast("double")
    deduplicated_df = (
        labeled_df.filter(label.isNotNull())
        .select(text_of(text_column).alias("text"), label.alias("label"))
        .groupBy("text")
        .agg(avg("label").alias("label"), xxhash64("text").alias("hash"))
    )
    with temporary_stages(labeled_df.sparkSession):
        examples, metrics = stage_with_metrics(
            deduplicated_df, size="coalesce(sum(octet_length(text) + 100L), 0)"
        )
        if not metrics["size"]:
            return ToxicityModel(features, np.zeros(0, np.int64), np.zeros(0), -np.inf)
        total_shards = metrics["size"] // shard_bytes + 1
        num_shards = min(total_shards, max_shards)
        examples = examples.withColumn("shard", pmod("hash", total_shards).cast("int"))
        examples = examples.filter(col("shard") < num_shards)

        candidates = _select_candidate_features(
            examples.coalesce(num_shards), features, learner
        )
        candidate_ids = candidates["feature"].to_numpy()
        feature_values = np.append(candidates["value"], 1.0)
        build_shards = partial(
            _pack_shards, examples, features, candidate_ids, num_shards
        )
        packed_df, state = stage_result(
            labeled_df.sparkSession, build_shards
        ), np.zeros((2, len(feature_values)))
        for epoch in range(learner.epochs):
            state = state + _changes(packed_df, learner, feature_values, state, epoch)
    weights = learner.log_odds(feature_values, state)
    active_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features, candidate_ids[active_indices], weights[active_indices], weights[-1]
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add `toxicity`, the predicted probability that the full text is toxic.

    Null or empty texts are scored from the intercept alone. All rows, including duplicates, and all
    columns are preserved, except that an existing `toxicity` is replaced. Empty input returns no rows.
    """
    features = model.features
    intercept = model.intercept
    weights_bc = documents.sparkSession.sparkContext.broadcast(
        (model.active, model.weights)
    )

    @arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << features.bits, np.float32)
        np.put(weights, *weights_bc.value)
        for texts in batches:
            for row_slice in iter_slices(texts, _SLICE_BYTES):
                feature_ids, offsets = features.of(texts[row_slice])
                yield pa.array(
                    _sigmoid(
                        intercept
                        + segment_sums(weights[feature_ids], offsets, np.float64)
                    )
                )

    return documents.withColumn("toxicity", predict_probability(text_of(text_column)))

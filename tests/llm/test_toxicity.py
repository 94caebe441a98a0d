"""Tests for FTRL against the published update rule, and for the classifier on unseen texts."""

import re
from collections import Counter
from math import copysign, exp, log, sqrt
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from chartloom.llm.toxicity import (
    FeatureConfig,
    Ftrl,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import make_df, collect_dicts, values

LABELLED_SCHEMA = "text string, toxic bigint"

# Synthetic insults. The last two differ from the non-toxic phrases only in word order.
TOXIC_PHRASES = ["Grumbler!", "“snarkwit”", "you {} toad", "get lost"]
NON_TOXIC_PHRASES = ["toad {} you", "lost get", "", "grape"]


def generate_labelled_texts(seed, count):
    rng = Random(seed)
    for _ in range(count):
        toxic = int(rng.random() < 0.3)
        phrase = rng.choice(TOXIC_PHRASES if toxic else NON_TOXIC_PHRASES).format(
            rng.randrange(10**6)
        )
        yield f"{generate_text(rng, rng.randint(0, 90))} {phrase} {generate_text(rng, 20)}", toxic


def test_extracts_words_stems_bigrams_and_skip_grams_per_text():
    texts = ["a b c d", "", "A, b; C… d!", "a", "a a a a"]
    features, offsets = FeatureConfig().of(pa.array(texts))
    assert np.diff(offsets).tolist() == [4 + 4 + 3 + 2, 0, 13, 2, 5]
    assert features[:13].tolist() == features[13:26].tolist()


def test_ftrl_matches_per_coordinate_update_rule():
    rng = Random(1)
    num_features = 30
    learner = Ftrl(l1=0.4)
    examples = [np.array(rng.sample(range(num_features), 5)) for _ in range(200)]
    labels = np.array([float(min(features) < 2) for features in examples])
    counts = np.zeros((2, num_features))
    for features, label in zip(examples, labels):
        counts[int(label), features] += 1
    x = np.append(learner.values(counts, counts.sum(axis=1)), 1)
    z = [0] * (num_features + 1)
    n = [0] * (num_features + 1)

    def compute_weight(i):
        l1 = learner.l1 if i < num_features else 0
        denominator = (learner.beta + sqrt(n[i])) / learner.alpha + learner.l2
        return 0 if abs(z[i]) <= l1 else (copysign(l1, z[i]) - z[i]) / denominator

    shuffle = np.random.default_rng(0).permutation
    epoch_orders = shuffle(200), shuffle(200)
    for example_idx in np.concatenate(epoch_orders):
        weights = {i: compute_weight(i) for i in [*examples[example_idx], num_features]}
        error = (
            1 / (1 + exp(-sum(w * x[i] for i, w in weights.items())))
            - labels[example_idx]
        )
        for i, w in weights.items():
            gradient = (
                error * x[i] * (learner.toxic_weight if labels[example_idx] else 1)
            )
            z[i] += (
                gradient - (sqrt(n[i] + gradient**2) - sqrt(n[i])) / learner.alpha * w
            )
            n[i] += gradient**2
    expected = [compute_weight(i) * x[i] for i in range(num_features + 1)]
    state = np.zeros((2, num_features + 1))
    for order in epoch_orders:
        state = learner.epoch([(examples[idx], labels[idx]) for idx in order], x, state)
    assert learner.log_odds(x, state) == pytest.approx(expected, abs=1e-9)
    assert 0 in expected


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 100_000}, {"shard_bytes": 300_000, "max_shards": 2}]
)
def test_sparse_model_classifies_unseen_texts(spark, options):
    train_rows = [
        *generate_labelled_texts(1, 2000),
        *[("copy", 0)] * 900,
        (None, 0),
        ("grumbler", None),
    ]
    model = train_toxicity(
        with_conflicting_columns(make_df(spark, train_rows, LABELLED_SCHEMA)), **options
    )
    assert len(model.active) < 500
    test_rows = [
        *generate_labelled_texts(2, 500),
        (f"{generate_text(Random(3), 50_000)} grumbler snarkwit", 1),
    ]
    rows = collect_dicts(
        score_toxicity(make_df(spark, test_rows, LABELLED_SCHEMA), model)
    )
    misclassified_lengths = [
        len(row["text"]) for row in rows if (row["toxicity"] >= 0.5) != row["toxic"]
    ]
    assert (
        len(misclassified_lengths) <= 10
        and max(misclassified_lengths, default=0) < 1000
    )

    edge_case_df = with_conflicting_columns(
        make_df(spark, [(text,) for text in EDGE_CASE_TEXTS * 2], "text string")
    )
    scores = values(collect_dicts(score_toxicity(edge_case_df, model)), "toxicity")
    assert (
        len(scores) == 2 * len(EDGE_CASE_TEXTS) and 0 < min(scores) <= max(scores) < 0.5
    )


def test_predicts_non_toxic_without_training_data(spark):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    model = train_toxicity(empty_df)
    assert (
        score_toxicity(make_df(spark, [("a", 1)], LABELLED_SCHEMA), model).first()[
            "toxicity"
        ]
        < 1e-9
    )
    assert score_toxicity(empty_df, model).collect() == []


def test_feature_values_are_smoothed_log_count_ratios():
    actual = Ftrl().values(np.array([[0, 30, 9], [5, 0, 3]]), np.array([300, 100]))
    assert actual == pytest.approx([log(30 / 10), 0.3 * log(50 / 10), 0])


def test_training_on_blank_texts_fits_only_intercept(spark):
    model = train_toxicity(
        make_df(spark, [(None, 1), (" ", 1)], LABELLED_SCHEMA), learner=Ftrl(epochs=1)
    )
    assert len(model.active) == 0 and model.intercept > 0


def reference_features(text, bits):
    def hash_feature(state, *words):
        for word in words:
            state = (state + xxhash.xxh3_64_intdigest(word.encode())) % 2**64
            for shift, factor in (
                (30, 0xBF58476D1CE4E5B9),
                (27, 0x94D049BB133111EB),
                (31, 1),
            ):
                state = (state ^ state >> shift) * factor % 2**64
        return state >> 64 - bits

    words = re.findall("[a-z0-9é]+", (text or "").lower())
    stems = Counter(hash_feature(2, word[:5]) for word in words)
    word_pairs = {
        hash_feature(2 + gap, *pair)
        for gap in (1, 2)
        for pair in zip(words, words[gap:])
    }
    repeated_stems = {stem ^ 1 for stem, count in stems.items() if count > 1}
    return (
        {hash_feature(1, word) for word in words}
        | {*stems}
        | repeated_stems
        | word_pairs
    )


def test_scores_equal_sigmoid_of_summed_feature_weights(spark):
    weights = np.random.default_rng(4).normal(0, 0.1, 1 << 12)
    model = ToxicityModel(
        FeatureConfig(bits=12), np.arange(len(weights)), weights, -0.5
    )
    rows = [*generate_labelled_texts(4, 30), (None, 0), ("ÉCOLE, école; écoles!", 0)]
    for row in collect_dicts(
        score_toxicity(make_df(spark, rows, LABELLED_SCHEMA), model)
    ):
        margin = (
            sum(weights[feature] for feature in reference_features(row["text"], 12))
            - 0.5
        )
        assert row["toxicity"] == pytest.approx(1 / (1 + exp(-margin)), abs=1e-6)

"""Test the Kneser-Ney model against textbook formulas, and the quality filter on synthetic noise."""

from collections import Counter, defaultdict
from itertools import groupby
from math import ceil, exp, log, sqrt
from random import Random
from statistics import median

import pytest

from chartloom.llm.kneser_ney import estimate_discounts, perplexities, train_kneser_ney
from chartloom.llm.quality import (
    QualityThreshold,
    classify_quality,
    drop_low_quality,
    assign_fold,
    language_quantiles,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, collect_dicts, values


def extract_ngrams(text, order):
    runs = (run for _, run in groupby(split_words(text)))
    tagged_words = [
        (word, max(repeats, 1)) for run in runs for repeats, word in enumerate(run)
    ]
    tokens = ["<s>"] * (order - 1) + tagged_words + ["</s>"]
    return list(zip(*(tokens[start:] for start in range(order))))


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for length in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = (
                0,
                *estimate_discounts([counts_of_counts[n] for n in (1, 2, 3, 4)]),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        next_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return self.probability(ngram[1:])
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        mass = (
            count
            - discounts[min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        )
        return mass / sum(next_counts.values())

    def perplexity(self, text):
        ngrams = extract_ngrams(text, self.order)
        return exp(-sum(log(self.probability(ngram)) for ngram in ngrams) / len(ngrams))


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts([9, 0, 0, 0])
        == estimate_discounts([99, 1, 9, 1])
        == (0.5, 1, 1.5)
    )


@pytest.mark.parametrize("order, passes", [(1, 1), (2, 3), (4, 1)])
def test_perplexities_match_reference(spark, order, passes):
    rng = Random(order)
    trusted = [
        generate_text(rng, rng.randint(1, 80)) for _ in range(60)
    ] + EDGE_CASE_TEXTS[:6] * 2
    texts = (
        [generate_text(rng, 40) for _ in range(8)]
        + trusted[:2] * 2
        + EDGE_CASE_TEXTS
        + ["bal " * 9]
    )
    reference = ReferenceNgramModel(trusted, order)
    context = extract_ngrams(trusted[0], order)[1][:-1]
    vocab = [*reference.followers[()], "<unknown>"]
    assert sum(
        reference.probability((*context, word)) for word in vocab
    ) == pytest.approx(1)

    model = train_kneser_ney(
        table(spark, enumerate(trusted)), order, grams_per_shard=500
    )
    scored = perplexities(
        table(spark, enumerate(texts)),
        model,
        max_passes=passes,
        pass_bytes=1,
        grams_per_shard=500,
    )
    rows = collect_dicts(scored)
    assert sorted(values(rows, "doc_id")) == list(range(len(texts)))
    for row in rows:
        text = texts[row["doc_id"]]
        expected = (
            pytest.approx(reference.perplexity(text), rel=1e-5)
            if split_words(text)
            else None
        )
        assert (row["n_words"], row["perplexity"]) == (len(split_words(text)), expected)


def test_quantiles_are_computed_per_language(spark):
    rng = Random(1)
    scores_by_lang = {
        "a": [rng.uniform(1, 900) for _ in range(77)],
        None: [5.0, 5.0, 80.0],
    }
    rows = [
        (lang, score)
        for lang, scores in scores_by_lang.items()
        for score in [*scores, None]
    ]
    scored = make_df(spark, rows, "language string, perplexity double")
    actual = collect_dicts(language_quantiles(scored, 0.9))
    assert {row["language"]: row["quantile"] for row in actual} == pytest.approx(
        {
            lang: sorted(scores)[ceil(0.9 * len(scores)) - 1]
            for lang, scores in scores_by_lang.items()
        },
        rel=0.011,
    )


def test_drops_noisy_text_and_keeps_clean_text_in_every_language(spark):
    rng = Random(2)

    def make_clean_text(lang, num_words=120):
        return (
            generate_text(rng, num_words)
            if lang == "rich"
            else " ".join(rng.choices("abc", k=num_words))
        )

    trusted = table(
        spark, [(0, make_clean_text(lang), lang) for lang in ("rich", "poor") * 300]
    )
    clean_rows = [
        (n, make_clean_text(lang), lang) for n, lang in enumerate(("rich", "poor") * 30)
    ]
    clean_rows += [
        clean_rows[0],
        (None, make_clean_text("rich"), None),
        (70, make_clean_text("rich", 30_000), "rich"),
    ]
    noisy_texts = [
        make_clean_text("rich").upper(),
        make_clean_text("rich").replace(" ", "$$ "),
        "bal " * 99,
        None,
        " ",
    ]
    noisy_rows = [(0, text, "rich") for text in noisy_texts] + [
        (None, make_clean_text("rich"), "poor")
    ]
    filtered = drop_low_quality(
        with_conflicting_columns(table(spark, clean_rows + noisy_rows)), trusted
    )
    assert Counter(
        map(tuple, filtered.select("doc_id", "text", "lang").collect())
    ) == Counter(clean_rows)
    assert filtered.columns == with_conflicting_columns(trusted).columns


def test_handles_empty_inputs(spark):
    documents = table(spark, [(1, "a b"), (2, None)])
    empty_df = table(spark, [])
    actual = classify_quality(documents, empty_df).select("doc_id", "kept").collect()
    assert dict(actual) == {1: True, 2: False}
    assert classify_quality(empty_df, empty_df).collect() == []


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 0])
def test_classification_uses_out_of_fold_perplexity(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("chartloom.llm.frames.BROADCAST_BYTES", broadcast_bytes)
    rng, config = Random(3), QualityThreshold()
    rows = [
        (n, generate_text(rng, rng.randint(30, 90)), "xy"[n % 2]) for n in range(150)
    ]
    trusted = rows[:100] + rows[:3]
    corpus = rows[30:] + [(150, "?? !! " * 200, "x"), rows[30]]
    folds = dict(
        table(spark, rows + corpus).select("text", assign_fold("text")).collect()
    )
    models = [
        ReferenceNgramModel(
            [t for _, t, _ in trusted if folds[t] != fold], config.order
        )
        for fold in (0, 1)
    ]
    perplexity_by_text = {
        text: models[fold].perplexity(text) for text, fold in folds.items()
    }

    def build_expected_row(doc_id, text, lang):
        scores = sorted(
            {
                perplexity_by_text[t]
                for _, t, trusted_lang in trusted
                if trusted_lang == lang
            }
        )
        lang_threshold = (
            exp(ceil(100 * log(scores[ceil(config.quantile * len(scores)) - 1])) / 100)
            * config.margin
        )
        threshold = lang_threshold * exp(
            config.noise / sqrt(len(split_words(text)) + 1)
        )
        metrics = (
            pytest.approx(value, rel=1e-5)
            for value in (perplexity_by_text[text], threshold, lang_threshold)
        )
        return doc_id, *metrics, perplexity_by_text[text] <= threshold

    classified = classify_quality(table(spark, corpus), table(spark, trusted), config)
    columns = ("doc_id", "perplexity", "threshold", "language_threshold", "kept")
    actual = sorted(map(tuple, classified.select(*columns).collect()))
    assert actual == [build_expected_row(*row) for row in sorted(corpus)]
    assert [row[0] for row in actual if not row[-1]] == [150]
    trusted_median, unseen_median = (
        median(r[1] for r in actual if (r[0] < 100) == is_trusted)
        for is_trusted in (True, False)
    )
    assert trusted_median == pytest.approx(unseen_median, rel=0.15)


def test_keeps_document_with_perplexity_equal_to_threshold(spark):
    config = QualityThreshold(margin=1.0, noise=0.0)
    row = classify_quality(table(spark, [(1, "a b")]), table(spark, []), config).first()
    assert row["perplexity"] == row["threshold"] == 1 and row["kept"]

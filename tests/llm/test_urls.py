"""Tests for URL rules on known examples, and for the classifier on unseen URLs."""

import re
import struct
from collections import Counter
from math import exp, sqrt
from random import Random

import pytest

from chartloom.llm.queries import URL_RULES, read_table
from chartloom.llm.urls import Rule, apply_rules, classify_urls, train_url_model
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import make_df, collect_dicts

LABELLED_SCHEMA = "url string, label string"

EXAMPLES = {
    None: ("", "", None, None),
    "example.org/es/": ("", "", None, None),
    "://": ("", "", None, None),
    "https://WWW.Example.ORG/es/A?b#c": (
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?to=/es/": ("example.org", "", None, None),
    "x://É.example.com/de/\n://y/": (
        "É.example.com",
        "/de/\n://y/",
        "com/de/",
        "block",
    ),
    "http://com/fr/#/de/": ("com", "/fr/", "com/fr/", "allow"),
    "http://example.net/"
    + "a" * 200_000: ("example.net", "/" + "a" * 200_000, None, None),
}


def generate_labelled_urls(seed, count):
    rng = Random(seed)
    for _ in range(count):
        host, path = generate_text(rng, 2).split()
        yield rng.choice(
            [
                (f"http://{host}.example.net/{path}/{rng.randrange(999)}", "allow"),
                (f"http://news.{host}.example.com/fr/{path}", "allow"),
                (f"http://{host}casino.example.net/{path}", "block"),
                (f"http://{host}.example.com/fr/{path}-jackpot", "block"),
            ]
        )


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = with_conflicting_columns(
        make_df(spark, [(url,) for url in EXAMPLES] * 2, "url string")
    )
    rows = collect_dicts(apply_rules(pages_df, URL_RULES))
    assert len(rows) == 2 * len(EXAMPLES)
    for row in rows:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == EXAMPLES[
            row["url"]
        ]
        assert row["ruling"] == "own"
    with pytest.raises(ValueError, match="maybe"):
        apply_rules(pages_df, [Rule("maybe", "org")])


def test_model_classifies_unseen_urls_when_no_rule_matches(spark):
    train_rows = [*generate_labelled_urls(1, 600), (None, "allow"), ("http://a/", None)]
    model = train_url_model(
        make_df(spark, train_rows, LABELLED_SCHEMA), "label", max_examples=400, steps=12
    )
    classified_df = classify_urls(
        make_df(spark, list(generate_labelled_urls(2, 400)), LABELLED_SCHEMA),
        model,
        URL_RULES,
    )
    rows = collect_dicts(classified_df)
    assert (
        sum((row["block_score"] > 0.5) == (row["label"] == "block") for row in rows)
        >= 392
    )
    for row in rows:
        model_verdict = "block" if row["block_score"] > 0.5 else "allow"
        assert row["verdict"] == ("allow" if "com/fr/" in row["url"] else model_verdict)
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Exchange", plan)


def test_allows_all_urls_without_training_data(spark):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    model = train_url_model(empty_df, "label")
    classified_df = classify_urls(
        make_df(spark, [(url,) for url in EXAMPLES], "url string"), model
    )
    assert {
        (row["block_score"], row["verdict"]) for row in collect_dicts(classified_df)
    } == {(0.5, "allow")}
    assert classify_urls(empty_df, model).collect() == []


def murmur3_32(data, state):
    """Compute Spark's 32-bit MurmurHash3 variant, which mixes each trailing byte as a full word."""

    def rotate_left(value, bits):
        value %= 2**32
        return value << bits | value >> 32 - bits

    for word in struct.unpack("<{}i{}b".format(*divmod(len(data), 4)), data):
        state = (
            rotate_left(state ^ rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        )
    state = (state ^ len(data)) % 2**32
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state


def reference_rule_verdict(url):
    """Return the expected (host, path, rule, verdict) for a URL under `URL_RULES`."""
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = {
        rule.host + rule.path: rule.verdict
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    }
    longest_match = max(matching_rules, key=len, default=None)
    return host, path, longest_match, matching_rules.get(longest_match)


def reference_features(url, num_features):
    """Return a URL's feature values by index. Index `num_features` is the intercept."""
    counts = Counter()
    for component, text in zip((b"host", b"path"), reference_rule_verdict(url)):
        padded = f"^{text}$".encode()
        for n in (3, 4, 5):
            ngrams = [padded[i : i + n] for i in range(len(padded) - n + 1)] or [padded]
            counts.update(
                murmur3_32(ngram, murmur3_32(component, 42)) % num_features
                for ngram in ngrams
            )
    return {feature: n / sqrt(counts.total()) for feature, n in counts.items()} | {
        num_features: 1
    }


def test_weights_minimise_loss_and_scores_match_reference(spark):
    num_features, l2 = 512, 5e-2
    labels_by_url = dict(
        [
            *generate_labelled_urls(3, 40),
            (None, "allow"),
            ("x://É.example/漢?q", "block"),
        ]
    )
    features_by_url = {
        url: reference_features(url, num_features) for url in labels_by_url
    }
    labelled_df = with_conflicting_columns(
        make_df(spark, list(labels_by_url.items()), LABELLED_SCHEMA)
    )
    model = train_url_model(labelled_df, "label", features=num_features, l2=l2)
    weights = [*model.weights, model.intercept]

    def score(url):
        return 1 / (
            1
            + exp(
                -sum(
                    weights[feature] * x for feature, x in features_by_url[url].items()
                )
            )
        )

    errors = {
        url: score(url) - (label == "block") for url, label in labels_by_url.items()
    }
    for feature, weight in enumerate(weights):
        gradient = sum(
            errors[url] * features_by_url[url].get(feature, 0) for url in labels_by_url
        ) / len(labels_by_url)
        assert gradient + l2 * weight == pytest.approx(0, abs=1e-7)
    scores = dict(
        classify_urls(labelled_df, model).select("url", "block_score").collect()
    )
    assert scores == pytest.approx({url: score(url) for url in labels_by_url}, abs=1e-7)


def test_model_agrees_with_rules_on_held_out_pages(spark, samples):
    labelled_df = apply_rules(
        read_table(spark, str(samples / "sf0.1"), "pages").select("url"), URL_RULES
    )
    is_held_out = "pmod(xxhash64(0, host, path), 4) = 0"
    model = train_url_model(labelled_df.filter(f"not {is_held_out}"))
    rows = collect_dicts(
        classify_urls(labelled_df.filter(is_held_out), model, URL_RULES)
    )
    assert all(
        (r["host"], r["path"], r["rule"]) == reference_rule_verdict(r["url"])[:3]
        for r in rows
    )
    confusion_matrix = Counter(
        (r["verdict"], r["block_score"] > 0.5) for r in rows if r["rule"]
    )
    assert confusion_matrix["allow", True] < 0.05 * confusion_matrix["allow", False]
    assert confusion_matrix["block", False] < 0.05 * confusion_matrix["block", True]

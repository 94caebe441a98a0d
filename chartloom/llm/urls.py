"""URL filtering with rules and logistic regression on character n-grams, in pure Spark SQL.

A matching rule takes precedence. Other URLs are classified by a model over the hashed character
n-grams of the host and path, trained on a small labelled table. Rules and weights are embedded in
the query plan as literals, so classification is a single projection.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    concat,
    exp,
    expr,
    from_json,
    lit,
    regexp_extract,
    size,
    sqrt,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from chartloom.llm.descent import minimise
from chartloom.llm.frames import named, text_of, unwrap, wrap
from chartloom.operators.staging import stage_with_count, temporary_stages

ALLOW, BLOCK = "allow", "block"

GRAM_LENGTHS = (3, 4, 5)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = "://([^/?#]*+)([^?#]*+)"


class Rule(NamedTuple):
    """An allow or block rule that matches a host, including subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the text from the first `://` to `/`, `?` or `#`, ASCII-lowercased; empty if none."""
    return translate(regexp_extract(url, _HOST_AND_PATH, 1), _UPPER, _LOWER)


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to `?` or `#`."""
    return regexp_extract(url, _HOST_AND_PATH, 2)


def _parts(url_column: str) -> list[Column]:
    url = text_of(url_column)
    return [extract_host(url).alias("host"), extract_path(url).alias("path")]


def _longest_rule(rules: Sequence[Rule]) -> Column:
    """Return (rule, verdict) for the longest rule matching `host` and `path`. Blocks win ties."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a verdict is {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    ranked = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), *rule), reverse=True
    )
    match_exprs = (
        when(
            concat(lit("."), "host").endswith(f".{host.lower()}")
            & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in ranked
    )
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _hashed_ngram_features(num_features: int) -> Column:
    """Hash the n-grams of `host` and `path`, with boundary markers, into `num_features` buckets.

    N-grams are taken from the UTF-8 bytes, where substring cost does not depend on position.
    """

    def hash_ngrams(column: str, length: int) -> Column:
        starts = f"sequence(1, greatest(length(marked) - {length - 1}, 1))"
        feature = f"pmod(hash('{column}', substring(marked, start, {length})), {num_features})"
        padded = f"array(binary(concat('^', {column}, '$')))"
        return expr(
            f"transform({padded}, marked -> transform({starts}, start -> {feature}))[0]"
        )

    return concat(
        *(hash_ngrams(column, n) for column in ("host", "path") for n in GRAM_LENGTHS)
    )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on hashed n-grams. Summed weights are divided by sqrt(n-gram count)."""

    weights: Sequence[float]
    intercept: float

    def probability(self, features: Column) -> Column:
        """Return the probability that a URL with these features should be blocked."""
        return 1 / (1 + exp(-self.log_odds(features)))

    def log_odds(self, features: Column) -> Column:
        """Return the log odds that a URL with these features should be blocked."""

        def compute_margin(weights: Column, ngrams: Column) -> Column:
            total = aggregate(ngrams, lit(0.0), lambda acc, ngram: acc + weights[ngram])
            return total / sqrt(size(ngrams)) + self.intercept

        # Bind both arrays as lambda arguments so that neither is re-evaluated inside the loop.
        weights_literal = from_json(lit(json.dumps(self.weights)), "array<double>")
        return zip_with(array(weights_literal), array(features), compute_margin)[0]


def _loss_and_gradient(
    examples: DataFrame, model: UrlModel
) -> tuple[float, list[float]]:
    """Return the total log loss and its gradient, with the intercept as the last component."""
    intercept_idx, loss_idx = len(model.weights), -1
    terms = (
        examples.select("*", model.log_odds(col("features")).alias("odds"))
        .selectExpr(
            "1 / (1 + exp(-odds)) - blocked as error",
            "greatest(odds, 0) + log1p(exp(-abs(odds))) - blocked * odds as loss",
            "sqrt(size(features)) as root",
            f"concat(features, array({intercept_idx}, {loss_idx})) as cells",
        )
        .selectExpr("error", "loss", "root", "explode(cells) as cell")
    )
    term = f"case cell when {loss_idx} then loss when {intercept_idx} then error else error / root end"
    sums = dict(terms.groupBy("cell").agg(F.sum(expr(term))).collect())
    return sums[loss_idx], [sums.get(idx, 0.0) for idx in range(intercept_idx + 1)]


def train_url_model(
    labelled_urls: DataFrame,
    verdict_column: str = "verdict",
    url_column: str = "url",
    max_examples: int = 5_000,
    features: int = 1 << 14,
    steps: int = 25,
    l2: float = 1e-4,
) -> UrlModel:
    """Train a model on URLs labelled `allow` or `block`, ignoring rows with any other label.

    Up to `max_examples` distinct (host, path) pairs are sampled by hash. A pair with conflicting
    labels uses its fraction of `block` labels as the target. Each L-BFGS step runs one aggregation
    that returns at most `features` + 2 rows. A null URL has an empty host and path, and other
    columns are ignored. With no training examples, every URL scores 0.5 and is allowed.
    """
    verdict = named(verdict_column)
    sample = (
        labelled_urls.filter(verdict.isin(ALLOW, BLOCK))
        .select(*_parts(url_column), (verdict == BLOCK).cast("double").alias("blocked"))
        .groupBy("host", "path")
        .agg(avg("blocked").alias("blocked"))
        .orderBy(xxhash64("host", "path"), "host", "path")
        .limit(max_examples)
        .select(_hashed_ngram_features(features).alias("features"), "blocked")
    )

    def evaluate_objective(weights):
        model = UrlModel(weights[:-1].tolist(), float(weights[-1]))
        loss, gradient = _loss_and_gradient(examples.coalesce(1), model)
        l2_gradient = count * l2 * weights
        return (loss + l2_gradient @ weights / 2) / count, (
            l2_gradient + gradient
        ) / count

    with temporary_stages(labelled_urls.sparkSession):
        examples, count = stage_with_count(sample)
        if not count:
            return UrlModel([0.0] * features, 0.0)
        weights = minimise(evaluate_objective, features + 1, steps).tolist()
    return UrlModel(weights[:-1], weights[-1])


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], url_column: str = "url"
) -> DataFrame:
    """Add `host`, `path`, and the longest matching `rule` and its `verdict` (null if no match).

    A URL that is null or lacks `://` has an empty host and path. All rows are kept, including
    duplicates, and existing columns with these names are overwritten. Empty input returns no rows.
    """
    matched = wrap(pages, *_parts(url_column)).withColumn(
        "ruling", _longest_rule(rules)
    )
    return unwrap(matched.select("*", "ruling.*"), "host", "path", "rule", "verdict")


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    url_column: str = "url",
) -> DataFrame:
    """Run `apply_rules` and add `block_score`. URLs that match no rule are blocked above 0.5."""
    scored = apply_rules(pages, rules, url_column).withColumn(
        "block_score", model.probability(_hashed_ngram_features(len(model.weights)))
    )
    model_verdict = when(col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))

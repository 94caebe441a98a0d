"""Filter documents by their perplexity under a language model trained on trusted text.

A model gives its training data far lower perplexity than other good text. To avoid this leakage,
texts are hashed into two folds, and each fold is scored by a model trained on the other fold's
trusted texts. Each language's threshold comes from a high quantile of the out-of-fold perplexities
of its trusted texts. The rejection rate therefore depends on how much of the corpus is low quality
and is not fixed in advance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    greatest,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from chartloom.llm.frames import document_key, prepare_join_side, match_documents, named
from chartloom.llm.kneser_ney import perplexities, train_kneser_ney
from chartloom.operators.keyed import lookup_join, union_all
from chartloom.operators.staging import stage, stage_result

# Quantiles are computed over all documents, with log perplexities rounded up to this step.
_ROUNDING_STEP = 0.01

_PASSES_PER_FOLD = 3


@dataclass(frozen=True)
class QualityThreshold:
    """Settings for per-language perplexity thresholds.

    A language's threshold is `margin` times the perplexity `quantile` of its distinct trusted
    texts. With fewer than `min_trusted` such texts, a lenient fallback is used: the maximum of the
    language's own quantile, the quantile across all languages, and its median in the corpus.

    Perplexity is noisy for short documents, so with n words the log perplexity may exceed the log
    threshold by `noise` / sqrt(n + 1). The default is about two standard errors.
    """

    order: int = 2
    quantile: float = 0.9
    margin: float = 1.25
    noise: float = 8.0
    min_trusted: int = 20


def language_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Compute the perplexity quantile per language, as (language, documents, quantile).

    The aggregate stores a count per distinct value, so rounding limits it to a few thousand entries.
    """
    quantile_sql = f"percentile_disc({quantile}) within group (order by ceil(ln(perplexity) / {_ROUNDING_STEP}d))"
    return scored.groupBy("language").agg(
        count("perplexity").alias("documents"),
        exp(expr(quantile_sql) * _ROUNDING_STEP).alias("quantile"),
    )


def _language_thresholds(
    corpus: DataFrame, trusted: DataFrame, config: QualityThreshold
) -> DataFrame:
    pooled = language_quantiles(
        trusted.withColumn("language", lit("")), config.quantile
    ).first()
    medians = language_quantiles(corpus, 0.5).selectExpr(
        "language", "quantile as median"
    )
    fallback = greatest("quantile", "median", lit(pooled and pooled["quantile"]))
    baseline = when(col("documents") >= config.min_trusted, col("quantile")).otherwise(
        fallback
    )
    stats = lookup_join(
        medians, language_quantiles(trusted, config.quantile), ["language"]
    )
    return stats.select(
        "language", (baseline * config.margin).alias("language_threshold")
    )


def assign_fold(text: Column | str) -> Column:
    """Hash a text to fold 0 or 1. Duplicates share a fold, so no model scores its training data."""
    return pmod(xxhash64(lit("fold"), text), 2)


def _score_fold(
    rows: DataFrame, trusted: DataFrame, order: int, fold: int
) -> DataFrame:
    model = train_kneser_ney(trusted.filter(assign_fold("text") != fold), order)
    return perplexities(
        rows.filter(assign_fold("text") == fold), model, max_passes=_PASSES_PER_FOLD
    )


def _evaluate_quality(
    documents: DataFrame,
    trusted: DataFrame,
    config: QualityThreshold,
    id_column: str,
    text_column: str,
    language_column: str,
) -> DataFrame:
    content_columns = [
        named(language_column).alias("language"),
        named(text_column).alias("text"),
    ]
    corpus = documents.select(*document_key(id_column, text_column), *content_columns)
    trusted = trusted.select(*content_columns).withColumn("text_hash", xxhash64("text"))
    spark = documents.sparkSession

    def score_and_classify() -> DataFrame:
        trusted_keys = stage(trusted.select("language", "text_hash").distinct())
        missing_hashes = trusted_keys.select("text_hash").subtract(
            corpus.select("text_hash").distinct()
        )
        trusted_only = stage(
            trusted.join(prepare_join_side(missing_hashes), "text_hash", "left_semi")
        )
        rows = union_all([corpus, trusted_only.withColumn("outside", lit(True))])
        fold_scorers = (
            partial(_score_fold, rows, trusted, config.order, fold) for fold in (0, 1)
        )
        scored = union_all([stage_result(spark, scorer) for scorer in fold_scorers])

        corpus_scores = scored.filter("outside is null").drop("outside")
        by_text = scored.groupBy("text_hash").agg(
            F.min("perplexity").alias("perplexity")
        )
        thresholds = stage(
            _language_thresholds(
                corpus_scores, stage(trusted_keys.join(by_text, "text_hash")), config
            )
        )
        length_factor = exp(config.noise / sqrt(col("n_words") + 1))
        return (
            lookup_join(corpus_scores, thresholds, ["language"])
            .withColumn("threshold", col("language_threshold") * length_factor)
            .withColumn("kept", expr("(perplexity <= threshold) is true"))
        )

    return stage_result(spark, score_and_classify)


def classify_quality(
    documents: DataFrame,
    trusted: DataFrame,
    config: QualityThreshold = QualityThreshold(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return each row's id, language, `n_words`, `perplexity`, `threshold` and `kept` flag.

    `threshold` is the row's `language_threshold`, relaxed for short texts. A row is kept if its
    perplexity is less than or equal to `threshold`.

    `trusted` must have the text and language columns, and may overlap with `documents`. Null is
    treated as its own language. Texts that are null or have no words get no perplexity and are
    rejected; long texts are never truncated. Duplicate rows are each scored, other columns are
    ignored, and empty input returns no rows. Without trusted text, every text with words is kept.
    """
    return _evaluate_quality(
        documents, trusted, config, id_column, text_column, language_column
    ).select(
        col("id").alias(id_column),
        col("language").alias(language_column),
        *("n_words", "perplexity", "threshold", "kept", "language_threshold"),
    )


def drop_low_quality(
    documents: DataFrame,
    trusted: DataFrame,
    config: QualityThreshold = QualityThreshold(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return the rows of `documents` that pass `classify_quality`, unchanged."""
    classified = _evaluate_quality(
        documents, trusted, config, id_column, text_column, language_column
    )
    return match_documents(
        documents, classified.filter("not kept"), "left_anti", id_column, text_column
    )

"""Queries that run the corpus operators on a data directory, called as `query(spark, data_dir)`.

The directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality, toxic), `embeddings` (vec_id, embedding, label) and `pages` (page_id,
url). Tokenizer files are loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR
environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    pmod,
    xxhash64,
)

from chartloom.llm.divergence import SourceAudit
from chartloom.llm.embeddings import embedding_groups
from chartloom.llm.frames import join_for_reuse, prepare_join_side
from chartloom.llm.manifest import ManifestLayout, Manifest, build_manifest
from chartloom.llm.mixing import mix_sources, text_measures
from chartloom.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from chartloom.llm.packing import chunk_documents, pack_pieces
from chartloom.llm.quality import classify_quality
from chartloom.llm.sharding import HashRing, assign_shards
from chartloom.llm.token_files import read_token_files, write_token_files
from chartloom.llm.tokens import count_tokens
from chartloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from chartloom.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from chartloom.operators.ordering import number_rows
from chartloom.operators.staging import repartition_small_input, stage, stage_with_count
from chartloom.session import new_scratch_path

CONTEXT_LIMIT = 4_096
SEQUENCE_LENGTH = 1_024
END_TOKEN = 2
TOXICITY_THRESHOLD = 0.5

# Keep the labelled ids small enough to broadcast, so toxicity training never shuffles the corpus.
MAX_TOXICITY_LABELS = 500_000

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

DOCUMENT_LAYOUT = ManifestLayout(
    ("doc_id", "source", "lang", "n_chars", "text"), "doc_id", "lang"
)

# DuckDB SQL equivalent of `source_divergence`.
SOURCE_DIVERGENCE_SQL = r"""
with texts as (
    select row_number() over () as place,
           coalesce(lang, '') as lang, coalesce(source, '') as source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') as text
    from documents),
words as (
    select place, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from texts),
sources as (select distinct lang, source from texts),
kept as (
    select lang, term, count(*) as n from words group by all having count(distinct place) >= 30),
counts as (select lang, source, term, count(*) as n from words group by all),
shares as (
    select lang, source, term, counts.n,
           1 + 1000000000::hugeint * (coalesce(counts.n, 0) + 5)
               // sum(coalesce(counts.n, 0) + 5) over own as p,
           1 + 1000000000::hugeint * (kept.n + 5) // sum(kept.n + 5) over own as q
    from sources join kept using (lang) left join counts using (lang, source, term)
    window own as (partition by lang, source)),
distances as (
    select lang, a.source, b.source as item, sum(abs(a.p - b.p)) as value
    from shares a join shares b using (lang, term) group by all),
pairs as (
    select lang, a.source, b.source as item
    from sources a join sources b using (lang) where a.source != b.source),
parts as (
    select lang, source, 'pair' as part, item, coalesce(value, 0) as value
    from pairs left join distances using (lang, source, item)
    union all
    select lang, source, 'term', term, p - q from shares where n > 0 and p > q)
select lang, source, part, item, value::bigint as value,
       (row_number() over (partition by lang, source, part order by value desc, item))::int as rank
from parts
qualify part = 'pair' or rank <= 50
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _text_as_utf8() -> Column:
    return coalesce("text", lit("")).cast("binary")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents with at least one positive quality label and no negative ones."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    trusted_ids = labels.agg(F.min("quality").alias("quality")).filter("quality = 1")
    return join_for_reuse(documents, trusted_ids.select("doc_id"), "doc_id")


def toxicity_examples(
    spark: SparkSession,
    data_dir: str,
    usable: Column,
    max_labels: int = MAX_TOXICITY_LABELS,
) -> DataFrame:
    """Return (doc_id, text, toxic) for documents with labels that match the `usable` predicate.

    If there are more than `max_labels` labelled ids, downsample by hash to roughly that many.
    """
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(usable)
        .dropna(subset=["doc_id", "toxic"])
    )
    labels = labels.groupBy("doc_id").agg(avg("toxic").alias("toxic"))
    sampled = labels.filter(
        pmod(xxhash64("doc_id"), max(labels.count(), 1)) < max_labels
    )
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return documents.join(prepare_join_side(sampled), "doc_id")


def toxicity_model(
    spark: SparkSession,
    data_dir: str,
    usable: Column,
    max_labels: int = MAX_TOXICITY_LABELS,
) -> ToxicityModel:
    """Train a toxicity model on the `toxicity_examples` from `data_dir`."""
    return train_toxicity(toxicity_examples(spark, data_dir, usable, max_labels))


def round_robin_weights(documents: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources in code-point order, nulls last."""
    sources, num_sources = stage_with_count(documents.select("source").distinct())
    ranked = number_rows(
        sources, [asc_nulls_last("source")], "rank", 0, at_most=num_sources
    )
    weight = lit(list(SOURCE_WEIGHTS))[(col("rank") % len(SOURCE_WEIGHTS)).cast("int")]
    return ranked.select("source", weight.alias("weight"))


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with byte-level BPE into chunks that fit a training sequence."""
    tokenizer = _tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return chunk_documents(
        repartition_small_input(documents), tokenizer, SEQUENCE_LENGTH, END_TOKEN
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, flagging those over the context limit."""
    documents = repartition_small_input(read_table(spark, data_dir, "documents"))
    return count_tokens(
        documents, _tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    ).select(
        "doc_id",
        length(_text_as_utf8()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
        "n_whole_tokens",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix 1.5 times the size of the corpus."""
    doc_metrics = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        xxhash64("text").alias("text_hash"),
        text_measures().alias("measures"),
    )
    doc_metrics = stage(doc_metrics)
    mixed = mix_sources(
        doc_metrics,
        round_robin_weights(doc_metrics),
        size=col("measures.size"),
        quality=col("measures.quality"),
        total_share=MIX_SHARE,
        max_epochs=MAX_EPOCHS,
        identity=("doc_id", "text_hash"),
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats as taken",
        "source",
        "repeats",
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, with shard row counts differing by at most one.

    Under this balancing policy (`law` = "rows"), a row's shard depends on the other rows, so
    `grown_shard` is null.
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(_text_as_utf8()).cast("long") + 1).alias("size"),
        crc32(_text_as_utf8()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    sharded = assign_shards(stage(documents), HashRing(shards))
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted documents, and `kept` flag."""
    documents = read_table(spark, data_dir, "documents")
    return classify_quality(
        repartition_small_input(documents), trusted_documents(spark, data_dir)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors with cosine similarity >= 0.98, marking the first as `kept`."""
    groups = embedding_groups(read_table(spark, data_dir, "embeddings"), threshold=0.98)
    return groups.withColumn("kept", expr("vec_id <=> component_id"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word bigram Jaccard similarity >= 0.8, marking the first as `kept`."""
    documents = repartition_small_input(read_table(spark, data_dir, "documents"))
    groups = near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=2, threshold=0.8)
    )
    return groups.withColumn("kept", expr("doc_id <=> component_id"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked, training the model on URLs labelled by `URL_RULES`."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = train_url_model(apply_rules(pages, URL_RULES))
    return classify_urls(pages, model, URL_RULES).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = toxicity_model(spark, data_dir, ~held_out)
    return score_toxicity(
        repartition_small_input(read_table(spark, data_dir, "documents")), model
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a token checksum."""
    chunks = training_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source distances and each source's 50 most distinctive terms, by language."""
    audit = SourceAudit(
        repartition_small_input(read_table(spark, data_dir, "documents"))
    )
    pairs = audit.distances().selectExpr(
        "lang", "source", "'pair'", "other", "distance", "rank"
    )
    terms = audit.typical_terms().selectExpr(
        "lang", "source", "'term'", "term", "excess", "rank"
    )
    return pairs.union(terms).toDF("lang", "source", "part", "item", "value", "rank")


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to token files, then read back each one's location with a checksum."""
    tokenizer = _tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer, END_TOKEN
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def document_manifest(spark: SparkSession, data_dir: str) -> Manifest:
    """Build a Merkle manifest of the documents in `data_dir`, with one subtree per language."""
    return build_manifest(read_table(spark, data_dir, "documents"), DOCUMENT_LAYOUT)

"""Pipeline that turns raw documents into packed training sequences.

Each stage has the signature `stage(spark, docs, sf_dir)` and processes all rows of `docs`. The
`sf_dir` directory supplies labelled training documents for the two classifiers. All stages but the
last return rows of `docs` unchanged, preserving any extra columns. Empty input gives empty output.

    spark-submit corpus_pipeline.py --input FOLDER --output FOLDER
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chartloom.llm import queries
from chartloom.llm.frames import unwrap, wrap
from chartloom.llm.mixing import mix_sources, repeat_rows, text_measures
from chartloom.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from chartloom.llm.packing import pack_pieces
from chartloom.llm.quality import drop_low_quality
from chartloom.llm.runs import write_stages
from chartloom.llm.toxicity import score_toxicity
from chartloom.operators.staging import repartition_small_input, stage_result
from chartloom.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity for their language, and those without words."""
    return drop_low_quality(
        repartition_small_input(docs), queries.trusted_documents(spark, sf_dir)
    )


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely toxic. Null text is scored as an empty string."""
    model = queries.toxicity_model(spark, sf_dir, usable=lit(True))
    scored = score_toxicity(wrap(docs, col("text")), model)
    return unwrap(scored.filter(col("toxicity") < queries.TOXICITY_THRESHOLD))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row 0, 1 or 2 times. Null counts as a source."""
    docs_with_metrics = wrap(
        docs, *map(col, ("doc_id", "text", "source")), text_measures().alias("of")
    )
    mixed = mix_sources(
        docs_with_metrics,
        queries.round_robin_weights(docs),
        size=col("of.size"),
        quality=col("of.quality"),
        total_share=queries.MIX_SHARE,
        max_epochs=queries.MAX_EPOCHS,
    )
    return unwrap(repeat_rows(mixed))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents, returning one row per chunk with its token ids, sequence and offset.

    Each copy of a document is packed separately under its own `epoch`, never with another copy.
    `chartloom.llm.packing.assemble_sequences` converts the result to one row per sequence.
    """
    return pack_pieces(
        queries.training_pieces(docs), queries.SEQUENCE_LENGTH, epochs=True
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each as Parquet."""

    def run_stages() -> DataFrame:
        docs = queries.read_table(spark, sf_dir, "documents")
        for _, stage_fn in STAGES[:-1]:
            docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return stage_result(spark, run_stages)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Keep every stage under --output, and print the last one's folder. A rerun resumes."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a run to resume"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session(name="corpus pipeline")
    print(write_stages(spark, STAGES, args.input, args.output))


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chartloom").setLevel(logging.INFO)
    main()

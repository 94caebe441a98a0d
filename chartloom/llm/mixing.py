"""Mix sources to target weights using weighted sampling without replacement.

Each source is first repeated for as many complete epochs as fit into its target. To fill the
remaining budget, each document gets an exponential random key divided by its quality weight
(Efraimidis and Spirakis, 2006). Documents are selected in key order until their cumulative size
reaches the budget.

Only keys and sizes are sorted, in range partitions, so a skewed source is spread over many tasks.
The result is one cutoff key per source; the documents themselves are never sorted.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    greatest,
    least,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from chartloom.llm.frames import prepare_join_side, named, text_of, unwrap, wrap
from chartloom.llm.words import (
    WHITESPACE,
    byte_class_mask,
    from_binary_array,
    iter_slices,
    segment_sums,
    word_start_mask,
)
from chartloom.operators.keyed import lookup_join
from chartloom.operators.ordering import running_total
from chartloom.operators.staging import stage, stage_result
from chartloom.session import register_module_by_value

register_module_by_value(__name__)


def text_measures(text_column: str = "text") -> Column:
    """Return a struct of `size` (word count, split on ASCII whitespace) and a heuristic `quality`.

    Quality is words / (words + ASCII punctuation characters): near 1 for prose, low for markup and
    symbol spam. It is a fallback for corpora with no better score. Null or empty text gives (0, 1).
    """

    @arrow_udf("size long, quality double")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_slices(texts):
                data, offsets = from_binary_array(texts[chunk])
                word_counts = segment_sums(
                    word_start_mask(~byte_class_mask(data, WHITESPACE), offsets),
                    offsets,
                )
                punctuation_counts = segment_sums(
                    byte_class_mask(data, string.punctuation.encode()), offsets
                )
                quality = np.maximum(word_counts, 1) / np.maximum(
                    word_counts + punctuation_counts, 1
                )
                yield pa.StructArray.from_arrays(
                    [word_counts, quality], ["size", "quality"]
                )

    return measure(text_of(text_column))


def _positive_or_zero(value: Column) -> Column:
    """Return the value if it is finite and positive, otherwise 0."""
    return when((value > 0) & (value < float("inf")), value).otherwise(0)


def source_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add a `target` size to each (source, source_size, weight) row.

    A budget of `total_share` times the total size is allocated by weight. Each target is capped at
    `max_epochs` times the source's size, and the excess is redistributed until none exceeds its cap.
    """
    sources = stage(sources)
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        total_size, capped_size, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (total_share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else 0
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def _build_sampling_plan(
    keyed: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, target, number of complete `epochs` and inclusive cutoff key."""
    keyed = stage(keyed.groupBy("source", "key").agg(F.sum("size").alias("size")))
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = lookup_join(sizes, weights, ["source"]).fillna({"weight": 0.0})
    budgets = (
        source_targets(weighted, total_share, max_epochs)
        .selectExpr(
            "*", "coalesce(floor(try_divide(target, source_size)), 0) as epochs"
        )
        .selectExpr("*", "target - epochs * source_size as budget")
    )
    running_sizes = running_total(keyed, ["source"], ["key"], "size", "running_size")
    cutoffs = (
        lookup_join(
            running_sizes, budgets.select("source", "budget"), ["source"], "inner"
        )
        .filter("running_size - size / 2 < budget")
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    return lookup_join(budgets, cutoffs, ["source"]).drop("weight", "budget")


def mix_sources(
    documents: DataFrame,
    source_weights: DataFrame,
    size: Column,
    quality: Column,
    total_share: float = 1.0,
    max_epochs: float = 4.0,
    source_column: str = "source",
    identity: tuple[str, ...] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, `target` and `repeats` (how often the row appears in the mix).

    `source_weights` has two columns, a source and its weight. Null is treated as a regular source,
    and a source without a positive weight is not sampled. See `source_targets` for the targets.
    Documents are never split, so a source deviates from its target by at most half a document.

    `size` can be in any unit, such as tokens; null counts as 0. Rows without a positive `quality`
    are sampled last. The random draw depends only on `seed` and the `identity` columns, so it is
    deterministic, and rows with equal identity and quality are sampled together as one document.
    """
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), *map(named, identity)), 12)
    keyed = wrap(
        documents,
        named(source_column).alias("source"),
        size.cast("long").alias("size"),
        quality.cast("double").alias("quality"),
        (-log((hash_bits + 0.5) / 2.0**52)).alias("draw"),
    ).select(
        "row",
        "source",
        _positive_or_zero(col("size")).alias("size"),
        (col("draw") / greatest(_positive_or_zero(col("quality")), lit(1e-100))).alias(
            "key"
        ),
    )
    weight = _positive_or_zero(col("weight").cast("double"))
    weights = source_weights.toDF("source", "weight").groupBy("source")
    weights = weights.agg(F.max(weight).alias("weight"))
    plan = stage_result(
        documents.sparkSession,
        lambda: _build_sampling_plan(keyed, weights, total_share, max_epochs),
    )
    with_plan = lookup_join(keyed, prepare_join_side(plan), ["source"], "inner")
    with_plan = with_plan.withColumn(
        "repeats", expr("epochs + if(key <= last_key, 1, 0)")
    )
    return unwrap(with_plan, "size", "source_size", "target", "repeats")


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Explode each row from `mix_sources` into `repeats` copies, each with a zero-based `epoch`."""
    epochs = expr("explode(sequence(0, repeats - 1))")
    return mixed.filter("repeats > 0").withColumn("epoch", epochs)

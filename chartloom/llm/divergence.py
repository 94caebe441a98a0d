"""Term distribution divergence between the sources of each language, in exact integer arithmetic.

A *group* is a (language, source) pair. A language's vocabulary is the V terms that meet the minimum
document frequency. In a group with N occurrences of vocabulary terms, a term that occurs `count`
times has the fixed-point *smoothed probability*

    1 + floor(10 ** 9 * (count + smoothing) / (N + smoothing * V)).

The texts are scanned once, and that pass emits only counts. Term ids are assigned by descending
frequency, so similar counts are adjacent. Each group's counts form a segment tree over those ids
(see `count_trees`). The trees are split at a fixed height into spans of term ids, and a task
processes one span for two tiles of sources. This prevents a huge vocabulary or a skewed source
from overloading a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from chartloom.llm.count_trees import CountForest
from chartloom.llm.frames import prepare_join_side, text_of
from chartloom.llm.words import (
    from_list_array,
    parent_indices,
    run_offsets,
    run_start_mask,
    iter_slices,
    split_words,
)
from chartloom.operators.keyed import lookup_join
from chartloom.operators.ordering import running_total
from chartloom.operators.staging import stage, stage_result
from chartloom.session import register_module_by_value, get_parallelism

register_module_by_value(__name__)

# Every non-letter ASCII character is a term separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())

# A task buffers this many rows of counts before it pre-aggregates and emits them.
MAX_BUFFERED_ROWS = 1_000_000

_GROUP = ["lang", "source"]
_KEY = [*_GROUP, "term"]
_SUM_COLUMNS = ["count", "documents"]


def smoothed_probabilities(counts: np.ndarray, mass: int, smoothing: int) -> np.ndarray:
    """Convert counts to fixed-point smoothed probabilities, where `mass` is N + smoothing * V.

    The division is done three digits at a time, so it is exact up to a mass of 9 * 10 ** 15.
    """
    quotient, remainder = 0, counts + smoothing
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1_000, max(mass, 1))
        quotient = quotient * 1_000 + digits
    return quotient + 1


def _count_slice(batch: pa.RecordBatch) -> pa.Table:
    """Count term and document frequencies per group, adding an empty-term row for every group."""
    lang_ids, source_ids = (
        batch[name].dictionary_encode().indices.to_numpy() for name in _GROUP
    )
    group_ids = lang_ids.astype(np.int64) * len(batch) + source_ids
    _, first_rows, group_ids = np.unique(
        group_ids, return_index=True, return_inverse=True
    )
    words = split_words(pc.ascii_lower(batch["text"]), SEPARATORS)
    terms = pa.concat_arrays([words.vocabulary, pa.array([b""])]).cast(pa.string())

    doc_indices = parent_indices(words.offsets)
    sorted_keys = np.sort(
        (group_ids[doc_indices] * len(terms) + words.codes) * len(batch) + doc_indices
    )
    bounds = run_offsets(sorted_keys // len(batch))
    group_indices, term_indices = np.divmod(
        sorted_keys[bounds[:-1]] // len(batch), len(terms)
    )
    doc_frequencies = np.diff(
        np.append(0, np.cumsum(run_start_mask(sorted_keys)))[bounds]
    )

    zeros = np.zeros(len(first_rows), np.int64)
    columns = [
        *batch.select(_GROUP)
        .take(np.append(first_rows[group_indices], first_rows))
        .columns,
        terms.take(np.append(term_indices, zeros + len(terms) - 1)),
        np.append(np.diff(bounds), zeros),
        np.append(doc_frequencies, zeros),
    ]
    return pa.table(columns, _KEY + _SUM_COLUMNS)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by(_KEY, use_threads=False)
        sums = grouped.aggregate(
            [(name, "sum") for name in _SUM_COLUMNS]
        ).rename_columns(_KEY + _SUM_COLUMNS)
        return sums.to_batches(max_chunksize=100_000)

    buffer = []
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            buffer.append(_count_slice(batch[row_slice]))
            if sum(map(len, buffer)) >= MAX_BUFFERED_ROWS:
                yield from aggregate_counts(buffer)
                buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def _compute_tile_distances(
    tile_pair: pa.Table, height: int, smoothing: int
) -> pa.Table:
    """Compute the partial distance over one span of term ids for each source pair in two tiles."""
    leaves, offsets = from_list_array(tile_pair["leaves"])
    forest = CountForest(
        len(tile_pair),
        height,
        parent_indices(offsets),
        leaves,
        from_list_array(tile_pair["counts"])[0],
    )
    masses = tile_pair["mass"].to_pylist()
    tile_ids = tile_pair["home"].to_pylist()
    is_same_tile = tile_pair["low"][0] == tile_pair["high"][0]
    num_padding_leaves = 2**height - tile_pair["terms"][0].as_py()
    zero = np.zeros(1, np.int64)

    def compute_abs_diff(
        left: int, right: int, left_counts: np.ndarray, right_counts: np.ndarray
    ) -> np.ndarray:
        return abs(
            smoothed_probabilities(left_counts, masses[left], smoothing)
            - smoothed_probabilities(right_counts, masses[right], smoothing)
        )

    results = []
    for left, right in combinations(range(len(tile_pair)), 2):
        if is_same_tile or tile_ids[left] != tile_ids[right]:
            cost_fn = partial(compute_abs_diff, left, right)
            padding_cost = num_padding_leaves * int(cost_fn(zero, zero)[0])
            results.append(
                (left, right, forest.total(left, right, cost_fn) - padding_cost)
            )
    left, right, distance = np.array(results, np.int64).reshape(-1, 3).T.copy()
    key_columns = [
        tile_pair["lang"].take(left),
        tile_pair["source"].take(left),
        tile_pair["source"].take(right),
    ]
    return pa.table([*key_columns, distance], [*_GROUP, "other", "distance"])


class SourceAudit:
    """Reports comparing the sources of a corpus, derived from term counts computed once.

    A term is a run of letters and non-ASCII characters, with A-Z lower-cased. It is in a language's
    vocabulary if it occurs in at least `min_documents` of that language's rows, counting
    duplicates. A null text, language or source is treated as an empty string. Groups without terms
    are retained, and an empty table has no groups. Texts are never truncated, and other columns are
    ignored.

    A task holds at most 2 ** `span_height` counts for each of 2 * `sources_per_tile` sources.
    Neither limit affects the results.
    """

    def __init__(
        self,
        documents: DataFrame,
        min_documents: int = 30,
        smoothing: int = 5,
        text_column: str = "text",
        lang_column: str = "lang",
        source_column: str = "source",
        span_height: int = 13,
        sources_per_tile: int = 64,
    ):
        if smoothing < 1:
            raise ValueError(
                "smoothing must be 1 or more, so that a group needs no terms"
            )
        self._smoothing = smoothing
        self._height = span_height
        self._tile = sources_per_tile
        texts = documents.select(
            *map(text_of, (lang_column, source_column, text_column))
        )
        partial_counts = texts.toDF(*_GROUP, "text").mapInArrow(
            _count_terms,
            "lang string, source string, term string, count long, documents long",
        )
        sum_exprs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
        counts = stage_result(
            documents.sparkSession,
            lambda: partial_counts.groupBy(*_KEY).agg(*sum_exprs),
        )

        term_totals = (
            counts.filter("term != ''").groupBy("lang", "term").agg(*sum_exprs)
        )
        frequent_terms = stage(term_totals.filter(col("documents") >= min_documents))
        sort_keys = [desc("count"), "term"]
        vocabulary = running_total(
            frequent_terms, ["lang"], sort_keys, lit(1), "number"
        ).selectExpr("lang", "term", "number - 1 as term_id", "count as lang_count")
        self._counts = stage(
            counts.drop("documents").join(
                prepare_join_side(vocabulary), ["lang", "term"]
            )
        )
        self._groups = prepare_join_side(
            self._measure(counts.filter("term = ''").select(*_GROUP), frequent_terms)
        )

    def _measure(self, groups: DataFrame, frequent_terms: DataFrame) -> DataFrame:
        """Add `vocabulary` (V) and the group and language probability denominators to each group."""
        lang_totals = frequent_terms.groupBy("lang").agg(
            count("term").alias("vocabulary"), F.sum("count").alias("lang_total")
        )
        group_totals = self._counts.groupBy(*_GROUP).agg(F.sum("count").alias("total"))
        group_stats = lookup_join(
            groups.join(group_totals, _GROUP, "left"), lang_totals, ["lang"]
        ).fillna(0)
        return group_stats.selectExpr(
            *_GROUP,
            "vocabulary",
            f"total + {self._smoothing} * vocabulary as mass",
            f"lang_total + {self._smoothing} * vocabulary as lang_mass",
        )

    def distances(self) -> DataFrame:
        """Return (lang, source, other, distance, rank) for each ordered source pair in a language.

        The distance is the L1 distance between smoothed term probabilities, or 0 if the vocabulary
        is empty. Rank 1 is the farthest source; ties are broken by `other` in UTF-8 byte order.
        """
        span_size = 2**self._height
        subtrees = (
            self._counts.groupBy(*_GROUP, expr(f"term_id div {span_size} as span"))
            .agg(
                expr(
                    f"collect_list(struct(term_id % {span_size} as leaf, count)) as held"
                )
            )
            .selectExpr(*_GROUP, "span", "held.leaf as leaves", "held.count as counts")
        )
        spans = self._groups.selectExpr(
            "*",
            f"(row_number() over (partition by lang order by source) - 1) div {self._tile} as home",
            f"(count(1) over (partition by lang) - 1) div {self._tile} as last_tile",
        ).selectExpr(
            "*", f"explode(sequence(0L, (vocabulary - 1) div {span_size})) as span"
        )
        replicated = spans.join(
            subtrees.hint("merge"), [*_GROUP, "span"], "left"
        ).selectExpr(
            *_GROUP,
            "span",
            "mass",
            "home",
            f"least(vocabulary - span * {span_size}, {span_size}) as terms",
            "coalesce(leaves, array()) as leaves",
            "coalesce(counts, array()) as counts",
            "explode(sequence(0L, last_tile)) as met",
        )
        tile_pair_key = ["lang", "span", "low", "high"]
        height = self._height
        smoothing = self._smoothing
        partial_distances = (
            replicated.selectExpr(
                "*", "least(home, met) as low", "greatest(home, met) as high"
            )
            .repartition(get_parallelism(replicated.sparkSession), *tile_pair_key)
            .groupBy(*tile_pair_key)
            .applyInArrow(
                lambda tile_pair: _compute_tile_distances(tile_pair, height, smoothing),
                "lang string, source string, other string, distance long",
            )
        )
        symmetric = partial_distances.selectExpr(
            "lang",
            "stack(2, source, other, other, source) as (source, other)",
            "distance",
        )
        totals = symmetric.groupBy(*_GROUP, "other").agg(
            F.sum("distance").alias("distance")
        )
        return _with_rank(totals, "distance", "other")

    def typical_terms(self, top_k: int = 50) -> DataFrame:
        """Return (lang, source, term, excess, rank) for each group's most overrepresented terms.

        These are the group's `top_k` vocabulary terms whose smoothed probability most exceeds the
        language's. Ties are broken by term in UTF-8 byte order. Each task emits only its local
        top terms.
        """

        def build_probability_sql(count_column: str, mass_column: str) -> str:
            return f"(cast({count_column} + {self._smoothing} as decimal(20)) * 1000000000 div {mass_column})"

        excess_sql = f"{build_probability_sql('count', 'mass')} - {build_probability_sql('lang_count', 'lang_mass')} as excess"
        scored_terms = self._counts.join(self._groups, _GROUP).selectExpr(
            *_KEY, excess_sql
        )
        return _with_rank(scored_terms.filter("excess > 0"), "excess", "term").filter(
            col("rank") <= top_k
        )


def _with_rank(df: DataFrame, score_column: str, tiebreak_column: str) -> DataFrame:
    window_spec = (
        f"partition by lang, source order by {score_column} desc, {tiebreak_column}"
    )
    return df.selectExpr("*", f"row_number() over ({window_spec}) as rank")

"""Find similar long texts by bucketing on pairs of shared q-grams.

Two texts with M matching and D unmatched characters match in at most D + 1 segments, so at least
M - (q - 1)(D + 1) of their q-grams align (Ukkonen, 1992). Almost any two long texts share one
q-gram, so buckets are keyed on two. Q-grams are hashed into fewer classes than the number that must
align, so two aligned q-grams fall in the same class and appear in the same order in both texts.
Because more q-grams align than this requires, prefix filtering can drop each text's most frequent
q-grams (Chaudhuri, Ganti and Kaushik, 2006).

The bucket join emits a pair only if both q-grams are at compatible positions and the texts have
similar character frequencies. These filters cost a few bit operations, so chance collisions are
rarely shuffled. A count filter on all shared q-grams then rejects the rest.
"""

from __future__ import annotations

from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from chartloom.operators.buckets import LONG_TEXT_THRESHOLD, join_on_buckets
from chartloom.operators.keyed import lookup_join
from chartloom.operators.search import Search
from chartloom.operators.staging import stage_with_count, stage_with_metrics
from chartloom.session import get_parallelism

# Q-grams are ranked by the frequency of their hash modulo this value, to keep the rank table small.
_RARITY_SLOTS = 8_192

# Indexed texts whose lengths are within this factor form a level and use the same class count.
_LENGTH_LEVEL_BASE = 1.5

# Class count as a fraction of the q-grams that must align. A text may drop the remaining fraction.
_CLASS_SHARE = 0.75

# Characters are hashed into 32 bins. Each of these columns packs eight one-byte bin counters.
_COUNTER_COLUMNS = [f"tally_{index}" for index in range(4)]

_BYTES_PER_KEY = 132


def _min_shared_qgram_rate(search: Search, q: int) -> float:
    """Return the minimum aligned q-grams per character of either text, ignoring the q - 1 offset."""
    threshold = search.threshold - 1e-9
    return (threshold - 2 * (q - 1) * (1 - threshold)) / (2 - threshold)


def choose_qgram_length(search: Search) -> int:
    """Return the largest q <= 4 for which all similar long texts share several q-grams, else 0."""
    return max(
        (q for q in range(1, 5) if _min_shared_qgram_rate(search, q) >= 0.1), default=0
    )


def _length_level_sql(length: str) -> str:
    return f"int(ln(greatest({length}, {LONG_TEXT_THRESHOLD + 1})) / {log(_LENGTH_LEVEL_BASE)}d)"


def _char_counter_sql(index: int) -> str:
    """Build SQL that computes one of the `_COUNTER_COLUMNS` from the character bins in `kinds`.

    Each byte is a Johnson counter: it fills with ones, then zeros, as its count grows. Deleting a
    character flips one bit, so the Hamming distance between texts is at most the deletion count.
    """
    count = "size(kinds) - size(array_remove(kinds, kind))"
    byte = f"shiftright(shiftleft(255, ({count}) % 16), 8) & 255"
    char_bins = f"sequence({8 * index}, {8 * index + 7})"
    return f"aggregate({char_bins}, 0L, (bits, kind) -> shiftleft(bits, 8) | ({byte}))"


def _rarity_rank_sql(texts: DataFrame) -> str:
    """Build SQL that ranks `gram` by ascending slot frequency, then by hash within a slot."""
    slot_sql = f"int(pmod(gram, {_RARITY_SLOTS}))"
    grams = texts.selectExpr("explode(grams) as gram")
    counts = dict(grams.groupBy(expr(slot_sql)).count().collect())
    ranks = np.argsort(
        np.argsort([counts.get(slot, 0) for slot in range(_RARITY_SLOTS)])
    )
    rank_table = f"from_json('{ranks.tolist()}', 'array<long>')"
    return f"shiftleft({rank_table}[{slot_sql}], 48) | shiftrightunsigned(gram, 16)"


class GramIndex:
    """A staged q-gram index of texts longer than `LONG_TEXT_THRESHOLD` characters.

    `texts` has the columns item, block, text, length and guest. `family` is an optional SQL
    expression over those columns; texts with the same value are never paired.
    """

    def __init__(self, texts: DataFrame, search: Search, family: str | None = None):
        self._search = search
        self._family = family
        self._q = choose_qgram_length(search)
        self._texts, metrics = stage_with_metrics(
            self._with_grams(texts),
            size="sum(100 + 8 * length + octet_length(string(entry)))",
        )
        self._texts_fit = metrics["size"] <= search.broadcast_bytes
        self._rank = _rarity_rank_sql(self._texts)
        self._keys, self._key_count = stage_with_count(
            self._keys_of(self._texts, "length", "length")
        )

    def meetings(self, probe_texts: DataFrame) -> DataFrame:
        """Return one row per bucket collision of a probe text `p` with another, indexed text `i`."""
        min_length = f"length - {self._search.most_shorter('length')}"
        max_length = f"length + if(guest, {self._search.most_drops('length')}, 0)"
        probe_keys = self._keys_of(
            self._with_grams(probe_texts), min_length, max_length
        )
        index_bytes = _BYTES_PER_KEY * self._key_count
        family = self._family and "family"
        pairs = join_on_buckets(
            probe_keys, self._keys, index_bytes, self._search, "handle", family
        )
        return pairs.filter("p.guest or p.handle != i.handle")

    def hopeful_meetings(self, probe_texts: DataFrame) -> DataFrame:
        """Return (p_handle, i_handle) for pairs passing the prefilters. Only these are shuffled."""
        min_common = self._search.fewest_common("p.length", "i.length")
        hamming_distance = " + ".join(
            f"bit_count(p.{column} ^ i.{column})" for column in _COUNTER_COLUMNS
        )
        conditions = [
            f"{hamming_distance} <= {self._search.drops_between('p.length', 'i.length')}",
            f"{min_common} <= least(p.length, i.length)",
            "(p.guest or p.length >= i.length)",
        ]
        for gram in ("one", "two"):
            conditions.append(
                f"p.{gram}_last - i.{gram}_first >= {min_common} - i.length"
            )
            conditions.append(
                f"p.{gram}_first - i.{gram}_last <= p.length - {min_common}"
            )
        pairs = self.meetings(probe_texts).filter(" and ".join(conditions))
        return pairs.selectExpr("p.handle as p_handle", "i.handle as i_handle")

    def candidates(self, probe_texts: DataFrame, pair_filter: str) -> DataFrame:
        """Return the pairs that satisfy `pair_filter` and the q-gram count filter.

        Each pair has the structs `p` (probe) and `i` (indexed). Only probes with `guest` set can
        match longer texts.
        """
        pairs = self.hopeful_meetings(probe_texts).distinct()
        sides = {
            "p": self._with_grams(probe_texts).hint("merge"),
            "i": self._texts.hint("merge"),
        }
        if self._texts_fit:
            sides["i"] = broadcast(self._texts)
        for side, texts in sides.items():
            lookup = texts.select("handle", "entry", "tokens")
            lookup = lookup.toDF(f"{side}_handle", side, f"{side}_tokens")
            pairs = lookup_join(pairs, lookup, [f"{side}_handle"], "inner")
        min_common = self._search.fewest_common("p.length", "i.length")
        min_overlap = f"{min_common} - {self._q - 1} * (p.length + i.length - 2 * {min_common} + 1)"
        overlap = "size(array_intersect(p_tokens, i_tokens))"
        return pairs.filter(f"{pair_filter} and {overlap} >= {min_overlap}").select(
            "p", "i"
        )

    def _with_grams(self, texts: DataFrame) -> DataFrame:
        """Compute ordered hashed `grams`, `tokens` (grams with repeats numbered) and bin counters."""
        counters = (
            f"{_char_counter_sql(index)} as {name}"
            for index, name in enumerate(_COUNTER_COLUMNS)
        )
        positions = f"sequence(1, length - {self._q - 1})"
        grams = (
            f"transform({positions}, at -> xxhash64(substring(text, at, {self._q})))"
        )
        token = "(gram, at) -> xxhash64(gram, at - array_position(sorted, gram))"
        tokens = f"transform(array(sort_array(grams)), sorted -> transform(sorted, {token}))[0]"
        return texts.selectExpr(
            f"struct({', '.join(texts.columns)}) as entry",
            "xxhash64(block, item) as handle",
            f"{self._family or 'false'} as family",
            "block",
            "length",
            "guest",
            f"{grams} as grams",
            f"transform(split(text, ''), char -> pmod(ascii(char), {8 * len(_COUNTER_COLUMNS)})) as kinds",
        ).selectExpr("* except (kinds)", f"{tokens} as tokens", *counters)

    def _keys_of(self, texts: DataFrame, min_length: str, max_length: str) -> DataFrame:
        """Return one row per text and `bucket`, for the index levels covering the length range.

        Each row includes the first and last position of both of its q-grams.
        """

        def min_overlap_sql(length: str) -> str:
            rate = _min_shared_qgram_rate(self._search, self._q)
            return f"(int(ceil({length} * {rate}d)) - {self._q - 1})"

        group_columns = [
            "handle",
            "family",
            "block",
            "length",
            "guest",
            *_COUNTER_COLUMNS,
            "level",
        ]
        level_overlap = min_overlap_sql(f"pow({_LENGTH_LEVEL_BASE}, level)")
        max_rank = f"element_at(sort_array(ranks), -greatest({min_overlap_sql('length')} - classes, 1))"
        grams = (
            texts.repartition(get_parallelism(texts.sparkSession), "handle")
            .selectExpr("*", f"transform(grams, gram -> {self._rank}) as ranks")
            .selectExpr(
                "*",
                f"explode(sequence({_length_level_sql(min_length)}, {_length_level_sql(max_length)})) as level",
            )
            .selectExpr("*", f"int({_CLASS_SHARE} * {level_overlap}) as classes")
            .selectExpr("*", f"explode(array({max_rank})) as commonest")
            .selectExpr("*", "posexplode(ranks) as (place, rank)")
            .filter("rank <= commonest")
            .groupBy(*group_columns, "rank", expr("pmod(rank, classes) as class"))
            .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        )
        return (
            grams.groupBy(*group_columns, "class")
            .agg(expr("collect_list(struct(rank, first, last)) as grams"))
            .selectExpr("*", "inline(grams) as (one, one_first, one_last)")
            .selectExpr("*", "inline(grams) as (two, two_first, two_last)")
            .filter("one_first < two_last")
            .selectExpr(
                "* except (block, level, class, grams, one, two)",
                "xxhash64(block, level, one, two) as bucket",
            )
        )

"""An equi-join that finds all pairs of similar texts without a cross join.

Two texts with similarity of at least t become equal after a few deletions from each. For a text
of n characters, any match needs at most 2n(1 - t)/t deletions in total. Split the text into one
more segment than that. Then some segment i is unchanged and has exactly i deletions before it:
x from this text and y = i - x from the match, where the segment is therefore shifted by y - x
positions. So each text is *indexed* by its length and segments, and *probes* for every length
and (x, y) that a match could have. This is Pass-Join (Li, Deng, Wang and Feng, 2011), restricted
to insertions and deletions.

These segments are under three characters long, so large blocks key their buckets on two segments,
which takes several times as many probes. To do so, segments are grouped and each group gets one
extra segment. The first group whose cumulative deletion count is below its cumulative segment
count (excluding extras) has two unchanged segments at known deletion counts. Segments of long
texts can match at too many positions to be selective; see `long_texts`.

A small index is broadcast. With a large index, the texts are shuffled but their probes never are:
unsegmented texts are joined on their block, and the rest are joined in `text_cells`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, length, xxhash64

from chartloom.operators.buckets import (
    LONG_TEXT_THRESHOLD,
    repartition_texts,
    deduplicate_pairs,
    candidate_condition,
    join_on_buckets,
    with_char_profile,
)
from chartloom.operators.keyed import lookup_join, union_all
from chartloom.operators.long_texts import GramIndex, choose_qgram_length
from chartloom.operators.search import Search
from chartloom.operators.staging import stage, stage_with_count, stage_with_metrics
from chartloom.operators.text_cells import GROUP_SIZE, join_in_cells
from chartloom.operators.tiles import salt_skewed_keys
from chartloom.session import run_concurrently

# Unsegmented texts are indexed by length only, in classes that grow by 20% each.
_LENGTH_CLASS_SQL = "int(log(1.2, {length}))"

_TEXT_COLUMNS = (
    "item",
    "block",
    "small_block",
    "crowded",
    "length",
    "once",
    "twice",
    "thrice",
)

# The bucket key is hashed in two steps because many probes share their first segment.
_PARTIAL_KEY_SQL = "xxhash64(block, kind, first_number, substring(text, first_start, first_size)) as half"
_BUCKET_KEY_SQL = (
    "xxhash64(half, second_number, substring(text, {start}, second_size)) as bucket"
)

# A text needs a deletion for each character class it has more of than the other text. Unlike the
# full profile filter, this uses no checked arithmetic, and it prunes nearly all collisions first.
_SURPLUS_CHARS_SQL = """bit_count(
    ({a}.once & ~{b}.once) | ({a}.twice & ~{b}.twice) | ({a}.thrice & ~{b}.thrice))"""
_WITHIN_DELETION_LIMIT = f"""(p.uncut or {_SURPLUS_CHARS_SQL.format(a="i", b="p")} <= p.most_x
                        and {_SURPLUS_CHARS_SQL.format(a="p", b="i")} <= p.most_y)"""

_IS_LONG = f"(length > {LONG_TEXT_THRESHOLD} and not small_block)"


def _remaining_deletions_sql(deletions: str) -> str:
    """Return SQL for the deletions left in the group of a segment preceded by `deletions`."""
    return f"if(crowded, {GROUP_SIZE - 1} - ({deletions}) % {GROUP_SIZE}, 0)"


def _segment_columns_sql(name: str, deletions: str, shift: str = "0") -> list[str]:
    """Return SQL columns for the "first" or "second" unchanged segment, preceded by `deletions`.

    `_number` is its index among the `segments` of an indexed text of length `sought`. `_start` and
    `_size` locate it in a text where it is offset by `shift` positions. An unused segment is empty.
    """
    is_second = name == "second"
    segment_index = f"({deletions} + if(crowded, int(({deletions}) div {GROUP_SIZE}) + {int(is_second)}, 0))"
    start, end = (
        f"int(({segment_index} + {step}) * sought div segments)" for step in (0, 1)
    )
    is_used = "crowded and not uncut" if is_second else "not uncut"
    return [
        f"{segment_index} as {name}_number",
        f"{start} + {shift} + 1 as {name}_start",
        f"if({is_used}, {end} - {start}, 0) as {name}_size",
    ]


class TextIndex:
    """A staged similarity index over the texts in `item.<field>`.

    Entries have the columns item (a struct), block, and two block-level flags. Texts are compared
    only within a block and must be distinct within it. In a `small_block`, length alone is
    selective enough, so texts are not segmented; only a `crowded` block needs two-segment keys.
    If items have a `family` field, those in the same family are not compared.
    """

    def __init__(self, entries: DataFrame, field: str, search: Search):
        self._field, self._text = field, f"item.{field}"
        self._search = search
        self._family = (
            "item.family" if "family" in entries.schema["item"].dataType.names else None
        )
        num_first_segments = f"({search.most_drops('length')} + 1)"
        num_keys = f"""if(small_block or length > {LONG_TEXT_THRESHOLD}, 1,
                      {num_first_segments} * if(crowded, {(GROUP_SIZE + 1) // 2}, 1))"""
        self._texts, metrics = stage_with_metrics(
            self._profiled(entries),
            size=f"coalesce(sum({num_keys} * (100L + octet_length(string(item)))), 0)",
            long_texts=f"count_if({_IS_LONG})",
            middling="count_if(not small_block and not crowded)",
        )
        self._size, self._long = metrics["size"], None
        self._is_small = self._size <= search.broadcast_bytes
        self._parts = 1 + metrics["middling"] // search.texts_per_cell
        if metrics["long_texts"] > search.few_long_texts and choose_qgram_length(
            search
        ):
            self._index_long_texts()

    def pairs(self, guests: DataFrame | None = None) -> DataFrame:
        """Return distinct candidate pairs of items (one < other), with no false negatives.

        `guests` are probe-only entries, compared with the indexed entries but not with each other.
        """
        texts = self._dealt_out(self._indexed())
        if guests is not None:
            texts = texts.union(self._as_guests(guests))
        candidates = self._meet(texts)
        return self._each_once(
            candidates.selectExpr(
                "least(own, found) as one", "greatest(own, found) as other"
            )
        )

    def partners(self, guests: DataFrame) -> DataFrame:
        """Like `pairs`, but only pair items from `guests` (`own`) with indexed items (`found`)."""
        return self._each_once(self._meet(self._as_guests(self._dealt_out(guests))))

    def chance_meetings(self) -> int:
        """Count bucket collisions between distinct indexed texts, which drive the cost of `pairs`."""
        count = self._meetings(self._indexed()).filter("p.item != i.item").count()
        if self._long:
            count += self._long.meetings(self._as_long(self._indexed())).count()
        return count

    def _index_long_texts(self) -> None:
        """Index q-grams only in blocks with many long texts, as each text has about 1,000 keys."""
        long_texts = self._indexed().filter(_IS_LONG)
        qgram_blocks = (
            long_texts.groupBy("block")
            .count()
            .filter(f"count > {self._search.few_long_texts}")
        )
        self._long_blocks, num_blocks = stage_with_count(
            qgram_blocks.selectExpr("block", "true as by_grams")
        )
        if num_blocks:
            self._long = GramIndex(
                self._as_long(long_texts), self._search, self._family
            )

    def _indexed(self) -> DataFrame:
        return self._texts.selectExpr(*_TEXT_COLUMNS, "false as guest")

    def _offered(self) -> DataFrame:
        """Return the indexed texts not covered by the `GramIndex`, with their length as `sought`."""
        texts = self._indexed().selectExpr("*", "length as sought")
        if not self._long:
            return texts
        flagged_df = lookup_join(texts, self._long_blocks, ["block"])
        return flagged_df.filter(f"by_grams is null or not {_IS_LONG}").drop("by_grams")

    def _dealt_out(self, texts: DataFrame) -> DataFrame:
        """Repartition texts before exploding them; a large index uses cells and salting instead."""
        return repartition_texts(texts) if self._is_small else texts

    def _each_once(self, pairs: DataFrame) -> DataFrame:
        return (
            deduplicate_pairs(pairs)
            if self._is_small
            else stage(deduplicate_pairs(pairs))
        )

    def _as_guests(self, entries: DataFrame) -> DataFrame:
        probe_df = self._profiled(entries).selectExpr(*_TEXT_COLUMNS, "true as guest")
        return probe_df if self._is_small else stage(probe_df)

    def _as_long(self, texts: DataFrame) -> DataFrame:
        """Select the profiled texts that could match a long text, as input for the `GramIndex`."""
        probe_df = texts.filter(
            f"{self._longest_sought} > {LONG_TEXT_THRESHOLD} and not small_block"
        )
        probe_df = lookup_join(probe_df, self._long_blocks, ["block"], "left_semi")
        columns = ("item", "block", f"{self._text} as text", "length", "guest")
        return repartition_texts(probe_df).selectExpr(*columns)

    def _meetings(self, texts: DataFrame) -> DataFrame:
        """Join profiled `texts` (`p`) to indexed texts (`i`), with one row per bucket collision."""
        indexed_df = self._with_cuts(self._offered())
        indexed_df = indexed_df.selectExpr(
            "*", "explode(sequence(0, most_drops)) as drops"
        )
        indexed_df = indexed_df.selectExpr("*", *_segment_columns_sql("first", "drops"))
        probes = self._probes(self._first_segments(self._with_text(texts)))
        index = self._keys(indexed_df)
        return join_on_buckets(
            probes, index, self._size, self._search, family=self._family
        )

    def _meet_uncut(self, texts: DataFrame) -> DataFrame:
        """Join `texts` (`p`) to unsegmented texts (`i`) on block, excluding same-family pairs."""
        probe_df = texts.filter(
            f"small_block or {self._longest_sought} > {LONG_TEXT_THRESHOLD}"
        )
        indexed_df = self._offered().filter(
            f"small_block or length > {LONG_TEXT_THRESHOLD}"
        )
        probe_df, indexed_df = salt_skewed_keys(
            probe_df, indexed_df, ["block"], "item", self._search.texts_per_tile
        )
        join_condition = "p.block = i.block and p.tile = i.tile"
        if self._family:
            join_condition += f" and (p.{self._family} = i.{self._family}) is not true"
        return probe_df.alias("p").join(
            indexed_df.hint("merge").alias("i"), expr(join_condition)
        )

    def _meet_cut(self, texts: DataFrame) -> DataFrame:
        """Join `texts` (`p`) to segmented texts (`i`) that share a long enough subsequence."""
        is_segmented = f"not small_block and sought <= {LONG_TEXT_THRESHOLD}"
        sides = (
            side.filter(is_segmented)
            for side in (self._with_sought(texts), self._offered())
        )
        return join_in_cells(
            *sides, self._field, self._parts, self._search, self._family
        )

    def _meet(self, texts: DataFrame) -> DataFrame:
        probe_text = f"p.{self._text}"
        indexed_text = f"i.{self._text}"
        is_ordered = f"(p.guest or p.length > i.length or p.length = i.length and {probe_text} > {indexed_text})"
        is_candidate = candidate_condition(self._text, is_ordered, self._search)
        if self._is_small:
            candidate_dfs = [
                self._meetings(texts).filter(
                    f"{_WITHIN_DELETION_LIMIT} and {is_candidate}"
                )
            ]
        else:
            candidate_dfs = run_concurrently(
                texts.sparkSession,
                lambda: self._meet_uncut(texts).filter(is_candidate),
                lambda: self._meet_cut(texts).filter(is_ordered),
            )
        if self._long:
            # Stage first, or Catalyst evaluates the expensive long-text columns to filter all texts.
            candidate_dfs.append(
                self._long.candidates(stage(self._as_long(texts)), is_ordered)
            )
        return union_all(
            pairs.selectExpr("p.item as own", "i.item as found")
            for pairs in candidate_dfs
        )

    def _with_text(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr("*", f"{self._text} as text")

    def _profiled(self, entries: DataFrame) -> DataFrame:
        columns = {"block": xxhash64("block"), "length": length("text")}
        return (
            with_char_profile(self._with_text(entries))
            .withColumns(columns)
            .select(*_TEXT_COLUMNS)
        )

    @property
    def _longest_sought(self) -> str:
        """SQL for the maximum length to probe for.

        Of two indexed texts, the longer probes for the shorter, so only probe-only entries
        need to search for longer texts.
        """
        return f"(length + if(guest, {self._search.most_drops('length')}, 0))"

    def _with_sought(self, texts: DataFrame) -> DataFrame:
        """Explode each text into one row per possible match length, `sought`."""
        length_bounds = (
            f"length - {self._search.most_shorter('length')}, {self._longest_sought}"
        )
        return texts.selectExpr("*", f"explode(sequence({length_bounds})) as sought")

    def _with_cuts(self, texts: DataFrame) -> DataFrame:
        """Add the segmentation columns and bucket `kind` for an indexed text of length `sought`."""
        is_unsegmented = f"(small_block or sought > {LONG_TEXT_THRESHOLD})"
        max_deletions = self._search.most_drops("sought")
        return texts.selectExpr(
            "*",
            f"{is_unsegmented} as uncut",
            f"if({is_unsegmented}, -1 - {_LENGTH_CLASS_SQL.format(length='sought')}, sought) as kind",
            f"if({is_unsegmented}, 0, {max_deletions}) as most_drops",
            f"{max_deletions} + if(crowded, 2 + {max_deletions} div {GROUP_SIZE}, 1) as segments",
        )

    def _keys(self, indexed_df: DataFrame) -> DataFrame:
        """Generate one row per index bucket key, given `drops` deletions before the first segment."""
        group_end = f"least(drops + {_remaining_deletions_sql('drops')}, most_drops)"
        return (
            self._with_text(indexed_df)
            .selectExpr("*", _PARTIAL_KEY_SQL)
            .selectExpr("*", f"explode(sequence(drops, {group_end})) as second_drops")
            .selectExpr("*", *_segment_columns_sql("second", "second_drops"))
            .selectExpr("*", _BUCKET_KEY_SQL.format(start="second_start"))
        )

    def _first_segments(self, texts: DataFrame) -> DataFrame:
        """Explode by length `sought` and by the deletions (x, y) before the first unchanged segment."""
        lengths_df = self._with_sought(texts)
        max_length = self._longest_sought
        current_class, next_class = (
            _LENGTH_CLASS_SQL.format(length=n) for n in ("sought", "sought + 1")
        )
        min_lcs = self._search.fewest_common("length", "sought")
        remaining_deletions = (
            f"least({_remaining_deletions_sql('x + y')}, most_x - x + most_y - y)"
        )
        return (
            self._with_cuts(lengths_df)
            .filter(
                f"not uncut or sought = {max_length} or {current_class} != {next_class}"
            )
            .filter(f"uncut or {min_lcs} <= least(length, sought)")
            .selectExpr("*", f"if(uncut, 0, sought - {min_lcs}) as most_x")
            .selectExpr("*", f"if(uncut, 0, length - {min_lcs}) as most_y")
            .selectExpr("*", "explode(sequence(0, most_x)) as x")
            .selectExpr("*", "explode(sequence(0, most_y)) as y")
            .selectExpr(
                "*",
                *_segment_columns_sql("first", "x + y", "y - x"),
                f"{remaining_deletions} as room",
            )
        )

    def _probes(self, first_segments: DataFrame) -> DataFrame:
        """Generate one row per bucket to probe, from the output of `_first_segments`."""
        x2 = "explode(sequence(greatest(x, drops - most_y), least(most_x, drops - y))) as x2"
        return (
            first_segments.selectExpr("*", _PARTIAL_KEY_SQL)
            .selectExpr("*", "explode(sequence(x + y, x + y + room)) as drops")
            .selectExpr("*", *_segment_columns_sql("second", "drops", "drops"))
            .selectExpr("*", x2)
            .selectExpr("*", _BUCKET_KEY_SQL.format(start="second_start - 2 * x2"))
        )

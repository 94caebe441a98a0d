"""Group an artist's titles that are guaranteed to match, without pairwise comparison.

A *family* is a large group of titles that share a long *core* and differ only in a short *gap*,
such as the numbered parts of a series. The core is the prefix before the gap plus the suffix after
it, and covers at least the threshold fraction of each title. Two titles therefore match if the
similarity algorithm matches at least as many characters as the core contains.

The algorithm finds the longest common substring, then recurses on both sides of it. If the gap is
at either end, that substring is at least as long as the core. Otherwise it is at least as long as
the longer of the prefix and suffix. If it aligns the two prefixes or the two suffixes, the other
part can still be matched next. Any other common substring consists of a gap and two substrings
that are repeated within a title. An interior gap is therefore allowed only if the title's repeated
substrings are too short to produce such a match.

Cores are compared by 128-bit hashes. An undetected family increases runtime but loses no matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, monotonically_increasing_id, struct

from chartloom.operators.keyed import lookup_join
from chartloom.operators.staging import stage, stage_with_count
from chartloom.session import get_parallelism

# From this length on, the autojunk heuristic ignores frequent characters, so a core may be missed.
_PLAIN_LENGTH = 200

# Number of evenly spaced steps at which to try the gap. Covers every position in a short core.
_GAP_STEPS = 40

# An anchor omits one of this many parts of a core. More parts raise selectivity and anchor count.
_ANCHOR_PARTS = 4

_HASH_COLUMNS = ("low_mark", "high_mark")

# Length of the longest repeated substring in `track`. It grows by at most one per character.
_LONGEST_REPEAT_SQL = """aggregate(sequence(1, length(track)), 0, (best, at) ->
    best + int(instr(track, substring(track, at - best, best + 1)) < at - best))"""


def _core_sizes_sql(threshold: float) -> str:
    sizes = f"sequence(int(length(track) * {threshold}d), length(track))"
    return f"filter({sizes}, size -> try_divide(size, length(track)) >= {threshold}d)"


def _find_frequent_values(
    rows: DataFrame, column: str, min_count: int
) -> tuple[DataFrame, int]:
    """Stage and count the distinct values of `column` that occur in at least `min_count` rows."""
    value_counts = rows.groupBy(column).count()
    return stage_with_count(
        value_counts.filter(col("count") >= min_count).select(column)
    )


def _explode_anchors(spellings: DataFrame, threshold: float) -> DataFrame:
    """Return one row per `anchor`, a hash of a title prefix and suffix covering most of a core.

    For any gap position, one anchor lies within the core's prefix and suffix. Anchors are a cheap
    prefilter: a title has hundreds of cores but few anchors, and most titles have no frequent one.
    """
    rounded_size = "int(pow(1.2d, floor(log(1.2d, size))))"
    sizes = f"array_distinct(transform({_core_sizes_sql(threshold)}, size -> {rounded_size}))"
    start, end = (
        f"int((part + {offset}) * size div {_ANCHOR_PARTS})" for offset in (0, 1)
    )
    anchor = f"xxhash64(artist, left(track, {start}), right(track, size - {end}))"
    return (
        spellings.filter(f"length(track) < {_PLAIN_LENGTH}")
        .selectExpr("spelling", "track", "artist", f"explode({sizes}) as size")
        .selectExpr("*", f"explode(sequence(0, {_ANCHOR_PARTS - 1})) as part")
        .selectExpr("* except (size, part)", f"{anchor} as anchor")
    )


def title_cores(spellings: DataFrame, threshold: float) -> DataFrame:
    """Return (spelling, low_mark, high_mark) per core. Spellings sharing a core match both ways."""
    prefix_lengths = f"transform(sequence(0, {_GAP_STEPS}), step -> int(step * size div {_GAP_STEPS}))"
    max_gap = f"int(size / {threshold}d + 1e-9) - size"
    core = (
        "concat(left(track, head), right(track, size - head)), if(head = size, 0, head)"
    )
    return (
        spellings.filter(f"length(track) < {_PLAIN_LENGTH}")
        .selectExpr("spelling", "track", "artist", f"{_LONGEST_REPEAT_SQL} as repeated")
        .selectExpr("*", f"explode({_core_sizes_sql(threshold)}) as size")
        .selectExpr("*", f"explode(array_distinct({prefix_lengths})) as head")
        .filter(
            f"head in (0, size) or {max_gap} + 2 * repeated < greatest(head, size - head)"
        )
        .selectExpr(
            "spelling",
            *(
                f"xxhash64('{column}', artist, {core}) as {column}"
                for column in _HASH_COLUMNS
            ),
        )
    )


def with_families(
    spellings: DataFrame, threshold: float, min_family_size: int
) -> DataFrame:
    """Add a `family` column to staged (spelling, track, artist) rows if any family is found.

    A core forms a family if at least `min_family_size` titles share it. Each title is assigned to
    its largest eligible family. Most titles have none and get null.
    """
    artists, count = _find_frequent_values(spellings, "artist", min_family_size)
    if not count:
        return spellings
    anchors = _explode_anchors(
        lookup_join(spellings, artists, ["artist"], "left_semi"), threshold
    )
    frequent_anchors, count = _find_frequent_values(anchors, "anchor", min_family_size)
    if not count:
        return spellings
    titles = lookup_join(anchors, frequent_anchors, ["anchor"], "left_semi").drop(
        "anchor"
    )
    titles = titles.repartition(
        get_parallelism(spellings.sparkSession), "spelling"
    ).distinct()
    cores = title_cores(titles, threshold)
    shared_cores = (
        cores.groupBy(*_HASH_COLUMNS).count().filter(col("count") >= min_family_size)
    )
    shared_cores, count = stage_with_count(
        shared_cores.withColumn("family", monotonically_increasing_id())
    )
    if not count:
        return spellings
    candidates = lookup_join(cores, shared_cores, _HASH_COLUMNS, "inner").groupBy(
        "spelling"
    )
    assignments = candidates.agg(
        max_by("family", struct("count", *_HASH_COLUMNS)).alias("family")
    )
    return stage(spellings.join(assignments, "spelling", "left"))

"""Measure competition from same-genre releases in a track's release week.

A competitor counts once however many genres it shares, so per-genre counts cannot be summed,
and a self-join on a popular genre would be quadratic. Instead, releases are counted per day
for every *subset* of their genres, and inclusion-exclusion gives the exact number of
competitors.

Some artists have too many genres to enumerate the subsets. For them, each day's genre lists are
indexed, and every genre gets a bitmap of the lists that contain it. The union of a list's bitmaps
contains each competitor once, which avoids comparing lists pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    explode,
    expr,
    lit,
    sort_array,
)

from chartloom.functions.parsing import parse_list
from chartloom.operators import bitmaps
from chartloom.operators.keyed import lookup_join, union_all
from chartloom.operators.ordering import running_total
from chartloom.operators.staging import stage, stage_with_metrics
from chartloom.session import get_parallelism

WEEK_DAYS = 7
MAX_GENRES_FOR_SUBSETS = 8

# A day with more genre lists than this is split into several blocks to bound the bitmap size.
LISTS_PER_BLOCK = 32_768

_CELL_KEY = ["genres", "release_date"]
_BLOCK_KEY = ["day", "block"]
_SUM_AGGREGATES = ("sum(releases) as releases", "sum(strength) as strength")


def artist_genres(artists: DataFrame) -> DataFrame:
    """Parse `genres` into a sorted array of distinct strings and rename `id` to `artist_id`."""
    genres = sort_array(array_distinct(array_compact(parse_list("genres"))))
    return artists.withColumn("genres", genres).withColumnRenamed("id", "artist_id")


def _count_competitors_by_subsets(cells: DataFrame) -> DataFrame:
    """Return signed terms that sum to each cell's competitors in `cells`, itself included."""
    subsets = cells.selectExpr(
        "*",
        """explode(transform(sequence(1, shiftleft(1, size(genres)) - 1),
            chosen -> filter(genres, (genre, place) -> getbit(chosen, place) = 1))) as shared""",
    )
    window_spec = "partition by shared order by unix_date(release_date)"
    week_window = f"over ({window_spec} range {WEEK_DAYS - 1} preceding)"
    sign = "if(size(shared) % 2 = 1, 1, -1)"
    weekly_terms = (
        subsets.groupBy("shared", "release_date")
        .agg(*map(expr, _SUM_AGGREGATES))
        .selectExpr(
            "shared",
            "release_date",
            f"{sign} * sum(releases) {week_window} as releases",
            f"{sign} * sum(strength) {week_window} as strength",
        )
    )
    lookup_keys = subsets.select(*_CELL_KEY, "shared")
    return lookup_join(
        lookup_keys, weekly_terms, ["shared", "release_date"], "inner"
    ).drop("shared")


def _with_block_positions(competitors: DataFrame, lists_per_block: int) -> DataFrame:
    """Assign each competitor cell a unique `position` within a `block` of its `day`."""
    numbered = running_total(
        competitors, ["release_date"], ["genres"], lit(1), "number"
    )
    return stage(
        numbered.selectExpr(
            "* except (release_date, number)",
            "release_date as day",
            f"(number - 1) div {lists_per_block} as block",
            f"(number - 1) % {lists_per_block} as position",
        )
    )


def _bitmaps_met(cells: DataFrame, numbered: DataFrame) -> DataFrame:
    """Join each cell to the competitor `bitmap` of each of its genres, per block in its week."""
    genre_rows = numbered.withColumn("genre", explode("genres"))
    week_dates = (
        f"transform(sequence(0, {WEEK_DAYS - 1}), back -> date_sub(release_date, back))"
    )
    lookup_keys = cells.repartition(get_parallelism(cells.sparkSession), *_CELL_KEY)
    lookup_keys = lookup_keys.selectExpr(*_CELL_KEY, "explode(genres) as genre")
    lookup_keys = lookup_keys.selectExpr("*", f"explode({week_dates}) as day")
    return lookup_join(
        lookup_keys,
        bitmaps.collect(genre_rows, ["genre", *_BLOCK_KEY]),
        ["genre", "day"],
        "inner",
    )


def _count_competitors_by_bitmaps(
    cells: DataFrame, competitors: DataFrame, lists_per_block: int
) -> DataFrame:
    """Aggregate each cell's matches in `competitors` into one partial sum per day and block."""
    numbered = _with_block_positions(competitors, lists_per_block)
    measures = ["releases", "strength"]
    matches = _bitmaps_met(cells, numbered).groupBy(*_CELL_KEY, *_BLOCK_KEY)
    matches = matches.agg(bitmaps.union("bitmap").alias("bitmap"))
    with_slices = lookup_join(
        matches,
        bitmaps.build_bit_slices(numbered, _BLOCK_KEY, measures),
        _BLOCK_KEY,
        "inner",
    )
    return with_slices.select(
        *_CELL_KEY, *(bitmaps.total("bitmap", name).alias(name) for name in measures)
    )


def release_competition(
    tracks: DataFrame,
    artists: DataFrame,
    max_subset_genres: int = MAX_GENRES_FOR_SUBSETS,
    lists_per_block: int = LISTS_PER_BLOCK,
) -> DataFrame:
    """Count and score each track's competitors: same-genre releases that day or the previous six.

    The score weights each competitor from 1 for an unknown artist to 2 for one of popularity 100.
    Both metrics are null for a track without a release date.
    """
    artist_weights = artist_genres(artists).selectExpr(
        "artist_id", "genres", "100 + least(greatest(popularity, 0), 100) as weight"
    )
    releases = lookup_join(
        tracks.selectExpr("id as track_id", "artist_id", "release_date"),
        artist_weights,
        ["artist_id"],
    )
    cells, metrics = stage_with_metrics(
        releases.filter("release_date is not null")
        .groupBy(*_CELL_KEY)
        .agg(expr("count(1) as releases"), expr("sum(weight) as strength")),
        wide=f"count_if(array_size(genres) > {max_subset_genres})",
    )
    subset_cells = cells.filter(f"array_size(genres) between 1 and {max_subset_genres}")
    terms = [_count_competitors_by_subsets(subset_cells)]
    if metrics["wide"]:
        bitmap_cells = cells.filter(f"array_size(genres) > {max_subset_genres}")
        terms.append(
            _count_competitors_by_bitmaps(cells, bitmap_cells, lists_per_block)
        )
        terms.append(
            _count_competitors_by_bitmaps(bitmap_cells, subset_cells, lists_per_block)
        )
    totals = union_all(terms).groupBy(*_CELL_KEY).agg(*map(expr, _SUM_AGGREGATES))

    default_value = "if(release_date is null, null, 0)"
    return lookup_join(releases, totals, _CELL_KEY).selectExpr(
        "track_id",
        f"coalesce(releases - 1, {default_value}) as same_genre_releases_week",
        f"coalesce(strength - weight, {default_value}) / 100 as artist_competition_score",
    )

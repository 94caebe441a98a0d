"""Build the unified dataset by cleaning, deduplicating and merging chart rows and videos.

1. Clean the chart rows and videos, and drop those with a missing track or artist name.
2. Deduplicate the chart rows, keeping the most complete row among near-duplicates.
3. Order the records, charts first and then videos. Merge later near-duplicates into each
   record, using their values to fill its nulls.

The chart table is by far the largest input, and repeats each song many times. It is reduced
to its distinct names before any text is cleaned or compared, and steps 2 and 3 share one
similarity search. After that search, a row's `spelling` holds its equivalence class id.

A run can produce an `IncrementalState`, which lets the next run process only new rows.
"""

from __future__ import annotations

from functools import cached_property
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    length,
    lit,
    lower,
    xxhash64,
)

from chartloom.functions.parsing import count_non_null
from chartloom.functions.similarity import similarity
from chartloom.operators.classes import PreviousMatches, Matches, match_spellings
from chartloom.operators.components import EDGES_PER_TASK
from chartloom.operators.duplicates import (
    WITHIN_CLAIM,
    DedupCandidates,
    DedupResult,
    remove_duplicates,
)
from chartloom.operators.keyed import first_by_key, lookup_join, union_all
from chartloom.operators.similarity_join import NAME_COLUMNS
from chartloom.operators.staging import (
    repartition_small_input,
    stage,
    stage_with_count,
    stage_with_metrics,
)
from chartloom.plans import cleaning
from chartloom.schemas import (
    CHART_DATA,
    CLEANED_MUSIC_DATA,
    YOUTUBE_VIDEOS,
    empty_dataframe,
)
from chartloom.session import run_concurrently
from chartloom.settings import DEFAULTS

VIEW_COUNT_BONUS = 10

# Maximum number of retained chart row ids to broadcast (about 100 MB as a hash table).
BROADCAST_IDS = 3_000_000

_RAW_NAME_COLUMNS = ["track_name", "artist_name"]
_VARIANT_KEY = [*_RAW_NAME_COLUMNS, "score"]
_HASH_COLUMNS = ["low_mark", "high_mark"]
_HAS_BOTH_NAMES = "track != '' and artist != ''"

# Size of one name pair's lookup entry in a hash table, as a multiple of the size of an id.
_IDS_PER_NAME = 3

# Records are merged in id order. Video ids are offset so that they sort after every bigint.
_POSITION_TYPE = "decimal(21, 0)"
_VIDEO_OFFSET = 2**64


def _spelling_key(seed: int) -> Column:
    return xxhash64(lit(seed), "track", length("track"), "artist")


def _with_name_hash(rows: DataFrame) -> DataFrame:
    """Add `_HASH_COLUMNS`, a 128-bit hash of a chart row's raw names used as a join key."""
    hash_args = ", ".join(f"{name} is null, {name}" for name in _RAW_NAME_COLUMNS)
    return rows.selectExpr(
        "*",
        *(f"xxhash64('{column}', {hash_args}) as {column}" for column in _HASH_COLUMNS),
    )


def _broadcast_if_small(lookup: DataFrame, at_most: int) -> DataFrame:
    """Broadcast a narrow table with `_HASH_COLUMNS` if its row count bound is small enough."""
    return broadcast(lookup) if _IDS_PER_NAME * at_most <= BROADCAST_IDS else lookup


def _keyed_spellings(*sources: DataFrame) -> tuple[DataFrame, Column]:
    """Return the staged distinct (spelling, track, artist) rows and the numeric key expression.

    The key is a hash, so it can be computed for any row without a join. If any spellings
    collide, hashing is retried with a new seed until every key is unique.
    """
    names = union_all(df.select(*NAME_COLUMNS) for df in sources).distinct()
    for key in map(_spelling_key, count()):
        spellings, row_count = stage_with_count(
            names.select(key.alias("spelling"), *NAME_COLUMNS)
        )
        if spellings.select("spelling").distinct().count() == row_count:
            return spellings, key


class IncrementalState(NamedTuple):
    """Inputs and match results carried over between runs. Each of the three parts is optional.

    * `variants` and `charts`: the distinct chart names, cleaned and counted, and the few rows of
      each spelling that can be kept or remove another row. Later chart rows must have higher ids.
    * `videos`: the cleaned videos. A later row replaces those with the same video_id.
    * `spellings` and `links`: the `PreviousMatches`, valid for any rows at the same threshold.
    """

    variants: DataFrame | None = None
    charts: DataFrame | None = None
    videos: DataFrame | None = None
    spellings: DataFrame | None = None
    links: DataFrame | None = None


class CleanedRows(NamedTuple):
    """Staged rows that have both names, with their count, maximum score and input row counts."""

    rows: DataFrame
    with_unnamed: DataFrame
    size: int
    total: int
    unnamed: int
    top_score: int

    @classmethod
    def of(cls, rows: DataFrame, weight_expr: str) -> CleanedRows:
        """Stage rows with `track`, `artist` and `score`, each counting as `weight_expr` input rows."""
        staged, metrics = stage_with_metrics(
            rows,
            size=f"count_if({_HAS_BOTH_NAMES})",
            total=f"coalesce(sum({weight_expr}), 0)",
            unnamed=f"coalesce(sum(if({_HAS_BOTH_NAMES}, 0, {weight_expr})), 0)",
            top_score=f"coalesce(max(if({_HAS_BOTH_NAMES}, score, 0)), 0)",
        )
        return cls(staged.filter(_HAS_BOTH_NAMES), staged, **metrics)

    def keyed(self, key: Column) -> CleanedRows:
        """Return a copy with `key` added as the `spelling` column."""
        return self._replace(rows=self.rows.withColumn("spelling", key))

    def classed(self, matches: Matches) -> CleanedRows:
        """Return a copy with each `spelling` replaced by its equivalence class id."""
        return self._replace(rows=matches.classed(self.rows))


def _chart_variants(charts: DataFrame, earlier: DataFrame | None) -> CleanedRows:
    """Return the minimum id and cleaned names for each distinct raw name pair and score."""
    variants = charts.groupBy(*_VARIANT_KEY).agg(
        expr("min(id) as id"), expr("count(1) as copies")
    )
    variants = cleaning.with_chart_names(repartition_small_input(variants))
    if earlier is not None:
        grouped = variants.unionByName(earlier).groupBy(
            variants.drop("id", "copies").columns
        )
        variants = grouped.agg(expr("min(id) as id"), expr("sum(copies) as copies"))
    return CleanedRows.of(variants, "copies")


def clean_videos(
    videos: DataFrame, repair: bool = False, earlier: DataFrame | None = None
) -> CleanedRows:
    """Return the valid rows of `cleaning.video_records`, with lowercase names and a score.

    The score is the number of non-null columns in the stored row, plus a bonus for a view count.
    `earlier` holds previously cleaned videos, which are kept unless `videos` has their video_id.
    """
    bonus = expr(f"if(view_count is null, 0L, {VIEW_COUNT_BONUS}L)")
    scored = videos.withColumn("score", count_non_null(YOUTUBE_VIDEOS.columns) + bonus)
    records = cleaning.video_records(
        repartition_small_input(scored), repair
    ).selectExpr(
        *cleaning.VIDEO_RECORD_COLUMNS,
        "title",
        "channel_title",
        "score",
        "lower(final_track) as track",
        "lower(final_artist) as artist",
    )
    if earlier is not None:
        records = records.unionByName(earlier.join(videos, "video_id", "left_anti"))
    return CleanedRows.of(records, "1")


def _deduplicate(
    candidates: DedupCandidates, top_score: int, matches: Matches
) -> DedupResult:
    """Run step 2, first pruning the per-spelling candidates to the far fewer per-class ones."""
    if matches.classes is not None:
        candidates = DedupCandidates.by_score(
            matches.classed(candidates.rows), top_score
        )
    return remove_duplicates(candidates, matches.graph)


def find_video_duplicates(
    videos: DataFrame, threshold: float, task_limit: int = EDGES_PER_TASK
) -> DataFrame:
    """Apply step 2 to videos, reporting whether each is kept and, if not, which row removed it."""
    records = clean_videos(videos)
    spellings, key = _keyed_spellings(records.rows)
    records = records.keyed(key)
    candidates, matches = run_concurrently(
        videos.sparkSession,
        lambda: DedupCandidates.by_score(records.rows, records.top_score),
        lambda: match_spellings(spellings, threshold, task_limit),
    )
    dedup_result = _deduplicate(candidates, records.top_score, matches)
    assigned = dedup_result.assign(records.classed(matches).rows)
    return assigned.selectExpr(
        "id",
        "video_id",
        "final_track",
        "final_artist",
        "score",
        "removed_by is null as kept",
        "removed_by",
    )


class Unification:
    """One run of the cleaning pipeline. Steps 1 and 2 run eagerly, and step 3 runs lazily.

    Without `videos`, only the charts are cleaned. `task_limit` caps the rows and edges of
    one group of near-duplicates that a single task may hold.

    If `memory` holds state for a table, pass only its new rows as `charts` or `videos`. The
    dataset and counts then cover both old and new rows, but lineage covers only the new ones.
    """

    def __init__(
        self,
        charts: DataFrame,
        videos: DataFrame | None = None,
        threshold: float = DEFAULTS.similarity_threshold,
        task_limit: int = EDGES_PER_TASK,
        memory: IncrementalState = IncrementalState(),
    ):
        spark = charts.sparkSession
        self.charts = charts
        self.videos = (
            empty_dataframe(spark, YOUTUBE_VIDEOS.columns) if videos is None else videos
        )
        scored = charts.withColumn("score", count_non_null(CHART_DATA.columns))
        self._scored = (
            scored if memory.charts is None else scored.unionByName(memory.charts)
        )
        variants, video_records = run_concurrently(
            spark,
            lambda: _chart_variants(scored, memory.variants),
            lambda: clean_videos(self.videos, earlier=memory.videos),
        )
        self._spellings, self._key = _keyed_spellings(variants.rows, video_records.rows)
        self._variants, self._videos = variants.keyed(self._key), video_records.keyed(
            self._key
        )
        previous_matches = (
            None
            if memory.spellings is None
            else PreviousMatches(memory.spellings, memory.links)
        )
        self._contenders, self.matches = run_concurrently(
            spark,
            lambda: DedupCandidates.by_score(
                self._weaker(), variants.top_score, self._variants.rows
            ),
            lambda: match_spellings(
                self._spellings, threshold, task_limit, previous_matches
            ),
        )
        self._variants = self._variants.classed(self.matches)
        self._videos = self._videos.classed(self.matches)
        self._deduplicated = _deduplicate(
            self._contenders, variants.top_score, self.matches
        )

    def memory(self) -> IncrementalState:
        """Return the state for the next run. It grows with distinct names, not chart history."""
        candidates = self._contenders
        return IncrementalState(
            self._variants.with_unnamed,
            self._fetch(candidates.rows, candidates.at_most),
            self._videos.with_unnamed,
            self.matches.classed(self._spellings).withColumnRenamed(
                "spelling", "class"
            ),
            self.matches.graph.links,
        )

    def _weaker(self) -> DataFrame:
        """Return chart rows with both names and a score below the maximum, adding `spelling`."""
        charts, variants = (
            _with_name_hash(df.filter(f"score < {self._variants.top_score}"))
            for df in (self._scored, self._variants.rows)
        )
        join_keys = [*_HASH_COLUMNS, "score"]
        spellings = _broadcast_if_small(
            variants.select(*join_keys, "spelling"), self._variants.size
        )
        return lookup_join(charts, spellings, join_keys, "inner")

    def _fetch(self, candidates: DataFrame, at_most: int) -> DataFrame:
        """Fetch the scored chart rows for `candidates` without shuffling the full chart table.

        If there are too many ids to broadcast, the table is pruned first: among top-scoring rows
        with identical names, only the first can be a candidate.
        """
        scored = self._scored
        ids = candidates.select("id")
        if at_most <= BROADCAST_IDS:
            ids = broadcast(ids)
        else:
            top_score = self._variants.top_score
            first_rows = first_by_key(
                scored.filter(f"score = {top_score}"), _RAW_NAME_COLUMNS, ["id"]
            )
            scored = scored.filter(f"score < {top_score}").unionByName(first_rows)
        return scored.join(ids, "id", "left_semi")

    @cached_property
    def chart_records(self) -> DataFrame:
        """The chart rows kept by step 2, with their cleaned names and `spelling`.

        The names are cleaned again because a lookup would shuffle both the rows and the variants.
        """
        survivors = self._fetch(
            self._deduplicated.survivors(), self._variants.size
        ).drop("score")
        # The generator stops Catalyst from pushing the filter down, which would clean the whole table.
        cleaned = cleaning.with_chart_names(survivors).selectExpr(
            *survivors.columns,
            "inline(array(struct(clean_track_name, clean_artist_name, track, artist)))",
        )
        valid = cleaned.filter(_HAS_BOTH_NAMES).withColumn("spelling", self._key)
        return self.matches.classed(valid.drop(*NAME_COLUMNS))

    @cached_property
    def _places(self) -> DataFrame:
        """The keys of the records to merge: source, source_id, spelling and merge order as `id`."""
        return self._line_up(
            self._deduplicated.survivors(), self._videos.rows.select("id", "spelling")
        )

    @staticmethod
    def _line_up(charts: DataFrame, videos: DataFrame) -> DataFrame:
        return union_all(
            df.selectExpr(
                "* except (id)",
                f"'{source}' as source",
                "id as source_id",
                f"cast(id + {offset} as {_POSITION_TYPE}) as id",
            )
            for df, source, offset in (
                (charts, "chart", 0),
                (videos, "youtube", _VIDEO_OFFSET),
            )
        )

    @cached_property
    def _merged(self) -> DedupResult:
        """The result of step 3, in which every merge target (`taker`) is kept."""
        max_rows = self._variants.size + self._videos.size
        return remove_duplicates(
            DedupCandidates.by_order(self._places, max_rows), self.matches.graph
        )

    def _regrouped(self) -> DataFrame:
        """Return (spelling, head) for the few spellings that step 3 merges with a lower key."""
        claims = self._merged.claims
        group_keys = claims.groupBy("taker").agg(F.min("spelling").alias("head"))
        joined = lookup_join(claims, group_keys, ["taker"], "inner")
        return stage(joined.filter("spelling != head").select("spelling", "head"))

    @cached_property
    def dataset(self) -> DataFrame:
        """One row per merged record, taking each column's first non-null value in merge order."""
        charts = self.chart_records.selectExpr(
            "id",
            "spelling",
            "clean_track_name as track_name",
            "clean_artist_name as artist_name",
            "chart_name",
            "position as chart_position",
            "chart_date",
            "track_name as original_title",
            "artist_name as original_artist",
        )
        videos = self._videos.rows.selectExpr(
            "id",
            "spelling",
            "final_track as track_name",
            "final_artist as artist_name",
            "view_count",
            "like_count",
            "duration_seconds",
            "title as original_title",
            "channel_title as original_artist",
        )
        first_non_null = (
            expr(f"min_by({column}, if({column} is null, null, id)) as {column}")
            for column in CLEANED_MUSIC_DATA.columns
        )
        # Step 3 never splits rows with the same spelling, so they need no join to its `claims`.
        combined = self._line_up(charts, videos).filter("id is not null")
        members = lookup_join(combined, self._regrouped(), ["spelling"])
        records = members.groupBy(coalesce("head", "spelling").alias("head")).agg(
            *first_non_null
        )
        return records.drop("head")

    @property
    def is_empty(self) -> bool:
        """True if neither table has a row with both names."""
        return not (self._variants.size or self._videos.size)

    def rows_read(self) -> dict[str, int]:
        """Return the input row count of each table."""
        return {
            "original_chart_records": self._variants.total,
            "original_youtube_records": self._videos.total,
        }

    def rows_removed(self) -> dict[str, int]:
        """Return the number of rows removed by steps 1 and 2, by reason."""
        valid_count = self._variants.total - self._variants.unnamed
        return {
            "chart_empty_removed": self._variants.unnamed,
            "chart_duplicates_removed": valid_count
            - self._deduplicated.survivors().count(),
            "video_invalid_removed": self._videos.unnamed,
        }

    def cross_source_pairs(self) -> DataFrame:
        """Return all matching pairs of chart records and videos, before merging."""
        self_edges = self._deduplicated.survivors().select("spelling", "spelling")
        charts = self.chart_records.selectExpr(
            "spelling",
            "id as chart_id",
            "clean_track_name as chart_track",
            "clean_artist_name as chart_artist",
        )
        videos = self._videos.rows.selectExpr(
            "spelling as partner",
            "id as video_row_id",
            "final_track as video_track",
            "final_artist as video_artist",
        )
        chart_edges = lookup_join(
            self.matches.graph.links.union(self_edges), charts, ["spelling"], "inner"
        )
        return lookup_join(videos, chart_edges, ["partner"], "inner").select(
            "chart_id",
            "video_row_id",
            "chart_track",
            "video_track",
            "chart_artist",
            "video_artist",
            *(
                similarity(lower(f"chart_{name}"), lower(f"video_{name}")).alias(
                    f"{name}_similarity"
                )
                for name in NAME_COLUMNS
            ),
        )

    def _destinations(self, source: str) -> DataFrame:
        """Map each step 3 input record from `source` to the unified row it belongs to."""
        is_chart = f"taker < {_VIDEO_OFFSET // 2}"
        return self._merged.assign(
            self._places.filter(f"source = '{source}'")
        ).selectExpr(
            "source_id",
            "if(removed_by is null, 'kept', 'merged') as fate",
            f"if({is_chart}, 'chart', 'youtube') as final_source",
            f"bigint(taker - if({is_chart}, 0, {_VIDEO_OFFSET})) as final_id",
        )

    def _routes(self) -> DataFrame:
        """Map each raw chart name pair, by `_HASH_COLUMNS`, to its `claims` and unified rows."""
        survivor_map, destinations = run_concurrently(
            self.charts.sparkSession,
            self._deduplicated.heirs,
            lambda: self._destinations("chart"),
        )
        claims = lookup_join(self._deduplicated.claims, survivor_map, ["taker"])
        claims = claims.withColumn("source_id", coalesce("heir", "taker"))
        claims = lookup_join(claims, destinations, ["source_id"], "inner").drop(
            "heir", "source_id"
        )
        name_hashes = (
            _with_name_hash(self._variants.rows)
            .select(*_HASH_COLUMNS, "spelling")
            .distinct()
        )
        lineage_lookup = lookup_join(name_hashes, claims, ["spelling"], "inner").drop(
            "spelling"
        )
        return _broadcast_if_small(*stage_with_count(lineage_lookup))

    def traced_charts(self) -> DataFrame:
        """Return every chart row with the lineage columns `fate`, `final_source` and `final_id`."""
        joined = lookup_join(
            _with_name_hash(self.charts), self._routes(), _HASH_COLUMNS
        )
        return joined.filter(f"taker is null or {WITHIN_CLAIM}").selectExpr(
            *self.charts.columns,
            """case when taker is null then 'dropped'
                    when id = taker and stop is null then fate else 'duplicate' end as fate""",
            "final_source",
            "final_id",
        )

    def traced_videos(self) -> DataFrame:
        """Return every video with the lineage columns `fate`, `final_source` and `final_id`."""
        destinations = self._destinations("youtube").withColumnRenamed(
            "source_id", "id"
        )
        return self.videos.join(destinations, "id", "left").fillna({"fate": "dropped"})

    def lineage(self) -> DataFrame:
        """Return (source, id, fate, final_source, final_id) for every row of both tables."""
        return union_all(
            df.selectExpr(
                f"'{source}' as source", "id", "fate", "final_source", "final_id"
            )
            for source, df in (
                ("chart", self.traced_charts()),
                ("youtube", self.traced_videos()),
            )
        )

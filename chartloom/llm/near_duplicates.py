"""Near-duplicate detection: HyperMinHash LSH, sketch filtering, then exact Jaccard verification.

Documents with identical shingle sets are first collapsed into one *node*, and nodes are bucketed
by LSH band. Only connected components (groups) are needed, so a pair is compared only while its
nodes are in different groups:

1. Compare each node with its *anchor*, the lowest node id that shares a bucket with it.
2. Merge buckets that still span several groups into *blocks* keyed by anchor (column `circle`), so
   a node is processed once rather than once per band. A block's *minority nodes* are those outside
   its largest group. If they fit in one comparison batch (*tile*), compare them with all members.
3. Otherwise the block is *oversized*. Compare its minority nodes with only two tiles of members,
   resampling while each round halves their count. This is linear, and merges nearly all of even a
   very large group of near duplicates.
4. Split the remaining oversized blocks by prefix filtering, which preserves every edge and prunes
   nodes that cannot match. Repeat step 3, then compare the last minority nodes with all members.

Candidates are never capped, so no pair that shares a band and meets the threshold is skipped.
A tile's pairs stay within its task; only spanning forest edges are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, arrow_udf, ceil, col, explode, expr

from chartloom.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    prepare_join_side,
    match_documents,
    row_hash,
    text_of,
    unwrap,
    wrap,
)
from chartloom.llm.hyperminhash import (
    band_keys,
    band_size_for,
    estimate_jaccard,
    sketch,
)
from chartloom.llm.words import (
    from_binary_array,
    from_list_array,
    hash_ngrams,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    iter_slices,
    split_words,
    to_binary_array,
    to_list_array,
    segment_sums,
)
from chartloom.operators.components import connected_components
from chartloom.operators.keyed import lookup_join
from chartloom.operators.staging import (
    stage,
    stage_with_count,
    stage_with_metrics,
    stage_result,
)
from chartloom.session import register_module_by_value, get_parallelism

register_module_by_value(__name__)

# Prune a pair if its estimated similarity is this many standard errors below the threshold.
STANDARD_ERRORS = 4.5

# Fixed per-node overhead, added to the shingle count when sizing tiles.
NODE_WEIGHT = 1_000

_MEMBER_COLUMNS = ["circle", "node", "weight"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. LSH misses a pair exactly at the threshold with probability at
    most `miss_rate`, and more similar pairs far less often. `tile_weight` bounds per-task memory.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 0.001
    tile_weight: int = 300_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and a threshold above 0 and up to 1"
            )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_words(
        words.vocabulary
    )[words.codes]

    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(padded_offsets[:-1], sizes)
    offsets = lengths_to_offsets(sizes)
    shingles = hash_ngrams([hashes[starts + position] for position in range(width)])
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][sizes > 0]] = True
    return shingles[distinct_mask], lengths_to_offsets(
        segment_sums(distinct_mask, offsets)
    )


def _shingle_summary(likeness: SimilarityConfig, *fields: str) -> Column:
    """Return a struct column of the requested shingle set features for the `text` column."""
    field_types = {
        "size": "long",
        "digest": "binary",
        "bands": "array<long>",
        "sketch": "binary",
        "shingles": "binary",
    }
    band_size = band_size_for(likeness.threshold, likeness.miss_rate)

    @arrow_udf(", ".join(f"{field} {field_types[field]}" for field in fields))
    def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                shingles, offsets = shingle_sets(
                    texts[row_slice], likeness.shingle_words
                )
                registers = sketch(shingles, offsets)
                bands = band_keys(registers, band_size)
                sums = [
                    segment_sums(h, offsets, np.uint64)
                    for h in (shingles, mix64(shingles))
                ]
                row_offsets = np.arange(len(offsets))
                features = {
                    "size": np.diff(offsets),
                    "digest": to_binary_array(np.column_stack(sums), row_offsets),
                    "bands": to_list_array(bands.ravel(), row_offsets * bands.shape[1]),
                    "sketch": to_binary_array(registers, row_offsets),
                    "shingles": to_binary_array(shingles, offsets),
                }
                yield pa.StructArray.from_arrays(
                    [features[field] for field in fields], fields
                )

    return compute_features("text").alias("facts")


def _find_candidate_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the nodes in a tile's candidate pairs, listing each probe's candidates in `partners`.

    A probe node (column `seeker`) is paired with targets in other groups that share a band with it.
    """
    nodes, groups, sizes, is_probe, is_target = (
        tile[name].to_numpy() for name in ("node", "group", "size", "seeker", "target")
    )
    registers = from_binary_array(tile["sketch"], np.uint16)[0].reshape(len(tile), -1)
    bands = from_list_array(tile["bands"])[0].reshape(len(tile), -1)
    candidates = [nodes[:0]] * len(tile)
    is_paired = np.zeros(len(tile), bool)
    for i in np.flatnonzero(is_probe):
        size_mask = np.minimum(sizes, sizes[i]) >= (threshold - 1e-9) * np.maximum(
            sizes, sizes[i]
        )
        is_reverse_pair = is_probe & is_target[i] & (nodes < nodes[i])
        targets = np.flatnonzero(
            is_target & size_mask & ~is_reverse_pair & (groups != groups[i])
        )
        targets = targets[(bands[targets] == bands[i]).any(axis=1)]
        estimate, num_buckets = estimate_jaccard(
            registers[i], registers[targets], sizes[i], sizes[targets]
        )
        margin = (
            STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / num_buckets)
            + 1 / num_buckets
        )
        targets = targets[estimate >= threshold - margin]
        if len(targets):
            candidates[i] = nodes[targets]
            is_paired[targets] = is_paired[i] = True
    adjacency = to_list_array(
        np.concatenate(candidates), lengths_to_offsets(list(map(len, candidates)))
    )
    return (
        tile.select(["tile", "node", "group"])
        .append_column("partners", adjacency)
        .filter(is_paired)
    )


def _verify_candidate_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Verify candidates by exact Jaccard similarity and return a spanning forest over groups."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    groups = tile["group"].to_numpy().copy()
    candidates, candidate_offsets = from_list_array(tile["partners"])
    shingles, offsets = from_binary_array(tile["shingles"], np.uint64)
    codes = np.unique(shingles, return_inverse=True)[1]
    sizes = np.diff(offsets)
    last_probe = np.full(len(codes), -1, np.int32)
    edges = {"one": [], "other": []}
    for i in np.flatnonzero(np.diff(candidate_offsets)):
        targets = np.searchsorted(
            nodes, candidates[candidate_offsets[i] : candidate_offsets[i + 1]]
        )
        targets = targets[groups[targets] != groups[i]]
        last_probe[codes[offsets[i] : offsets[i + 1]]] = i
        is_shared = (
            last_probe[codes[concat_ranges(offsets[targets], sizes[targets])]] == i
        )
        intersection = segment_sums(is_shared, lengths_to_offsets(sizes[targets]))
        union = sizes[i] + sizes[targets] - intersection
        is_match = intersection * threshold.denominator >= union * threshold.numerator
        matched_groups = np.unique(groups[targets[is_match]])
        edges["one"] += [groups[i]] * len(matched_groups)
        edges["other"] += matched_groups.tolist()
        groups[np.isin(groups, matched_groups)] = groups[i]
    return pa.table({name: pa.array(ids, pa.int64()) for name, ids in edges.items()})


def _join_groups(
    tiles: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compare each tile's probes with its targets and map `group` to its merged group, `joined`."""
    threshold = likeness.threshold
    num_partitions = get_parallelism(tiles.sparkSession)
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    candidates = (
        lookup_join(
            tiles, sets.select("node", "size", "bands", "sketch"), ["node"], "inner"
        )
        .repartition(num_partitions, "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _find_candidate_pairs(tile, threshold),
            "tile string, node long, group long, partners array<long>",
        )
    )
    edges = (
        lookup_join(
            candidates, sets.select("node", "shingles").hint("merge"), ["node"], "inner"
        )
        .repartition(num_partitions, "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _verify_candidate_pairs(tile, exact_threshold),
            "one long, other long",
        )
    )
    return connected_components(*stage_with_count(edges)).toDF("group", "joined")


def _star_tiles(anchors: DataFrame, tile_weight: int) -> DataFrame:
    """Build tiles that compare each anchor with the nodes assigned to it."""
    pairs = anchors.filter("node != first")
    part_counts = pairs.groupBy("first").agg(
        ceil(F.sum("weight") / tile_weight).alias("parts")
    )
    probes = part_counts.selectExpr(
        "first", "explode(sequence(0L, parts - 1)) as part", "first as node"
    )
    targets = lookup_join(pairs, part_counts, ["first"], "inner").selectExpr(
        "first", "pmod(xxhash64(node), parts) as part", "node"
    )
    return probes.union(targets).selectExpr(
        "concat_ws(' ', first, part) as tile",
        "node",
        "node as group",
        "node = first as seeker",
        "node != first as target",
    )


def _unresolved_blocks(
    members: DataFrame, anchors: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return (circle, node, weight) for members of buckets that still span several groups.

    A bucket's block id (`circle`) is the anchor of its lowest node.
    """
    buckets = members.join(groups, "node").groupBy("bucket", "first")
    unresolved = buckets.agg(expr("min(group) < max(group) as mixed")).filter("mixed")
    anchors = anchors.selectExpr("node as first", "first as circle")
    blocks = lookup_join(unresolved, anchors, ["first"], "inner").select(
        "bucket", "circle"
    )
    return (
        lookup_join(members, stage(blocks), ["bucket"], "inner")
        .select(*_MEMBER_COLUMNS)
        .distinct()
    )


def _prefix_filter_blocks(
    oversized: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Split oversized blocks by prefix filtering, so that every matching pair still shares a block.

    Shingles are ordered by frequency among these nodes. The entire overlap of two matching nodes
    lies at or after their rarest shared shingle (Xiao, Wang, Lin and Yu, 2008), so a node is
    indexed only by its prefix: the shingles followed by enough others to reach the threshold.
    """

    @arrow_udf("array<long>")
    def decode_shingles(shingles: pa.Array) -> pa.Array:
        return to_list_array(*from_binary_array(shingles, np.int64))

    node_sets = sets.join(oversized.select("node").distinct(), "node")
    postings = node_sets.select(
        "node", "size", explode(decode_shingles("shingles")).alias("shingle")
    )
    frequencies = prepare_join_side(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    rank_sql = (
        "row_number() over (partition by node order by count desc, shingle) as to_come"
    )
    ranked = lookup_join(postings, frequencies, ["shingle"], "inner").selectExpr(
        "* except (count)", rank_sql
    )
    min_similarity = threshold - 1e-9
    prefixes = stage(
        ranked.filter(f"to_come >= {min_similarity}d * size").join(oversized, "node")
    )

    join_keys = ["circle", "shingle"]
    min_sizes = prefixes.groupBy(*join_keys).agg(F.min("size").alias("smallest"))
    min_overlap = f"{min_similarity / (1 + min_similarity)}d * (size + smallest)"
    prefixes = stage(
        lookup_join(prefixes, min_sizes, join_keys, "inner").filter(
            f"to_come >= {min_overlap}"
        )
    )
    shingle_stats = prefixes.groupBy(*join_keys).agg(
        expr("min(node) as first"), expr("min(group) < max(group) as mixed")
    )
    unresolved = lookup_join(
        prefixes, shingle_stats.filter("mixed"), join_keys, "inner"
    )
    return unresolved.selectExpr("first as circle", "node", "weight").distinct()


def _partition_blocks(
    blocks: DataFrame, groups: DataFrame, tile_weight: int, seed: int
) -> tuple[DataFrame, dict[str, int]]:
    """Hash-partition each block that spans several groups into parts of about `tile_weight`.

    Minority nodes go to the outer parts, 0 to outer_parts - 1, and the largest group to the inner
    parts that follow. Also return the metrics `members` (total rows) and `crowd` (minority nodes in
    oversized blocks, i.e. those with more than one outer part).
    """
    members = stage(blocks.select(*_MEMBER_COLUMNS).join(groups, "node"))
    group_weights = members.groupBy("circle", "group").agg(
        F.sum("weight").alias("weight")
    )
    block_stats = group_weights.groupBy("circle").agg(
        expr("max_by(group, struct(weight, group)) as largest"),
        ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias("outer_parts"),
        ceil(F.max("weight") / tile_weight).alias("inner_parts"),
    )
    node_hash = f"xxhash64(node, {seed})"
    partitioned = lookup_join(
        members, block_stats.filter("outer_parts > 0"), ["circle"], "inner"
    ).selectExpr(
        "* except (largest)",
        f"""if(group = largest, outer_parts + pmod({node_hash}, inner_parts),
               pmod({node_hash}, outer_parts)) as part""",
    )
    minority_count_sql = "count_if(outer_parts > 1 and part < outer_parts)"
    return stage_with_metrics(partitioned, members="count(1)", crowd=minority_count_sql)


def _block_tiles(partitioned: DataFrame, on_trial: str = "false") -> DataFrame:
    """Build tiles that pair each outer part with itself and every later part.

    Blocks matching the SQL predicate `on_trial` are sampled instead: each outer part is paired only
    with the first outer part and the first inner part.
    """
    paired_parts = f"""case when part >= outer_parts then sequence(0L, outer_parts - 1)
                   when not ({on_trial}) then sequence(0L, outer_parts + inner_parts - 1)
                   when part = 0 then sequence(0L, outer_parts)
                   else array(0L, outer_parts) end"""
    selected = partitioned.filter(f"part <= outer_parts or not ({on_trial})")
    return selected.selectExpr("*", f"explode({paired_parts}) as met").selectExpr(
        "concat_ws(' ', circle, least(part, met), greatest(part, met)) as tile",
        "node",
        "group",
        "part <= met as seeker",
        "part >= met as target",
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return one row per member of each non-singleton bucket, with its size and lowest node."""
    banded = nodes.selectExpr(
        "node", f"size + {NODE_WEIGHT} as weight", "explode(bands) as bucket"
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.count("node").alias("members"), F.min("node").alias("first"))
        .filter("members > 1")
    )
    return stage(
        lookup_join(banded, prepare_join_side(shared_buckets), ["bucket"], "inner")
    )


def _node_groups(
    texts: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return (node, group) for every node that shares a bucket with another node."""
    members = _bucket_members(nodes)
    candidate_keys = prepare_join_side(
        nodes.select("node", *DOCUMENT_KEY).join(
            members.select("node").distinct(), "node"
        )
    )
    sets = stage(
        lookup_join(texts, candidate_keys, DOCUMENT_KEY, "inner")
        .select("node", "text")
        .distinct()
        .select(
            "node", _shingle_summary(likeness, "size", "bands", "sketch", "shingles")
        )
        .select("node", "facts.*")
    )

    def merge_groups(groups: DataFrame, tiles: DataFrame) -> DataFrame:
        joined = lookup_join(groups, _join_groups(tiles, sets, likeness), ["group"])
        return stage(joined.selectExpr("node", "coalesce(joined, group) as group"))

    anchors = stage(
        members.groupBy("node", "weight").agg(F.min("first").alias("first"))
    )
    groups = sets.selectExpr("node", "node as group")
    groups = merge_groups(groups, _star_tiles(anchors, likeness.tile_weight))
    blocks = _unresolved_blocks(members, anchors, groups)
    prev_minority_count = inf
    is_split = False
    for seed in count():
        partitioned, metrics = _partition_blocks(
            blocks, groups, likeness.tile_weight, seed
        )
        oversized = partitioned.filter("outer_parts > 1").select(
            *_MEMBER_COLUMNS, "group"
        )
        if 0 < metrics["crowd"] <= prev_minority_count / 2:
            groups = merge_groups(
                groups, _block_tiles(partitioned, on_trial="outer_parts > 1")
            )
            blocks = oversized
            prev_minority_count = metrics["crowd"]
        elif metrics["crowd"] and not is_split:
            sub_blocks = _prefix_filter_blocks(oversized, sets, likeness.threshold)
            blocks = sub_blocks.union(
                partitioned.filter("outer_parts = 1").select(*_MEMBER_COLUMNS)
            ).distinct()
            prev_minority_count, is_split = inf, True
        else:
            break
    return (
        merge_groups(groups, _block_tiles(partitioned))
        if metrics["members"]
        else groups
    )


def _assign_groups(
    documents: DataFrame, likeness: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's `DOCUMENT_KEY`, shingle count (`size`) and group's lowest key (`first`)."""
    texts = documents.select(
        *document_key(id_column, text_column), text_of(text_column).alias("text")
    )
    sort_key = "struct(id is null as unnamed, id, text_hash)"

    def compute_groups() -> DataFrame:
        features = texts.select(
            *DOCUMENT_KEY, _shingle_summary(likeness, "size", "digest", "bands")
        )
        rows = stage(features.select(*DOCUMENT_KEY, "facts.*"))
        nodes = stage(
            rows.filter("size > 0")
            .groupBy("digest", "size")
            .agg(expr(f"min({sort_key}) as first"), any_value("bands").alias("bands"))
            .selectExpr(
                "*",
                "first.id",
                "first.text_hash",
                "monotonically_increasing_id() as node",
            )
        )
        grouped = nodes.join(
            _node_groups(texts, nodes, likeness), "node", "left"
        ).selectExpr("digest", "first", "coalesce(group, node) as group")
        canonical_keys = grouped.groupBy("group").agg(F.min("first").alias("first"))
        by_digest = lookup_join(
            grouped.drop("first"), canonical_keys, ["group"], "inner"
        )
        return lookup_join(rows, by_digest, ["digest"]).selectExpr(
            *DOCUMENT_KEY, "size", f"coalesce(first, {sort_key}) as first"
        )

    return stage_result(documents.sparkSession, compute_groups)


def near_duplicate_groups(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles` and `component_id`, the lowest id in its component.

    Texts that are null or have no words never match. Rows with duplicate ids are each evaluated on
    their own text. `component_id` is null only if all ids in the component are null. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    return _assign_groups(documents, likeness, id_column, text_column).select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row with the lowest id per `near_duplicate_groups` component.

    Rows without words belong to no group and are all retained. All columns are preserved,
    regardless of their names, and empty input returns no rows.
    """
    assignments = _assign_groups(documents, likeness, id_column, text_column).filter(
        "size > 0"
    )
    is_canonical = expr("id <=> first.id and text_hash = first.text_hash").alias(
        "is_first"
    )
    duplicate_keys = stage(
        assignments.groupBy(*DOCUMENT_KEY, is_canonical)
        .count()
        .filter("count > 1 or not is_first")
    )
    unique_rows = match_documents(
        documents, duplicate_keys, "left_anti", id_column, text_column
    )
    repeated_canonical_keys = duplicate_keys.filter("is_first")
    if repeated_canonical_keys.isEmpty():
        return unique_rows
    copies = match_documents(
        documents, repeated_canonical_keys, "left_semi", id_column, text_column
    )
    copies = wrap(
        copies, *document_key(id_column, text_column), row_hash(copies).alias("tie")
    )
    deduplicated = copies.groupBy(*DOCUMENT_KEY).agg(expr("min_by(row, tie) as row"))
    return unique_rows.union(unwrap(deduplicated))

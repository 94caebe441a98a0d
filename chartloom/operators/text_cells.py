"""The segment join of `near_texts` for an index that is too large to broadcast.

A text has hundreds of probes, and texts that share a word collide in dozens of buckets, so neither
probes nor collisions are materialized as rows. Spark groups indexed texts of the same length into
a *cell*, and replicates each probe text once per possible match length. Each task matches segments
with vectorized array operations, and emits a pair only if its longest common subsequence (LCS) is
long enough.

Characters are compared by character class, which can cause false positives but no false negatives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from chartloom.operators.keyed import union_all
from chartloom.operators.search import Search
from chartloom.operators.tiles import salt_skewed_keys
from chartloom.session import register_module_by_value, get_parallelism

register_module_by_value(__name__)

# Segments per group, excluding the extra one. Larger groups give more selective keys but more probes.
GROUP_SIZE = 5

_NUM_CHAR_CLASSES = 32
_HASH_MULTIPLIER = 0x9E3779B1

# Roughly how many bucket collisions, and how many pairs that passed the bitmask filters,
# a task keeps in memory at a time.
_COMPARISON_BATCH_SIZE = 1 << 16
_CANDIDATE_BATCH_SIZE = 1 << 20

_Pairs = tuple[np.ndarray, np.ndarray]


class _TextBatch:
    """A batch of equal-length texts. `kinds` holds their character classes, by (position, text)."""

    def __init__(self, rows: pa.Table, side: str, field: str):
        self.entries = rows[side].combine_chunks()
        self.count = len(rows)
        self.block = rows["block"].to_numpy()
        self.family = rows["family"].to_numpy()
        texts = pc.struct_field(self.entries, ["item", field]).to_pylist()
        self.length = len(texts[0])
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.kinds = (
            (code_points % _NUM_CHAR_CLASSES)
            .astype(np.uint8)
            .reshape(self.count, self.length)
            .T.copy()
        )

        self._prefixes = np.zeros((self.length + 1, self.count), np.uint32)
        count_masks = np.zeros((4, self.count), np.uint64)
        for pos, char_classes in enumerate(self.kinds):
            self._prefixes[pos + 1] = (
                self._prefixes[pos] * _HASH_MULTIPLIER + char_classes
            )
            bit = np.uint64(1) << char_classes
            count_masks[1:] |= count_masks[:-1] & bit
            count_masks[0] |= bit
        # Two 64-bit words: the classes that occur at least once and twice, then three and four times.
        self.profile = count_masks[::2] | count_masks[1::2] << _NUM_CHAR_CLASSES

    @cached_property
    def places(self) -> np.ndarray:
        """Position bitmasks, indexed by text and then character class. Limited to 64 positions."""
        masks = np.zeros(self.count * _NUM_CHAR_CLASSES, np.uint64)
        text_offsets = np.arange(self.count) * _NUM_CHAR_CLASSES
        for pos, char_classes in enumerate(self.kinds):
            masks[text_offsets + char_classes] |= np.uint64(1 << pos)
        return masks

    def buckets(self, spans: list[tuple[int, int]], num_bits: int) -> np.ndarray:
        """Hash each text's block and its (start, end) segments to a bucket ID of `num_bits` bits."""
        key = self.block.astype(np.uint32)
        for start, end in spans:
            segment_hash = self._prefixes[end] - self._prefixes[start] * pow(
                _HASH_MULTIPLIER, end - start, 1 << 32
            )
            key = ((key ^ key >> 15) + segment_hash) * _HASH_MULTIPLIER
        return (key >> 32 - num_bits).astype(np.int64)


def _segment_alignments(
    probe_length: int, indexed_length: int, min_lcs: int, pair_segments: bool
) -> dict[tuple, list[list]]:
    """Map the unchanged segments of an indexed text to their possible spans in a probe text."""
    max_x = indexed_length - min_lcs
    max_y = probe_length - min_lcs
    max_deletions = max_x + max_y
    num_segments = max_deletions + (
        2 + max_deletions // GROUP_SIZE if pair_segments else 1
    )
    bounds = [i * indexed_length // num_segments for i in range(num_segments + 1)]
    alignments = defaultdict(list)

    def add_alignment(*segment_shifts: tuple[int, int]) -> None:
        spans = tuple((bounds[i], bounds[i + 1]) for i, _ in segment_shifts)
        shifted_spans = [
            (start + shift, end + shift)
            for (start, end), (_, shift) in zip(spans, segment_shifts)
        ]
        if all(start >= 0 and end <= probe_length for start, end in shifted_spans):
            alignments[spans].append(shifted_spans)

    for x, y in product(range(max_x + 1), range(max_y + 1)):
        if not pair_segments:
            add_alignment((x + y, y - x))
            continue
        group = (x + y) // GROUP_SIZE
        for x2, y2 in product(range(x, max_x + 1), range(y, max_y + 1)):
            if (x2 + y2) // GROUP_SIZE == group:
                add_alignment((x + y + group, y - x), (x2 + y2 + group + 1, y2 - x2))
    return alignments


def _expand_ranges(starts: np.ndarray, ends: np.ndarray) -> Iterator[_Pairs]:
    """Yield batches of (row, position) for every position in each row's range [start, end)."""
    rows = np.flatnonzero(ends > starts)
    sizes = ends[rows] - starts[rows]
    offsets, batch_start = np.cumsum(sizes) - sizes, 0
    while batch_start < len(rows):
        batch = slice(
            batch_start,
            np.searchsorted(offsets, offsets[batch_start] + _COMPARISON_BATCH_SIZE),
        )
        base_positions = np.repeat(
            starts[rows[batch]] - offsets[batch] + offsets[batch_start], sizes[batch]
        )
        yield np.repeat(rows[batch], sizes[batch]), base_positions + np.arange(
            len(base_positions)
        )
        batch_start = batch.stop


def _generate_candidates(
    probe: _TextBatch, indexed: _TextBatch, min_lcs: int, pair_segments: bool
) -> Iterator[_Pairs]:
    """Yield bucket collisions with similar character profiles. Same-family pairs are never generated."""
    max_deletions = probe.length + indexed.length - 2 * min_lcs
    num_bits = indexed.count.bit_length() + 2
    has_families = indexed.family.max() >= 0 and probe.family.max() >= 0
    for spans, alignments in _segment_alignments(
        probe.length, indexed.length, min_lcs, pair_segments
    ).items():
        buckets = indexed.buckets(spans, num_bits)
        bucket_offsets = np.cumsum(
            np.bincount(buckets + 1, minlength=(1 << num_bits) + 1)
        )
        keys = (buckets << 32) + indexed.family + 1
        order = np.argsort(keys)
        keys = keys[order]
        profile = indexed.profile[0][order]
        for shifted_spans in alignments:
            probe_buckets = probe.buckets(shifted_spans, num_bits)
            bounds = [bucket_offsets[probe_buckets], bucket_offsets[1:][probe_buckets]]
            if has_families:
                family_keys = (probe_buckets << 32) + probe.family + 1
                bounds[1:1] = np.searchsorted(
                    keys, [family_keys, family_keys + (probe.family >= 0)]
                )
            for starts, ends in zip(bounds[::2], bounds[1::2]):
                for probe_ids, positions in _expand_ranges(starts, ends):
                    hamming_distance = np.bitwise_count(
                        probe.profile[0][probe_ids] ^ profile[positions]
                    )
                    if len(
                        matches := np.flatnonzero(hamming_distance <= max_deletions)
                    ):
                        yield probe_ids[matches], order[positions[matches]]


def _filter_by_char_overlap(
    probe: _TextBatch, indexed: _TextBatch, min_lcs: int, pair_segments: bool
) -> Iterator[np.ndarray]:
    """Yield same-block candidate pairs with enough character overlap, each encoded as one integer."""
    buffer, buffer_size = [], 0
    for probe_ids, indexed_ids in _generate_candidates(
        probe, indexed, min_lcs, pair_segments
    ):
        extra = missing = 0
        for probe_mask, indexed_mask in zip(probe.profile, indexed.profile):
            probe_mask = probe_mask[probe_ids]
            indexed_mask = indexed_mask[indexed_ids]
            extra += np.bitwise_count(probe_mask & ~indexed_mask)
            missing += np.bitwise_count(indexed_mask & ~probe_mask)
        within_limit = (extra <= probe.length - min_lcs) & (
            missing <= indexed.length - min_lcs
        )
        probe_ids = probe_ids[within_limit]
        indexed_ids = indexed_ids[within_limit]
        buffer.append(
            (indexed_ids * probe.count + probe_ids)[
                probe.block[probe_ids] == indexed.block[indexed_ids]
            ]
        )
        buffer_size += len(buffer[-1])
        if buffer_size >= _CANDIDATE_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer, buffer_size = [], 0
    if buffer_size:
        yield np.concatenate(buffer)


def _find_lcs_matches(
    probe: _TextBatch, indexed: _TextBatch, min_lcs: int, pair_segments: bool
) -> Iterator[_Pairs]:
    """Yield pairs with an LCS length of at least `min_lcs`, using bit-parallel LCS (Hyyrö, 2004)."""
    for pairs in _filter_by_char_overlap(probe, indexed, min_lcs, pair_segments):
        pairs.sort()
        indexed_ids, probe_ids = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], probe.count
        )
        unmatched = ~np.zeros(len(probe_ids), np.uint64)
        text_offsets = indexed_ids * _NUM_CHAR_CLASSES
        for char_classes in probe.kinds:
            match_bits = (
                unmatched & indexed.places[text_offsets + char_classes[probe_ids]]
            )
            unmatched = (unmatched + match_bits) | (unmatched - match_bits)
        if len(matches := np.flatnonzero(np.bitwise_count(~unmatched) >= min_lcs)):
            yield probe_ids[matches], indexed_ids[matches]


def _join_cell(
    rows: pa.Table, field: str, large_block_threshold: int
) -> Iterator[list[pa.Array]]:
    """Yield the `p` and `i` entries of a cell's candidate pairs. Each input row has one of the two."""
    family_ids = (
        rows["family"].combine_chunks().dictionary_encode().indices.fill_null(-1)
    )
    rows = rows.drop_columns("family").append_column("family", family_ids)
    is_probe = rows["common"].is_valid()
    rows, indexed_rows = rows.filter(is_probe), rows.filter(pc.invert(is_probe))
    if not len(rows) or not len(indexed_rows):
        return
    indexed = _TextBatch(indexed_rows, "i", field)
    lengths = pc.struct_field(rows["p"], "length")
    for length in lengths.unique():
        probe_rows = rows.filter(pc.equal(lengths, length))
        probe = _TextBatch(probe_rows, "p", field)
        min_lcs = probe_rows["common"][0].as_py()
        for probe_ids, indexed_ids in _find_lcs_matches(
            probe, indexed, min_lcs, indexed.count > large_block_threshold
        ):
            yield [probe.entries.take(probe_ids), indexed.entries.take(indexed_ids)]


def join_in_cells(
    probe_df: DataFrame,
    indexed_df: DataFrame,
    field: str,
    num_partitions: int,
    search: Search,
    family_col: str | None = None,
) -> DataFrame:
    """Return candidate pairs as structs `p` (probe) and `i` (indexed) of item, length and guest.

    Both inputs have those columns, plus `block`, `crowded` and `sought` (the indexed text's length,
    at most 64). Blocks not flagged `crowded` are hashed into `num_partitions` groups that share
    cells. A cell with too many texts on either side is split by salting. The result may contain
    duplicate pairs. The items of the two sides only need to have `field` in common.
    """

    def build_entries(texts: DataFrame, min_lcs: str) -> DataFrame:
        return texts.selectExpr(
            "struct(item, length, guest) as entry",
            "block",
            f"{family_col or 'int(null)'} as family",
            f"{min_lcs} as common",
            f"if(crowded, block, pmod(block, {num_partitions})) as part",
            "sought",
        )

    probe_df = build_entries(probe_df, search.fewest_common("length", "sought"))
    sides = probe_df.where("common <= least(entry.length, sought)"), build_entries(
        indexed_df, "int(null)"
    )
    cell_keys = ["part", "sought"]
    for salt_col in ("offered_tile", "seeking_tile"):
        sides = salt_skewed_keys(*sides, cell_keys, "entry", search.texts_per_cell)
        sides = [side.withColumnRenamed("tile", salt_col) for side in reversed(sides)]
        cell_keys = [*cell_keys, salt_col]
    rows = union_all(
        side.withColumnRenamed("entry", name) for side, name in zip(sides, "pi")
    )

    schema = rows.select("p", "i").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    large_block_threshold = search.crowded_block

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in _join_cell(
            pa.Table.from_batches(batches), field, large_block_threshold
        ):
            yield pa.record_batch(pairs, schema=arrow_schema)

    # Cells are small but compute-heavy, so set the partition count to prevent coalescing by size.
    cells = rows.repartition(
        max(2 * get_parallelism(rows.sparkSession), num_partitions), *cell_keys
    )
    return cells.groupBy(*cell_keys).applyInArrow(join_batches, schema)

"""A Merkle manifest of a dataset: one root digest, and an inclusion proof for every row.

Every row is a leaf. The leaves of each *partition*, such as a language, are sorted by id and form
a tree. The roots of these trees, the *subroots*, form a top-level tree. A parent is the digest of
its children's digests. Digests are SHA-256 in lowercase hexadecimal, concatenated as strings.

Each level is built with one pivot: conditional aggregates put a parent's children into one column
per slot. All those columns together give the parent, and all but a child's own give its siblings.
No group has more than `fanout` rows, so a partition of any size is distributed across all tasks.
Text is hashed map-side; only digests are shuffled.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    transform,
)

from chartloom import files
from chartloom.llm.frames import prepare_join_side, named, unwrap, wrap
from chartloom.operators.keyed import lookup_join, union_all
from chartloom.operators.ordering import number_rows
from chartloom.operators.staging import stage, stage_with_count, stage_with_metrics

_EMPTY_PROOF = "cast(array() as array<struct<before: string, after: string>>)"


@dataclass(frozen=True)
class ManifestLayout:
    """The ordered columns hashed into each leaf, the id and partition columns, and the fanout."""

    columns: tuple[str, ...]
    id_column: str
    part_column: str
    fanout: int = 8

    def __post_init__(self):
        if self.fanout < 2 or not self.columns:
            raise ValueError(
                "a manifest needs a column to cover, and a fanout of 2 or more"
            )

    @property
    def slots(self) -> list[str]:
        """The names of the columns that hold a parent's child digests."""
        return [f"slot_{slot}" for slot in range(self.fanout)]

    def leaf(self) -> Column:
        """Return a row's digest, encoding null as "-" and other values as "<byte count>:<text>"."""
        values = [named(name).cast("string") for name in self.columns]
        encoded = (
            concat(octet_length(text).cast("string"), lit(":"), text) for text in values
        )
        return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def root_from_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the root from a leaf and its inclusion proof; return null for a null leaf."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the digest of all siblings in a proof, ordered bottom-up and left to right."""
    siblings = transform(proof, lambda step: concat(step["before"], step["after"]))
    return sha2(array_join(siblings, ""), 256)


def _build_tree_levels(
    leaves: DataFrame, max_width: int, layout: ManifestLayout
) -> list[DataFrame]:
    """Build the levels of one or more Merkle trees, leaves first.

    Each node has its `tree`, its index (`place`) among its level's `width` nodes, and its `digest`.
    """
    levels, fanout = [leaves], layout.fanout
    children = [
        expr(f"max(if(slot = {slot}, digest, null)) as {name}")
        for slot, name in enumerate(layout.slots)
    ]
    while max_width > 1:
        child_nodes = (
            levels[-1]
            .filter("width > 1")
            .selectExpr(
                "tree",
                f"place div {fanout} as place",
                f"(width + {fanout - 1}) div {fanout} as width",
                f"place % {fanout} as slot",
                "digest",
            )
        )
        parents = child_nodes.groupBy("tree", "place", "width").agg(*children)
        digest = sha2(concat_ws("", *layout.slots), 256)
        levels.append(stage(parents.withColumn("digest", digest)))
        max_width = -(-max_width // fanout)
    return levels


def _with_proofs(levels: list[DataFrame], layout: ManifestLayout) -> DataFrame:
    """Return the leaf level with inclusion proofs, propagated down from each tree's root."""

    def build_siblings_expr(operator: str) -> str:
        slot_exprs = (
            f"if({slot} {operator} place % {layout.fanout}, run.{name}, null)"
            for slot, name in enumerate(layout.slots)
        )
        return f"concat_ws('', {', '.join(slot_exprs)})"

    step = f"struct({build_siblings_expr('<')} as before, {build_siblings_expr('>')} as after)"
    with_proofs = levels[-1].selectExpr("*", f"{_EMPTY_PROOF} as proof")
    for nodes in reversed(levels[:-1]):
        parents = with_proofs.selectExpr(
            "tree",
            "place as parent",
            f"struct({', '.join(layout.slots)}) as run",
            "proof",
        )
        nodes = nodes.selectExpr("*", f"place div {layout.fanout} as parent")
        # Use a sort-merge join: proofs are repetitive, so shuffle bytes greatly understate their size.
        with_proofs = lookup_join(
            nodes, parents.hint("merge"), ["tree", "parent"]
        ).selectExpr(
            "* except (parent, run, proof)",
            f"if(run is null, {_EMPTY_PROOF}, array_prepend(proof, {step})) as proof",
        )
    return with_proofs


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest, as returned by `build_manifest`.

    `levels` holds the levels of the per-partition trees. `parts` has one row per partition: its key
    (`tree`), its number of `rows`, its `subroot`, and the `upper_proof` from there to the `root`.
    """

    layout: ManifestLayout
    root: str | None
    levels: list[DataFrame]
    parts: DataFrame

    def proofs(self) -> DataFrame:
        """Return (id, leaf, subroot, root, proof) for every row.

        A proof has one step per level: the concatenated siblings `before` and `after` the node.
        """
        return self._proved(self.levels[0])

    def verify(self, df: DataFrame) -> DataFrame:
        """Return `proofs` plus the `folded_root` recomputed from `df` and a `verified` flag.

        Entries are matched to `df` by id. Among duplicates, an unchanged row is preferred, then
        the row with the lowest digest. If no row matches, `folded_root` is null.
        """
        input_digests = stage(
            df.select(named(self.layout.id_column), self.layout.leaf())
            .toDF("id", "digest")
            .distinct()
        )
        exact_lookup = input_digests.selectExpr("*", "digest as same")
        min_digests = input_digests.groupBy("id").agg(F.min("digest").alias("lowest"))
        entries = lookup_join(
            lookup_join(self.levels[0], exact_lookup, ["id", "digest"]),
            min_digests,
            ["id"],
        )
        entries = entries.selectExpr(
            "* except (same, lowest)", "coalesce(same, lowest) as found"
        )
        recomputed = self._proved(
            entries, root_from_proof("found").alias("folded_root")
        )
        return recomputed.withColumn("verified", expr("folded_root <=> root"))

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return added or modified rows: those whose digest matches no leaf of the manifest."""
        hashed = wrap(df, self.layout.leaf().alias("digest"))
        leaf_digests = prepare_join_side(self.levels[0].select("digest").distinct())
        return unwrap(hashed.join(leaf_digests, "digest", "left_anti"))

    def write(self, folder: str) -> None:
        """Save the manifest in a new folder. `manifest.json`, with the root, is written last."""
        for index, level in enumerate(self.levels):
            level.write.parquet(f"{folder}/level-{index}")
        self.parts.write.parquet(f"{folder}/parts")
        metadata = {
            "root": self.root,
            "levels": len(self.levels),
            "layout": asdict(self.layout),
        }
        files.write_text(
            self.parts.sparkSession, f"{folder}/manifest.json", [json.dumps(metadata)]
        )

    def _proved(self, leaves: DataFrame, *extra_columns: Column) -> DataFrame:
        partition_proofs = _with_proofs([leaves, *self.levels[1:]], self.layout)
        return (
            lookup_join(
                partition_proofs, prepare_join_side(self.parts), ["tree"], "inner"
            )
            .withColumn("proof", concat("proof", "upper_proof"))
            .select(
                "id",
                col("digest").alias("leaf"),
                "subroot",
                lit(self.root).cast("string").alias("root"),
                "proof",
                *extra_columns,
            )
        )


def build_manifest(df: DataFrame, layout: ManifestLayout) -> Manifest:
    """Build a manifest over the full values of all rows, ignoring columns outside the layout.

    Partitions and ids sort ascending, nulls first, and strings compare by UTF-8 bytes. Ties on id
    are broken by digest, and each duplicate row gets its own leaf. A group of fewer than `fanout`
    nodes is still hashed, even a single node, unless it is the only one in its level: a sole leaf
    is its partition's subroot, and a sole subroot is the root. An empty table has no entries and
    a root of None.
    """
    hashed = df.select(
        named(layout.part_column), named(layout.id_column), layout.leaf()
    )
    hashed, row_count = stage_with_count(hashed.toDF("tree", "id", "digest"))
    numbered = stage(number_rows(hashed, hashed.columns, "number", 0, row_count))
    sizes, metrics = stage_with_metrics(
        numbered.groupBy("tree").agg(
            F.min("number").alias("first"), count("*").alias("width")
        ),
        parts="count(1)",
        widest="coalesce(max(width), 0)",
    )
    leaves = lookup_join(numbered, sizes, ["tree"], "inner").selectExpr(
        "tree", "number - first as place", "width", "digest", "id"
    )
    levels = _build_tree_levels(leaves, metrics["widest"], layout)

    tree_roots = union_all(
        level.filter("width = 1").select("tree", "digest") for level in levels
    )
    tree_roots = number_rows(
        lookup_join(tree_roots, sizes, ["tree"]), ["tree"], "place", 0, metrics["parts"]
    )
    subroots = tree_roots.selectExpr(
        "tree as part", "width as rows", "place", "digest"
    ).selectExpr("*", "0 as tree", f"{metrics['parts']}L as width")
    upper_levels = _build_tree_levels(stage(subroots), metrics["parts"], layout)
    partitions = _with_proofs(upper_levels, layout).selectExpr(
        "part as tree", "rows", "digest as subroot", "proof as upper_proof"
    )
    root_row = upper_levels[-1].first()
    return Manifest(layout, root_row and root_row["digest"], levels, partitions)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load a manifest saved by `Manifest.write`."""
    metadata = json.loads(files.read_text(spark, f"{folder}/manifest.json"))
    layout = ManifestLayout(
        **metadata["layout"] | {"columns": tuple(metadata["layout"]["columns"])}
    )
    levels = [
        spark.read.parquet(f"{folder}/level-{index}")
        for index in range(metadata["levels"])
    ]
    return Manifest(
        layout, metadata["root"], levels, spark.read.parquet(f"{folder}/parts")
    )

"""Small test corpora and brute-force reference helpers."""

import os
import re
import struct
import zlib
from hashlib import sha256
from itertools import batched, groupby, product
from pathlib import Path

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "  leading and   trailing  ",
    "line\n\nbreaks \n and\r\nreturns;\r\n",
    "it's <s> </s> <unk> <0x41> <|endoftext|> a<|endoftext|>b",
    "no\xa0 break\u2003 wide\u3000 \u180e \x85 \x1c ▁under▁ ▁",
    "ÉCOLE e\u0301cole ǅ İ ß 漢字かな 🎵🎵 \x00 12345.678",
    "x" * 3000,
]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row id text_hash size Key rank position content origin handle length group node host path "
    "rule verdict ruling counts n_tokens shard slot target repeats epochs toxicity perplexity "
    "kept held_out facts tie of weight _place _slice odd.name"
).split()

_WORDS = [
    "".join(parts) for parts in product("bdklmnrst", "aeiou", "lmnrs", ["", "a", "o"])
]
_FREQUENCIES = [1 / rank for rank in range(1, len(_WORDS) + 1)]


def generate_text(rng, num_words):
    return " ".join(rng.choices(_WORDS, _FREQUENCIES, k=num_words))


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame with three partitions, padding short tuples with nulls."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'own' as `{name}`" for name in CONFLICTING_COLUMNS),
        "map(1, 2) as extra",
    )


def min_component_ids(ids, edges):
    """Return the minimum id in each row's connected component; `edges` are row index pairs."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for row in components[dst]:
                components[row] = components[src]
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]


def crc_of_ids(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def reference_manifest(rows, fanout):
    """Yield (id, leaf, subroot, root, proof digest, recomputed root) for each row.

    Input rows are (partition, id, original values, current values).
    """

    def digest(texts):
        return sha256("".join(texts).encode()).hexdigest()

    def hash_leaf(values):
        return digest(
            "-" if v is None else f"{len(str(v).encode())}:{v}" for v in values
        )

    def build_tree(nodes):
        paths, positions = [[] for _ in nodes], range(len(nodes))
        while len(nodes) > 1:
            batches = list(batched(nodes, fanout))
            for path, (batch, offset) in zip(
                paths, (divmod(pos, fanout) for pos in positions)
            ):
                path.append((batches[batch][:offset], batches[batch][offset + 1 :]))
            nodes, positions = list(map(digest, batches)), [
                pos // fanout for pos in positions
            ]
        return nodes[0], paths

    def sort_key(row):
        return (
            row[0] is not None,
            (row[0] or "").encode(),
            row[1] is not None,
            row[1],
            hash_leaf(row[2]),
        )

    partitions = [
        list(partition)
        for _, partition in groupby(sorted(rows, key=sort_key), lambda row: row[0])
    ]
    trees = [
        build_tree([hash_leaf(row[2]) for row in partition]) for partition in partitions
    ]
    root, upper_paths = build_tree([subroot for subroot, _ in trees])
    for partition, (subroot, paths), upper_path in zip(partitions, trees, upper_paths):
        for (_, row_id, values, current_values), path in zip(partition, paths):
            node_hash = hash_leaf(current_values)
            siblings = []
            for left, right in path + upper_path:
                node_hash = digest([*left, node_hash, *right])
                siblings += [*left, *right]
            yield row_id, hash_leaf(values), subroot, root, digest(siblings), node_hash

"""DataFrame helpers that implement the input conventions shared by the corpus operators.

* Null text is treated as an empty string.
* Ids may be null or duplicated, so a document is identified by both its id and its text.
* An added column replaces an input column of the same name; other input columns never collide
  with an operator's working columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from chartloom.operators.keyed import lookup_join
from chartloom.operators.staging import stage, stage_with_metrics

DOCUMENT_KEY = ["id", "text_hash"]

# Tables up to this estimated size are broadcast; larger ones are shuffled.
BROADCAST_BYTES = 64 << 20


def named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_of(name: str) -> Column:
    """Return a text column, replacing nulls with empty strings and malformed UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(named(name).cast("string")), lit(""))


def document_key(id_column: str, text_column: str) -> list[Column]:
    """Return the column expressions for `DOCUMENT_KEY`."""
    return [
        named(id_column).alias("id"),
        xxhash64(named(text_column)).alias("text_hash"),
    ]


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns that Spark can hash, for use as a deterministic tiebreaker."""
    hashable_columns = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(lit(0), *map(named, hashable_columns))


def wrap(rows: DataFrame, *working_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `working_columns`."""
    return rows.select(struct(*map(named, rows.columns)).alias("row"), *working_columns)


def unwrap(rows: DataFrame, *added: str) -> DataFrame:
    """Restore the input columns nested by `wrap`, followed by the working columns in `added`."""
    replaced_columns = {name.lower() for name in added}
    retained_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced_columns
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in retained_columns), *added
    )


def _stage_with_join_hint(lookup_df: DataFrame) -> tuple[DataFrame, bool]:
    row_bytes_sql = (
        f"64L + octet_length(string(struct({', '.join(lookup_df.columns)})))"
    )
    staged, metrics = stage_with_metrics(
        lookup_df, size=f"coalesce(sum({row_bytes_sql}), 0)"
    )
    can_broadcast = metrics["size"] <= BROADCAST_BYTES
    return (broadcast(staged) if can_broadcast else staged.hint("merge")), can_broadcast


def prepare_join_side(lookup_df: DataFrame) -> DataFrame:
    """Stage a narrow table for a join, broadcasting it if small to avoid shuffling the texts."""
    return _stage_with_join_hint(lookup_df)[0]


def join_for_reuse(texts: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join on `key`, shuffling `texts` at most once however often the result is read."""
    hinted_df, can_broadcast = _stage_with_join_hint(lookup_df)
    joined = texts.join(hinted_df, key)
    return joined if can_broadcast else stage(joined)


def match_documents(
    documents: DataFrame, keys: DataFrame, how: str, id_column: str, text_column: str
) -> DataFrame:
    """Semi join or anti join `documents` with `keys` on the `DOCUMENT_KEY` columns."""
    keyed = wrap(documents, *document_key(id_column, text_column))
    keys = prepare_join_side(keys.select(*DOCUMENT_KEY).distinct())
    return unwrap(lookup_join(keyed, keys, DOCUMENT_KEY, how))

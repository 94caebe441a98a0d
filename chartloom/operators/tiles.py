"""Key salting that distributes a many-to-many join across tasks based on its output size.

Adaptive query execution (AQE) splits skewed joins by input size in bytes. A key with a few thousand
narrow rows on each side is far below that threshold, yet produces millions of pairs in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chartloom.operators.keyed import lookup_join
from chartloom.operators.staging import stage_with_count


def salt_skewed_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    key_columns: Sequence[str],
    hash_column: str,
    rows_per_tile: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a `tile` salt column to both sides; including it in the join key yields the same pairs.

    Each key's right rows are bucketed into tiles of about `rows_per_tile` rows by hashing
    `hash_column`, which should be distinct within the key. Each left row is replicated to every
    tile of its key.
    """
    tile_count = expr(f"ceil(count(1) / {rows_per_tile}) as _tiles")
    return salt_by_tile_counts(
        right_df.groupBy(*key_columns).agg(tile_count), left_df, right_df, hash_column
    )


def salt_by_tile_counts(
    tile_counts: DataFrame, left_df: DataFrame, right_df: DataFrame, hash_column: str
) -> tuple[DataFrame, DataFrame]:
    """Like `salt_skewed_keys`, using `tile_counts`: the key columns followed by a tile count."""
    key_columns = tile_counts.columns[:-1]
    skewed_keys, skewed_count = stage_with_count(
        tile_counts.toDF(*key_columns, "_tiles").filter("_tiles > 1")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        if not skewed_count:
            return df.selectExpr("*", "0L as tile")
        df = lookup_join(df, skewed_keys, key_columns).fillna({"_tiles": 1})
        return df.selectExpr("*", f"{salt_expr} as tile").drop("_tiles")

    return (
        add_salt(left_df, "explode(sequence(0L, _tiles - 1))"),
        add_salt(right_df, f"pmod(xxhash64({hash_column}), _tiles)"),
    )

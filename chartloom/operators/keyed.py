"""Helpers for deduplicating, joining and combining rows by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

CHANGE_TYPES = ("added", "removed", "changed", "kept")


def _one_by_key(
    agg_func: str,
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    extra_aggs: dict[str, str],
) -> DataFrame:
    value_columns = ", ".join(
        f"`{column}`" for column in rows.columns if column not in key
    )
    aggregates = {
        "_row": f"{agg_func}(struct({value_columns}), struct({', '.join(order)}))"
    } | extra_aggs
    aggregated = rows.groupBy(*key).agg(
        *(expr(f"{sql} as `{name}`") for name, sql in aggregates.items())
    )
    return aggregated.select(*key, "_row.*", *extra_aggs)


def first_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return the first row per key in the given order, plus any per-key SQL aggregates.

    Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
    """
    return _one_by_key("min_by", rows, key, order, extra_aggs)


def last_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Like `first_by_key`, but return the last row per key."""
    return _one_by_key("max_by", rows, key, order, extra_aggs)


def first_by_non_null_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Like `first_by_key`, but always keep rows that have a null in any key column.

    `order` must uniquely identify each row.
    """
    has_null = " or ".join(f"`{column}` is null" for column in key)
    rows = rows.withColumn(
        "_apart", expr(f"if({has_null}, struct({', '.join(order)}), null)")
    )
    return first_by_key(rows, [*key, "_apart"], order, **extra_aggs).drop("_apart")


def get_rows_to_insert(
    batch: DataFrame, target: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first batch row for each key that is missing from `target` (insert-if-absent)."""
    deduplicated = first_by_non_null_key(batch, key, order)
    return deduplicated.join(target.select(*key).distinct(), list(key), "left_anti")


def get_rows_to_upsert(
    batch: DataFrame, target: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return batch rows that have a new key or are later than the target row (last write wins).

    Both inputs must have one row per key. The target row's `id` is added as `stored_id`.
    """
    sort_key = f"struct({', '.join(order)})"
    existing = target.selectExpr(*key, "id as stored_id", f"{sort_key} as _held")
    joined = batch.join(existing, list(key), "left")
    return joined.filter(f"_held is null or {sort_key} > _held").drop("_held")


def compare_versions(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key in either version with its `change` type and new values (old if removed).

    Both inputs must have the same columns and one row per key. Value comparison is null-safe.
    """
    values = struct(*(f"`{column}`" for column in new.columns if column not in key))
    joined = old.select(*key, values.alias("_old")).join(
        new.select(*key, values.alias("_new")), list(key), "full"
    )
    change = """case when _old is null then 'added' when _new is null then 'removed'
                     when _old = _new then 'kept' else 'changed' end as change"""
    return joined.selectExpr(change, *key, "coalesce(_new, _old) as _row").select(
        "change", *key, "_row.*"
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to a lookup table with few rows per key.

    Adaptive query execution splits a skewed key across tasks only if both sides of the join come
    directly from a shuffle and nothing downstream depends on that shuffle's partitioning. A plain
    join to a table just aggregated by the same key does not qualify. Null-safe equality is
    partitioned differently, so this join always does. Null keys match each other.
    """
    key_aliases = {column: f"_found_{column}" for column in key}
    condition = " and ".join(
        f"`{column}` <=> {alias}" for column, alias in key_aliases.items()
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row without a cross join."""
    unioned = union_all(summaries)
    return unioned.selectExpr(
        *(f"first(`{name}`, true) as `{name}`" for name in unioned.columns)
    )

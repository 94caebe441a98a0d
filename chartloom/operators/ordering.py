"""Row numbers and running totals for data too large for a single task.

A window function processes each window partition in one task. These operators range-partition
the rows instead, compute within each partition, and add an offset for the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from chartloom.operators.keyed import lookup_join
from chartloom.operators.staging import stage, stage_with_metrics

SINGLE_SLICE_MAX_ROWS = 20_000

# monotonically_increasing_id() stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    at_most: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers in the given sort order.

    `at_most` is an optional upper bound on the row count. It saves two passes when the rows
    fit in a single partition.
    """
    if at_most is not None and at_most <= SINGLE_SLICE_MAX_ROWS:
        return (
            df.repartition(1)
            .sortWithinPartitions(*order_by)
            .withColumn(output_col, unique_id(start))
        )
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    staged_df = stage(sorted_df.withColumn("_place", monotonically_increasing_id()))
    partition_id = f"int(shiftright(_place, {_ROW_BITS}))"
    sizes = dict(staged_df.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    partition_offset = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    row_number = expr(f"{partition_offset} + (_place & {2**_ROW_BITS - 1}L)")
    return staged_df.withColumn(output_col, row_number).drop("_place")


def fill_missing_ids(
    df: DataFrame, order_by: Sequence[Column | str], start: int
) -> DataFrame:
    """Fill null `id` values with consecutive numbers in the given order, keeping existing IDs."""
    df, metrics = stage_with_metrics(df, lacking="count_if(id is null)")
    if not metrics["lacking"]:
        return df
    numbered_df = number_rows(
        df.filter("id is null"), order_by, "id", start, metrics["lacking"]
    )
    return df.filter("id is not null").union(numbered_df)


def unique_id(start: int) -> Column:
    """Generate unique IDs from `start` for rows about to be written; they are unordered, with gaps."""
    return expr(f"monotonically_increasing_id() + {start}L")


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: Column | str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `value_col` within each group, including the current row."""
    partitioned_df = stage(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("_slice", *group_by)
        .agg(F.sum(value_col).alias("_total"))
        .select(
            "_slice", *group_by, F.sum("_total").over(offset_window).alias("_carried")
        )
    )
    running_window = (
        Window.partitionBy("_slice", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = coalesce("_carried", lit(0)) + F.sum(value_col).over(running_window)
    return (
        lookup_join(partitioned_df, offsets_df, ["_slice", *group_by])
        .withColumn(output_col, total)
        .drop("_slice", "_carried")
    )


def value_at_rank(
    df: DataFrame, column: str, rank: int, at_most: int | None = None
) -> Any:
    """Return a column's exact value at a 1-based ascending rank, or None if out of range."""
    ranked_df = number_rows(df.select(column), [column], "_rank", at_most=at_most)
    rows = ranked_df.filter(f"_rank = {rank}").collect()
    return rows[0][column] if rows else None

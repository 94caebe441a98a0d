"""Point-in-time lookups in a daily history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, last

from chartloom.operators.keyed import union_all


def lookup_as_of(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_column: str,
    forward: bool = False,
) -> DataFrame:
    """For each distinct key and date in `df`, return the latest values on or before that date.

    `history` must have at most one row per key and date. Each value column is forward-filled
    independently from its last non-null value. With `forward`, the earliest values on or after
    the date are returned instead.

    Both inputs are unioned and sorted per key, which avoids a range join. Each window
    partition has at most two rows per calendar day, regardless of key skew.
    """
    value_columns = [col for col in history.columns if col not in (*keys, date_column)]
    lookups = df.select(*keys, date_column).distinct().selectExpr("*", "true as _asked")
    timeline = union_all([history.selectExpr("*", "false as _asked"), lookups])
    window = (
        Window.partitionBy(*keys)
        .orderBy(desc(date_column) if forward else date_column, "_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = [
        last(col, ignorenulls=True).over(window).alias(col) for col in value_columns
    ]
    return (
        timeline.select(*keys, date_column, "_asked", *filled)
        .filter("_asked")
        .drop("_asked")
    )

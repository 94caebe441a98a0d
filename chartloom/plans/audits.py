"""Data quality checks for constraints that files cannot enforce: keys, nullability and validity."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chartloom.functions.parsing import parse_date
from chartloom.functions.text import collapse_whitespace
from chartloom.operators.keyed import union_all
from chartloom.schemas import Table

IMPLAUSIBLE_VIEWS = 10_000_000_000


def column_completeness(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the row count, non-null count and completeness percentage of every column."""

    def count_non_nulls(table: Table, df: DataFrame) -> DataFrame:
        count_exprs = ", ".join(
            f"'{column}', count(`{column}`)" for column in df.columns
        )
        return df.selectExpr(
            f"'{table.name}' as table_name",
            "count(1) as row_count",
            f"map({count_exprs}) as counts",
        )

    counts = union_all(count_non_nulls(table, df) for table, df in tables.items())
    return counts.selectExpr(
        "*", "explode(counts) as (column_name, filled_count)"
    ).selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "filled_count",
        "try_divide(100 * filled_count, row_count) as completeness",
    )


def audit_required_columns(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the nulls in every required column."""
    counts = column_completeness(
        {table: df.select(*table.required) for table, df in tables.items()}
    )
    return counts.selectExpr(
        "table_name",
        "column_name",
        "row_count",
        "row_count - filled_count as null_rows",
        "row_count = filled_count as passed",
    )


def audit_unique_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count violations of each unique key. Keys containing a null never count as duplicates."""

    def audit_key(
        table: Table, df: DataFrame, key_columns: tuple[str, ...]
    ) -> DataFrame:
        has_null = " or ".join(f"{column} is null" for column in key_columns)
        key_counts = (
            df.groupBy(*key_columns)
            .agg(expr("count(1) as n"))
            .selectExpr("n", f"{has_null} as has_null")
        )
        return key_counts.selectExpr(
            f"'{table.name}' as table_name",
            f"'{','.join(key_columns)}' as key_columns",
            "coalesce(sum(n), 0) as row_count",
            "coalesce(sum(if(has_null, n, 0)), 0) as null_key_rows",
            "count_if(not has_null and n > 1) as duplicate_keys",
            "coalesce(sum(if(has_null, 0, n - 1)), 0) as surplus_rows",
        )

    audits = union_all(
        audit_key(table, df, key_columns)
        for table, df in tables.items()
        for key_columns in table.unique
    )
    return audits.selectExpr("*", "duplicate_keys = 0 as passed")


def find_orphaned_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return foreign key values missing from their parent table, with a row count for each."""
    children_by_parent = defaultdict(list)
    for table, df in tables.items():
        for column, parent in table.foreign_keys.items():
            children_by_parent[parent].append(
                df.selectExpr(
                    f"'{table.name}' as table_name",
                    f"'{column}' as column_name",
                    f"{column} as missing_id",
                )
            )
    return union_all(
        union_all(children)
        .groupBy("table_name", "column_name", "missing_id")
        .agg(expr("count(1) as orphan_rows"))
        .join(tables[parent].select("id"), expr("missing_id = id"), "left_anti")
        for parent, children in children_by_parent.items()
    )


def dataset_checks(dataset: DataFrame) -> DataFrame:
    """Validate the unified dataset in a single pass, returning one row per check."""
    prepared = dataset.withColumns(
        {"name": collapse_whitespace("track_name"), "day": parse_date("chart_date")}
    )
    checks = {
        "empty_track_name": ("count(1)", "count_if(name = '')", "null"),
        "view_count_too_high": (
            "count(view_count)",
            f"count_if(view_count >= {IMPLAUSIBLE_VIEWS})",
            "max(view_count)",
        ),
        "bad_chart_date": (
            "count(chart_date)",
            "count(chart_date) - count(day)",
            "null",
        ),
    }
    result_structs = ", ".join(
        f"""struct('{name}' as check_name, {rows_checked} as rows_checked, {violations} as violations,
                   {violations} = 0 as passed, bigint({max_value}) as max_value)"""
        for name, (rows_checked, violations, max_value) in checks.items()
    )
    return prepared.selectExpr(f"array({result_structs}) as results").selectExpr(
        "inline(results)"
    )

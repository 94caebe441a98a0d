"""Test helpers for reading, writing and comparing small tables without Spark."""

import json
from collections import defaultdict
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartloom.schemas import INPUT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Tables:
    """In-memory tables exposed as attributes, each a list of row dicts."""

    def __init__(self, **tables):
        vars(self).update(tables)

    @classmethod
    def read(cls, input_dir):
        return cls(
            **{
                t.name: pq.read_table(f"{input_dir}/{t.name}.parquet").to_pylist()
                for t in INPUT_TABLES
            }
        )


def write_input_file(input_dir, table, rows):
    """Append rows to a table as a new Parquet file. Missing columns are written as null."""
    path = Path(input_dir) / f"{table.name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples and a flat DDL schema string."""
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    columns = [[row[index] for row in rows] for index in range(len(fields))]
    return spark.createDataFrame(pa.table(columns, pa.schema(fields)), schema)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


def apply_column_function(spark, function, texts):
    """Apply a column function to a list of strings and return the results in input order."""
    df = make_df(spark, list(enumerate(texts)), "place bigint, text string")
    return [
        row["value"]
        for row in sorted(df.select("place", function("text").alias("value")).collect())
    ]


def run_sql(input_dir, statement):
    """Run a DuckDB statement against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(input_dir) / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"create view {table.name} as from '{files}'")
        return pa.table(connection.sql(statement))


def latest_report(warehouse, name):
    return json.loads(
        max(Path(warehouse.target, "reports").glob(f"{name}_*.json")).read_text()
    )


def sort_rows(rows, *columns):
    return sorted(rows, key=itemgetter(*columns))


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*columns)(row)].append(row)
    return groups


def values(rows, column):
    """Return the non-null values of a column."""
    return [row[column] for row in rows if row[column] is not None]


def assert_same_rows(result, expected):
    """Assert that a DataFrame or Arrow table matches the expected dicts, ignoring row order.

    Only the columns present in the result are compared.
    """
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = table.column_names

    def project_and_sort(rows):
        projected = [[row[column] for column in columns] for row in rows]
        return sorted(
            projected,
            key=lambda row: repr(
                [f"{v:.6g}" if isinstance(v, float) else v for v in row]
            ),
        )

    actual_rows = project_and_sort(table.to_pylist())
    expected_rows = project_and_sort(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_row = [
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert dict(zip(columns, actual_row)) == dict(zip(columns, approx_row))
    assert len(actual_rows) == len(expected_rows)

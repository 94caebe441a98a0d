"""Predefined queries over a directory of tables, each called as `query(spark, data_dir)`.

The directory is never modified. Queries that run a job write to a new directory under
`spark.checkpoint.dir` and return the result. To persist the tables, run the job directly.

`sql/` contains DuckDB reference implementations of many queries. The tests compare their
results with the Spark results.
"""

from __future__ import annotations

from datetime import date
from importlib.resources import files

# Default as-of date for date-dependent queries.
REPORT_DATE = date(2025, 6, 30)


def get_reference_sql(name: str) -> str:
    """Return a query's DuckDB reference SQL, which reads from views named after the tables."""
    return (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")

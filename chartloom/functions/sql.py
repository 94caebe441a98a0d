"""Spark SQL registration for the two UDFs that have no built-in equivalent."""

from __future__ import annotations

from pyspark.sql import SparkSession

from chartloom.functions.similarity import similarity_udf
from chartloom.functions.text import nfkd


def register_sql_functions(spark: SparkSession) -> None:
    """Register `nfkd(text)` and `similarity(left, right)` as SQL functions in the session."""
    spark.udf.register("nfkd", nfkd)
    spark.udf.register("similarity", similarity_udf())

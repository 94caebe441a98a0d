"""Naive reference implementations of the queries, using loops over lists of rows without Spark.

Each public function is named after the query it verifies and takes a `Tables` instance.
"""

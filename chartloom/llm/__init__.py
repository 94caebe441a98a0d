"""Prepare a text corpus for language model training: filter, deduplicate, mix, shard and pack.

Nothing else in the library depends on this package. See README.md in this directory for the
operators and their costs.
"""

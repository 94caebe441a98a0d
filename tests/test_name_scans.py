"""Tests that plain artist credits skip the rewrite rules. All names are synthetic."""

from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, regexp_replace

from chartloom.functions import text
from tests.by_hand import text as by_hand
from tests.support import apply_column_function

NAME_FRAGMENTS = (
    "A",
    " ",
    "ft",
    "Ft.",
    "FEAT",
    "featuring",
    " & ",
    " vs ",
    " x ",
    "-",
    "topic",
)


def test_credits_matching_any_rule_are_rewritten(spark):
    names = ["".join(parts) for parts in product(NAME_FRAGMENTS, repeat=4)]
    assert apply_column_function(spark, text.clean_artist_name, names) == [
        *map(by_hand.credit, names)
    ]


def test_plain_credit_only_has_whitespace_normalized(spark, monkeypatch):
    original_replace = regexp_replace
    monkeypatch.setattr(text, "nfkd", lambda column: column)
    # Prefix "#" on each regexp_replace to count the rewrites applied to a name.
    monkeypatch.setattr(
        F, "regexp_replace", lambda *args: concat(lit("#"), original_replace(*args))
    )
    assert apply_column_function(
        spark, text.clean_artist_name, ["The Plain Names"]
    ) == ["#The Plain Names"]

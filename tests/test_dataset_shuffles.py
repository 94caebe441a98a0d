"""Tests that unified dataset records are shuffled only once, during the merge."""

from chartloom.jobs.cleaning_run import unify
from tests.by_hand import cleaning
from tests.support import assert_same_rows
from tests.test_chart_lookup import shuffles_column


def without_claim_broadcast(unification):
    """Force a sort-merge join on `claims` to simulate a run with millions of spellings."""
    merged = unification._merged
    unification._merged = type(merged)(merged.claims.hint("merge"), merged.contenders)
    return unification


def test_claims_join_does_not_shuffle_records(warehouse, odd_tables):
    unified_df = without_claim_broadcast(unify(warehouse)).dataset
    assert not shuffles_column(unified_df, "original_title")
    assert_same_rows(unified_df, cleaning.unified_dataset(odd_tables))

"""Tests that corpus operators return the same rows when tasks rerun after shuffle file loss."""

import corpus_pipeline
from chartloom.llm import queries
from chartloom.session import map_concurrently
from tests.faults import losing_shuffle_files
from tests.support import assert_same_rows

# Together with the five pipeline stages, these queries cover every operator that shuffles.
QUERIES = (
    corpus_pipeline.run,
    queries.document_shards,
    queries.embedding_duplicates,
    queries.url_verdicts,
    queries.source_divergence,
    queries.stored_tokens,
    lambda spark, data_dir: queries.document_manifest(spark, data_dir).proofs(),
)


def test_shuffle_file_loss_does_not_change_results(spark, samples):
    def run_query(query):
        return query(spark, str(samples / "sf0.001")).toArrow()

    baseline = map_concurrently(spark, QUERIES, run_query)
    with losing_shuffle_files(spark) as injected_faults:
        recovered = map_concurrently(spark, QUERIES, run_query)
    assert len(injected_faults) > 30
    for query in QUERIES:
        assert_same_rows(recovered[query], baseline[query].to_pylist())

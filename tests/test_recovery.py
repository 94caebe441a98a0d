"""Test that results are unchanged when shuffle files are lost and tasks are retried."""

import time

from pyspark import TaskContext

from chartloom.operators.ordering import number_rows, running_total
from chartloom.operators.staging import stage_with_count
from chartloom.queries import cleaning
from tests.by_hand import cleaning as by_hand
from tests.faults import losing_shuffle_files
from tests.support import assert_same_rows, collect_dicts


def test_shuffle_file_loss_triggers_recomputation(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            time.sleep(TaskContext.get().partitionId() / 2)
            yield batch

    df = (
        spark.range(0, 300, numPartitions=3)
        .mapInArrow(count_rows, "id long")
        .repartition(2)
    )
    with losing_shuffle_files(spark):
        assert stage_with_count(df)[1] == 300
    assert rows_processed.value > 300


def test_retries_do_not_inflate_counts_row_numbers_or_running_totals(spark):
    with losing_shuffle_files(spark) as injected_faults:
        staged_df, count = stage_with_count(spark.range(30_000).repartition(5))
        numbered_df = number_rows(staged_df, ["id"], "number", start=0).selectExpr(
            "*", "0 as kind"
        )
        actual = collect_dicts(
            running_total(numbered_df, ["kind"], ["id"], "id", "total")
        )
    assert len(injected_faults) >= 3 and count == len(actual) == 30_000
    assert all(row["number"] == row["id"] for row in actual)
    assert all(2 * row["total"] == row["id"] * (row["id"] + 1) for row in actual)


def test_unified_dataset_matches_reference_after_shuffle_file_loss(
    spark, odd_dir, odd_tables
):
    with losing_shuffle_files(spark) as injected_faults:
        actual = cleaning.unified_dataset(spark, odd_dir).toArrow()
    assert len(injected_faults) > 5
    assert_same_rows(actual, by_hand.unified_dataset(odd_tables))

"""Tests for writing stage outputs to a directory and resuming a run from them."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from chartloom.llm.runs import write_stages
from tests.llm.support import table
from tests.llm.test_packing import assert_contiguous_offsets


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, [(n, "text") for n in range(12)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return str(tmp_path)


def test_run_resumes_from_failed_stage(spark, folder, tmp_path):
    executed_stages = []

    def make_filter_stage(name, condition):
        def transform(spark, docs, data_dir):
            executed_stages.append(name)
            return docs.filter(condition)

        return name, transform

    even_stage = make_filter_stage("even", "doc_id % 2 = 0")
    output_dir = tmp_path / "out"
    failing_stage = make_filter_stage("low", "assert_true(doc_id < 5) is null")
    with pytest.raises(PySparkException):
        write_stages(spark, [even_stage, failing_stage], folder, str(output_dir))
    for _ in range(2):
        final_path = write_stages(
            spark,
            [even_stage, make_filter_stage("low", "doc_id < 5")],
            folder,
            str(output_dir),
        )
        assert sorted(
            row["doc_id"] for row in spark.read.parquet(final_path).collect()
        ) == [0, 2, 4]
    assert executed_stages == ["even", "low", "low"]
    assert len(list(output_dir.glob("*/_SUCCESS"))) == 2


def test_rejects_output_directory_of_different_run(spark, folder):
    stages = [("copy", lambda spark, docs, data_dir: docs)]
    write_stages(spark, stages, folder, f"{folder}/out")
    for other_run_args in ((stages * 2, folder), (stages, f"{folder}/elsewhere")):
        with pytest.raises(ValueError, match="another run"):
            write_stages(spark, *other_run_args, f"{folder}/out")


def test_cli_writes_all_stages_and_prints_final_path(spark, samples, tmp_path, capsys):
    corpus_pipeline.main(
        ["--input", str(samples / "sf0.001"), "--output", str(tmp_path)], spark
    )
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == len(corpus_pipeline.STAGES)
    pieces = pq.read_table(capsys.readouterr().out.strip()).to_pylist()
    assert len(pieces) > 100
    assert_contiguous_offsets(pieces, 1024)

"""Run a resumable pipeline of stages, checkpointing each stage to an output directory.

Each stage attempt writes to a new directory `<number>-<name>-<attempt>`, which is considered
complete only once Spark has written its `_SUCCESS` marker. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chartloom import files
from chartloom.llm.queries import read_table
from chartloom.operators.staging import temporary_stages

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _register_or_validate_run(
    spark: SparkSession, output_dir: str, manifest: dict
) -> None:
    """Write the run manifest to `output_dir`, or validate it against the existing one."""
    manifest_path = f"{output_dir}/run.json"
    if not files.exists(spark, manifest_path):
        files.write_text(spark, manifest_path, [json.dumps(manifest)])
    elif (
        existing_manifest := json.loads(files.read_text(spark, manifest_path))
    ) != manifest:
        raise ValueError(f"{output_dir} holds another run: {existing_manifest}")


def write_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> str:
    """Run the stages on the `documents` table in `data_dir` and return the final output path.

    Resumes after the last completed stage in `output_dir`, so the outputs of earlier stages can
    be deleted. Raises ValueError if `output_dir` was initialized with a different input path or
    stage names. Changes to the input data are not detected, so new data needs a new `output_dir`.
    """
    data_dir, output_dir = data_dir.rstrip("/"), output_dir.rstrip("/")
    _register_or_validate_run(
        spark, output_dir, {"input": data_dir, "stages": [name for name, _ in stages]}
    )

    def materialize_stage(stage_number: int) -> str:
        name, transform = stages[stage_number - 1]
        attempt_glob = f"{stage_number}-{files.escape_glob(name)}-*"
        if success_markers := files.glob_paths(
            spark, output_dir, f"{attempt_glob}/_SUCCESS"
        ):
            return success_markers[0].removesuffix("/_SUCCESS")
        if stage_number > 1:
            input_df = spark.read.parquet(materialize_stage(stage_number - 1))
        else:
            input_df = read_table(spark, data_dir, "documents")
        stage_dir = f"{output_dir}/{stage_number}-{name}-{len(files.glob_paths(spark, output_dir, attempt_glob)) + 1}"
        with temporary_stages(spark):
            transform(spark, input_df, data_dir).write.options(
                **_SUCCESS_MARKER_OPTIONS
            ).parquet(stage_dir, compression="zstd")
        log.info(
            "%s: %d rows in %s", name, spark.read.parquet(stage_dir).count(), stage_dir
        )
        return stage_dir

    return materialize_stage(len(stages))

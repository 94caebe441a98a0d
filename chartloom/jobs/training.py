"""Train, compare, save and apply the popularity models."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last, lit

from chartloom import files, schemas
from chartloom.jobs.derived_tables import upsert_dated
from chartloom.models import examples as assembly
from chartloom.models.evaluation import compare_models
from chartloom.models.learners import (
    HIT_LEARNERS,
    FEATURE_EXPRESSIONS,
    LOGISTIC,
    Learner,
    with_explanations,
)
from chartloom.operators.keyed import union_all
from chartloom.operators.ordering import number_rows
from chartloom.operators.staging import stage
from chartloom.session import map_concurrently
from chartloom.settings import DEFAULTS, Settings
from chartloom.sources.warehouse import Warehouse

NEW_RELEASE_MODEL = "new_releases"


class TrainingResult(NamedTuple):
    """A fitted model, its saved path, and the scored examples from all splits."""

    model: PipelineModel
    path: str
    scored: DataFrame


def load_track_profiles(warehouse: Warehouse) -> DataFrame:
    """Build track profiles from the stored track, artist and audio feature tables."""
    tables = (schemas.TRACKS, schemas.ARTISTS, schemas.AUDIO_FEATURES)
    return assembly.build_track_profiles(*map(warehouse.read, tables))


def _build_examples(warehouse: Warehouse, settings: Settings) -> DataFrame:
    labels = warehouse.read(schemas.POPULARITY_LABELS)
    return assembly.build_training_examples(
        load_track_profiles(warehouse), labels, settings
    )


def write_examples(warehouse: Warehouse, settings: Settings = DEFAULTS) -> DataFrame:
    """Rebuild the `training_examples` table, partitioned by split, and return it."""
    warehouse.replace(schemas.TRAINING_EXAMPLES, _build_examples(warehouse, settings))
    return warehouse.read(schemas.TRAINING_EXAMPLES)


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> str:
    """Save a new version of the named model and return its path. Earlier versions are retained."""
    path = f"{warehouse.target}/models/{name}/{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
    model.write().session(warehouse.spark).save(path)
    files.write_text(warehouse.spark, f"{path}/_SUCCESS", "")
    return path


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest successfully saved version of the named model."""
    markers = files.glob_paths(
        warehouse.spark, f"{warehouse.target}/models/{name}", "*/_SUCCESS"
    )
    if not markers:
        raise FileNotFoundError(f"no model named {name!r} in {warehouse.target}")
    return PipelineModel.load(markers[-1].removesuffix("/_SUCCESS"))


def train(
    warehouse: Warehouse,
    learner: Learner,
    examples: DataFrame,
    settings: Settings = DEFAULTS,
) -> TrainingResult:
    """Fit a model on the "train" split, save it under its name, and score every example."""
    model = learner.fit(examples.filter("split = 'train'"), settings.seed)
    path = save_model(warehouse, learner.name, model)
    return TrainingResult(model, path, learner.score(model, examples))


def run_experiments(
    warehouse: Warehouse, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train all hit models on the same split, record them in `model_experiments`, and compare them.

    Metrics are computed on the test set. The best model is selected on the validation set so
    that model selection does not bias the test metrics.
    """
    examples = write_examples(warehouse, settings)
    fit = partial(train, warehouse, examples=examples, settings=settings)
    trained = map_concurrently(warehouse.spark, HIT_LEARNERS, fit)
    scores = {learner.name: result.scored for learner, result in trained.items()}
    results = stage(compare_models(examples, scores))

    experiment_rows = union_all(
        _build_experiment_row(results, learner, result.path, settings.seed)
        for learner, result in trained.items()
    )
    upsert_dated(warehouse, schemas.MODEL_EXPERIMENTS, experiment_rows, as_of)
    best = (
        results.orderBy(desc_nulls_last("validation_auc"), "model_type")
        .first()
        .model_type
    )
    return results.selectExpr("*", f"model_type = '{best}' as is_best")


def _build_experiment_row(
    results: DataFrame, learner: Learner, path: str, seed: int
) -> DataFrame:
    """Return a learner's comparison row with the metadata needed to reproduce the experiment."""
    metadata = {
        "experiment_name": f"hit_{learner.name}",
        "features_used": json.dumps(list(FEATURE_EXPRESSIONS)),
        "hyperparameters": json.dumps(learner.hyperparameters | {"seed": seed}),
        "model_file_path": path,
    }
    row = results.filter(f"model_type = '{learner.name}'")
    return row.withColumns({column: lit(value) for column, value in metadata.items()})


def score_new_releases(
    warehouse: Warehouse, as_of: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank recent releases by hit probability and log the predictions.

    The model is trained on all examples except these tracks, and its version is `as_of`. Tracks
    already logged for that version are not logged again.
    """
    is_new = assembly.new_release_condition(as_of, settings)
    training_examples = _build_examples(warehouse, settings).filter(f"not {is_new}")
    save_model(
        warehouse, NEW_RELEASE_MODEL, LOGISTIC.fit(training_examples, settings.seed)
    )

    model = load_model(warehouse, NEW_RELEASE_MODEL)
    releases = assembly.new_releases(load_track_profiles(warehouse), as_of, settings)
    scored = with_explanations(model, LOGISTIC.score(model, releases)).selectExpr(
        "track_id",
        f"date '{as_of}' as prediction_date",
        "days_since_release",
        "predicted_probability",
        "confidence_score",
        "feature_importances",
    )
    ranked = number_rows(
        scored, [desc("predicted_probability"), "track_id"], "hit_rank"
    )
    _log_predictions(warehouse, ranked, NEW_RELEASE_MODEL, version=str(as_of))
    return ranked


def _log_predictions(
    warehouse: Warehouse, scored: DataFrame, name: str, version: str
) -> int:
    table = schemas.PREDICTIONS
    logged = warehouse.read(table).filter(
        f"model_name = '{name}' and model_version = '{version}'"
    )
    new_predictions = scored.join(logged, "track_id", "left_anti").selectExpr(
        "*",
        f"'{name}' as model_name",
        f"'{version}' as model_version",
        "prediction_date as created_at",
    )
    return warehouse.append(table, warehouse.with_ids(table, new_predictions))

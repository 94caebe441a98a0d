"""Training and scoring for the popularity models.

Each model is a Spark ML `PipelineModel` that takes the output of `build_track_profiles`, so a
saved model can score tracks without separate preprocessing.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row

from chartloom.operators.staging import stage
from chartloom.schemas import AUDIO_FEATURE_COLUMNS

# Model features as SQL expressions over a track profile. Id and label columns are excluded.
FEATURE_EXPRESSIONS = {
    **{column: column for column in AUDIO_FEATURE_COLUMNS},
    "tempo_offset": "abs(tempo - 120)",
    "dance_energy": "danceability * energy",
    "track_popularity": "spotify_popularity",
    "log_duration": "log1p(duration_ms)",
    "explicit": "int(explicit)",
    "friday_release": "int(weekday(release_date) = 4)",
    "log_followers": "log1p(artist_followers)",
    "artist_popularity": "artist_popularity",
    "genre_count": "json_array_length(artist_genres)",
}

_EXAMPLES_PER_PARTITION = 10_000
_MAX_PARTITIONS = 4_000


@dataclass(frozen=True, eq=False)
class Learner:
    """A model specification: estimator, hyperparameters, target and no-data fallback prediction."""

    name: str
    estimator: type
    hyperparameters: dict[str, Any]
    target: str = "is_hit"
    output: str = "predicted_probability"
    blind_guess: float = 0.0
    highest: float = 1.0

    def fit(self, examples: DataFrame, seed: int) -> PipelineModel:
        """Fit a model to the examples. If the target is constant, the model predicts that value.

        Features are standardised and nulls are imputed with the mean. Partitioning and sort
        order depend only on the track ids and row count, so training is deterministic.
        """
        labelled = examples.selectExpr("*", f"double({self.target}) as label").dropna(
            subset="label"
        )
        # Fit in a separate session: a fitted model references its session, and Spark 4.1
        # cannot serialise a session to the executors once it has used `observe`.
        examples = stage(labelled, examples.sparkSession.newSession())
        stats = _compute_training_stats(examples)
        if stats.low == stats.high:
            constant = stats.low if stats.n else self.blind_guess
            return PipelineModel(
                [_add_columns_transformer(f"{constant}d as prediction")]
            )

        preprocessor = _build_preprocessing_model(stats)
        partitions = min(ceil(stats.n / _EXAMPLES_PER_PARTITION), _MAX_PARTITIONS)
        partitioned = examples.repartition(partitions, "track_id").sortWithinPartitions(
            "track_id"
        )
        train_df = (
            preprocessor.transform(partitioned).select("features", "label").persist()
        )
        estimator = self.estimator(**self.hyperparameters)
        if estimator.hasParam("seed"):
            estimator.setSeed(seed)
        try:
            return PipelineModel([*preprocessor.stages, estimator.fit(train_df)])
        finally:
            train_df.unpersist()

    def score(self, model: PipelineModel, profiles: DataFrame) -> DataFrame:
        """Add the model's non-null prediction as the column named by `output`."""
        scored = model.transform(profiles)
        if "probability" in scored.columns:
            scored = scored.withColumn(
                "prediction", vector_to_array(scored["probability"])[1]
            )
        clipped = f"least(greatest(prediction, 0), {self.highest}d)"
        return scored.selectExpr("*", f"{clipped} as {self.output}")


def _compute_training_stats(examples: DataFrame) -> Row:
    """Return the row count, the label range, and each feature's mean and standard deviation."""
    feature_stats = (
        f"struct(avg({sql}), stddev_pop({sql})) as {name}"
        for name, sql in FEATURE_EXPRESSIONS.items()
    )
    label_stats = "count(1) as n", "min(label) as low", "max(label) as high"
    return examples.selectExpr(*label_stats, *feature_stats).first()


def _add_columns_transformer(*columns: str) -> SQLTransformer:
    return SQLTransformer(statement=f"select *, {', '.join(columns)} from __THIS__")


def _build_preprocessing_model(stats: Row) -> PipelineModel:
    """Build stages that standardise each feature as z_<name> and assemble the `features` vector."""
    scaled = {
        f"z_{name}": _standardise_sql(sql, *stats[name])
        for name, sql in FEATURE_EXPRESSIONS.items()
    }
    scaler = _add_columns_transformer(
        *(f"{sql} as {name}" for name, sql in scaled.items())
    )
    return PipelineModel(
        [scaler, VectorAssembler(inputCols=list(scaled), outputCol="features")]
    )


def _standardise_sql(sql: str, mean: float | None, stddev: float | None) -> str:
    # Round to six significant digits to remove floating-point noise from distributed sum order.
    return f"coalesce(({sql} - ({mean:.5e})) / {stddev:.5e}, 0d)" if stddev else "0d"


LOGISTIC = Learner("logistic", LogisticRegression, {"regParam": 0.005, "maxIter": 50})
RANDOM_FOREST = Learner(
    "random_forest",
    RandomForestClassifier,
    {
        "numTrees": 40,
        "maxDepth": 8,
        "minWeightFractionPerNode": 0.002,
        "impurity": "entropy",
        "featureSubsetStrategy": "onethird",
    },
)
BOOSTED_TREES = Learner(
    "boosted_trees",
    GBTClassifier,
    {"maxIter": 25, "maxDepth": 2, "stepSize": 0.5, "minWeightFractionPerNode": 0.005},
)
HIT_LEARNERS = (LOGISTIC, RANDOM_FOREST, BOOSTED_TREES)

POPULARITY_SCORE = Learner(
    "popularity_score",
    LinearRegression,
    {"regParam": 0.1, "solver": "normal"},
    target="popularity_score",
    output="predicted_value",
    blind_guess=50.0,
    highest=100.0,
)


def with_explanations(model: PipelineModel, scored: DataFrame) -> DataFrame:
    """Add confidence scores and feature attributions to the predictions of a `LOGISTIC` model.

    A feature's contribution is its effect on the log odds relative to the average track.
    `feature_importances` is a JSON object of each feature's share of the total absolute
    contribution, and `top_feature` has the largest share. `confidence_score` ranges from 0
    (at probability 0.5) to 1.
    """
    weights = getattr(model.stages[-1], "coefficients", [])
    terms = ", ".join(
        f"struct('{name}', {weight:.17e} * z_{name})"
        for name, weight in zip(FEATURE_EXPRESSIONS, weights)
    )
    contributions = f"cast(array({terms}) as array<struct<name: string, push: double>>)"
    by_magnitude = (
        "transform(pushes, p -> struct(abs(p.push), p.name as name, p.push as push))"
    )
    shares = "transform(pushes, p -> struct(p.name, nvl(try_divide(abs(p.push), movement), 0d)))"
    return (
        scored.selectExpr("*", f"{contributions} as pushes")
        .selectExpr(
            "*",
            "aggregate(pushes, 0d, (total, p) -> total + abs(p.push)) as movement",
            f"array_max({by_magnitude}) as top",
        )
        .selectExpr(
            "* except (pushes, movement, top)",
            "abs(2 * predicted_probability - 1) as confidence_score",
            "top.name as top_feature",
            "top.push as top_contribution",
            f"to_json(map_from_entries({shares})) as feature_importances",
        )
    )

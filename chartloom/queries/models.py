"""Queries for model inputs, training, scoring and evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartloom import schemas
from chartloom.jobs import training
from chartloom.models import learners
from chartloom.models.evaluation import classification_metrics
from chartloom.models.examples import get_latest_inputs
from chartloom.queries import REPORT_DATE
from chartloom.sources.warehouse import Warehouse


def tracks_for_prediction(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return track, artist, audio and label columns for the most recently loaded tracks."""
    warehouse = Warehouse(spark, data_dir)
    return get_latest_inputs(
        training.load_track_profiles(warehouse),
        warehouse.read(schemas.POPULARITY_LABELS),
        limit,
    )


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled example to the training, validation or test split."""
    examples_df = training.write_examples(Warehouse(spark, data_dir))
    return examples_df.select(
        "track_id",
        "label_date",
        "days_since_release",
        "is_hit",
        "popularity_score",
        "split",
    )


def _train(
    spark: SparkSession, data_dir: str, learner: learners.Learner
) -> training.TrainingResult:
    warehouse = Warehouse(spark, data_dir)
    return training.train(warehouse, learner, training.write_examples(warehouse))


def _score_examples(
    spark: SparkSession, data_dir: str, learner: learners.Learner
) -> DataFrame:
    scored_df = _train(spark, data_dir, learner).scored
    return scored_df.filter(f"{learner.target} is not null").select(
        "track_id", "split", learner.target, learner.output
    )


def hit_model_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each example's hit probability with logistic regression."""
    return _score_examples(spark, data_dir, learners.LOGISTIC)


def hit_model_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each example's hit probability with a random forest."""
    return _score_examples(spark, data_dir, learners.RANDOM_FOREST)


def hit_model_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each example's hit probability with gradient-boosted trees."""
    return _score_examples(spark, data_dir, learners.BOOSTED_TREES)


def popularity_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict popularity with ridge regression for each example that has a popularity score."""
    return _score_examples(spark, data_dir, learners.POPULARITY_SCORE)


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's hit probability, confidence score and feature contributions."""
    training_result = _train(spark, data_dir, learners.LOGISTIC)
    return learners.with_explanations(
        training_result.model, training_result.scored
    ).select(
        "track_id",
        "split",
        "is_hit",
        "predicted_probability",
        "confidence_score",
        "top_feature",
        "top_contribution",
        "feature_importances",
    )


def model_experiments_run(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare the three hit classifiers on the same data split."""
    return training.run_experiments(Warehouse(spark, data_dir), as_of)


def score_new_releases(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Rank releases from the last 30 days by hit probability."""
    ranked_df = training.score_new_releases(Warehouse(spark, data_dir), as_of)
    return ranked_df.select(
        "track_id",
        "prediction_date",
        "days_since_release",
        "predicted_probability",
        "hit_rank",
    )


def prediction_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model version's logged predictions against actual outcomes."""
    predictions_df = Warehouse(spark, data_dir).read(schemas.PREDICTIONS)
    return classification_metrics(
        predictions_df, ["model_name", "model_version"], "actual_outcome"
    )

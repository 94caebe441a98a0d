"""Tests for the train/validation/test split, held-out accuracy and training job outputs."""

import json
from datetime import timedelta
from math import sqrt
from statistics import fmean

import pytest

from chartloom import schemas
from chartloom.jobs import training
from chartloom.models import learners
from chartloom.models.examples import build_training_examples
from chartloom.queries import REPORT_DATE, models
from chartloom.sources.warehouse import Warehouse
from tests.support import (
    Tables,
    assert_same_rows,
    group_rows,
    sort_rows,
    collect_dicts,
    values,
)


def area_under_curve(rows):
    scores = {
        is_hit: values(group, "predicted_probability")
        for is_hit, group in group_rows(rows, "is_hit").items()
    }
    return fmean(
        (pos > neg) + (pos == neg) / 2 for pos in scores[True] for neg in scores[False]
    )


def usable_tracks(tables):
    artist_ids = set(values(tables.artists, "id"))
    audio_track_ids = set(values(tables.audio_features, "track_id"))
    return {
        r["id"]: r
        for r in tables.tracks
        if r["artist_id"] in artist_ids
        and r["id"] in audio_track_ids
        and r["release_date"]
    }


def reference_training_examples(tables):
    tracks, examples = usable_tracks(tables), {}
    for label in sort_rows(tables.popularity_labels, "label_date"):
        if (
            label["track_id"] in tracks
            and 1
            <= (
                age_days := (
                    label["label_date"] - tracks[label["track_id"]]["release_date"]
                ).days
            )
            <= 30
        ):
            examples.setdefault(
                label["track_id"], dict(label, days_since_release=age_days)
            )
    return examples


@pytest.fixture(scope="module")
def large(spark, samples, tmp_path_factory):
    return Warehouse(
        spark, str(samples / "sf0.1"), str(tmp_path_factory.mktemp("models"))
    )


def test_examples_use_earliest_label_after_release(warehouse, odd_tables):
    examples_df = models.training_split(warehouse.spark, warehouse.source)
    assert_same_rows(
        examples_df.drop("split"), reference_training_examples(odd_tables).values()
    )


def test_split_has_expected_ratios_and_is_independent_of_partitioning(large):
    examples = collect_dicts(training.write_examples(large).select("track_id", "split"))
    for split, ratio in {"train": 0.64, "validation": 0.16, "test": 0.2}.items():
        assert values(examples, "split").count(split) / len(examples) == pytest.approx(
            ratio, abs=2 / sqrt(len(examples))
        )
    repartitioned_df = build_training_examples(
        training.load_track_profiles(large).repartition(5),
        large.read(schemas.POPULARITY_LABELS).repartition(3),
    )
    assert_same_rows(repartitioned_df.select("track_id", "split"), examples)


def test_experiments_record_saved_models_with_high_test_auc(large):
    results = collect_dicts(training.run_experiments(large, REPORT_DATE))
    experiments = group_rows(
        collect_dicts(large.read(schemas.MODEL_EXPERIMENTS)), "model_type"
    )
    assert [row for row in results if row["is_best"]] == sort_rows(
        results, "validation_auc"
    )[-1:]
    for learner in learners.HIT_LEARNERS:
        (result,), (record,) = (
            group_rows(results, "model_type")[learner.name],
            experiments[learner.name],
        )
        scored_df = learner.score(
            training.load_model(large, learner.name),
            large.read(schemas.TRAINING_EXAMPLES),
        )
        test_rows = collect_dicts(
            scored_df.filter("split = 'test'").select("is_hit", "predicted_probability")
        )
        assert (
            record["auc_score"]
            == result["auc_score"]
            == pytest.approx(area_under_curve(test_rows))
        )
        assert result["auc_score"] >= 0.85 and result["test_rows"] == len(test_rows)
        assert json.loads(record["features_used"]) == list(learners.FEATURE_EXPRESSIONS)


@pytest.mark.parametrize(
    "query",
    [models.hit_model_logistic, models.hit_model_forest, models.hit_model_boosted],
)
def test_model_scores_hits_higher_on_small_training_set(spark, samples, query):
    scores = group_rows(
        collect_dicts(query(spark, str(samples / "sf0.001"))), "split", "is_hit"
    )
    hits, non_hits = (
        values(scores["train", hit], "predicted_probability") for hit in (True, False)
    )
    assert 1 >= fmean(hits) > fmean(non_hits) >= 0


def test_popularity_model_beats_mean_baseline_on_test_split(large):
    splits = group_rows(
        collect_dicts(models.popularity_score_model(large.spark, large.source)), "split"
    )
    train_mean = fmean(values(splits["train"], "popularity_score"))
    rmse = sqrt(
        fmean(
            (row["predicted_value"] - row["popularity_score"]) ** 2
            for row in splits["test"]
        )
    )
    assert rmse <= 0.85 * sqrt(
        fmean(
            (train_mean - score) ** 2
            for score in values(splits["test"], "popularity_score")
        )
    )


def test_model_is_independent_of_partitioning_and_held_out_labels(warehouse):
    examples_df = training.write_examples(warehouse)
    flip_labels_expr = "if(split = 'train', is_hit, not is_hit) as is_hit"
    perturbed_df = examples_df.selectExpr(
        "* except (is_hit)", flip_labels_expr
    ).repartition(3)

    def train_and_score(df):
        trained = training.train(warehouse, learners.RANDOM_FOREST, df)
        return trained.scored.select("track_id", "predicted_probability")

    scores_df = train_and_score(examples_df)
    perturbed_scores_df = train_and_score(perturbed_df)
    assert len(set(values(collect_dicts(scores_df), "predicted_probability"))) > 1
    assert_same_rows(scores_df, collect_dicts(perturbed_scores_df))


@pytest.mark.parametrize(
    "learner, condition, guess",
    [
        (learners.LOGISTIC, "is_hit", 1.0),
        (learners.BOOSTED_TREES, "false", 0.0),
        (learners.POPULARITY_SCORE, "false", 50.0),
    ],
)
def test_empty_or_single_class_input_yields_constant_model(
    warehouse, learner, condition, guess
):
    examples_df = training.write_examples(warehouse)
    training.save_model(
        warehouse, "constant", learner.fit(examples_df.filter(condition), seed=1)
    )
    scored_df = learner.score(training.load_model(warehouse, "constant"), examples_df)
    assert {row[learner.output] for row in collect_dicts(scored_df)} == {guess}


def test_explanations_report_most_important_feature(warehouse):
    for row in collect_dicts(
        models.prediction_explanations(warehouse.spark, warehouse.source)
    ):
        importances = json.loads(row["feature_importances"])
        assert sum(importances.values()) == pytest.approx(1) and importances[
            row["top_feature"]
        ] == max(importances.values())
        assert row["confidence_score"] == pytest.approx(
            2 * abs(row["predicted_probability"] - 0.5)
        )


def test_new_releases_are_ranked_accurately_and_logged_once(large):
    tables = Tables.read(large.source)
    for _ in range(2):
        ranked = sort_rows(
            collect_dicts(training.score_new_releases(large, REPORT_DATE)), "hit_rank"
        )
    recent_ids = [
        track_id
        for track_id, track in usable_tracks(tables).items()
        if timedelta(1) <= REPORT_DATE - track["release_date"] <= timedelta(30)
    ]
    assert sorted(values(ranked, "track_id")) == sorted(recent_ids)
    assert ranked == sorted(
        ranked, key=lambda row: (-row["predicted_probability"], row["track_id"])
    )
    labels = reference_training_examples(tables)
    assert (
        area_under_curve(
            [
                labels[row["track_id"]] | row
                for row in ranked
                if row["track_id"] in labels
            ]
        )
        >= 0.7
    )
    ids = values(collect_dicts(large.read(schemas.PREDICTIONS)), "id")
    assert len(ids) == len(set(ids)) == len(tables.predictions) + len(recent_ids)

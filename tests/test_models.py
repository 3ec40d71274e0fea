"""Tests for held-out model quality at the default settings and for invariants that every model must satisfy."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import FAST_MODEL_SUITE, assert_same_rows
from touchline.functions.outcomes import OUTCOMES, PROBABILITY_COLUMNS
from touchline.models.classifiers import RandomForestLearner, LogisticLearner, predict
from touchline.models.lineup import (
    ALL_MODELS,
    BALANCED,
    BOOSTED,
    CALIBRATED,
    DEFAULT_MODEL_SUITE,
    FOREST,
    score_models,
)
from touchline.operators.evaluation import model_quality
from touchline.operators.splits import CALIB, CORE, TEST, TimeSplit
from touchline.plans.serving import load_model, save_model
from touchline.plans.training import read_examples
from touchline.sources.scratch import materialize


@pytest.fixture(scope="module")
def split(spark, medium_data):
    return TimeSplit(materialize(read_examples(spark, medium_data)))


@pytest.fixture(scope="module")
def models(split):
    return DEFAULT_MODEL_SUITE.fit_all(ALL_MODELS, split)


@pytest.fixture(scope="module")
def scored(models, split):
    return materialize(score_models(models, split.period(TEST)))


def test_models_beat_baseline_and_class_balancing_improves_draw_recall(scored):
    metrics = {row.model_name: row for row in model_quality(scored).collect()}
    for name in (FOREST, BOOSTED, CALIBRATED):
        assert metrics[name].naive_accuracy + 0.1 < metrics[name].accuracy < 0.75
    assert metrics[BALANCED].accuracy > 0.5
    assert metrics[BALANCED].draw_recall > 0.2 > metrics[BOOSTED].draw_recall
    assert all(metrics[name].log_loss < math.log(3) for name in ALL_MODELS)


def test_probabilities_sum_to_one_and_prediction_is_argmax(scored, split):
    rows = scored.collect()
    assert len(rows) == len(ALL_MODELS) * split.size(TEST)
    for row in rows:
        probabilities = [row[name] for name in PROBABILITY_COLUMNS]
        assert min(probabilities) >= 0 and math.isclose(sum(probabilities), 1)
        assert row.prediction == max(
            reversed(OUTCOMES), key=lambda outcome: row[f"p_{outcome}"]
        )


def test_forest_has_300_trees_across_distinct_subforests(models):
    subforests = [
        stage for stage in models[FOREST].stages if stage.hasParam("numTrees")
    ]
    assert sum(subforest.getNumTrees for subforest in subforests) == 300
    assert len(
        {tuple(subforest.featureImportances) for subforest in subforests}
    ) == len(subforests)


def test_forest_trees_are_fully_grown(models, split):
    num_nodes = sum(
        stage.totalNumNodes
        for stage in models[FOREST].stages
        if stage.hasParam("numTrees")
    )
    leaves_per_tree = num_nodes / 2 / 300
    assert leaves_per_tree > max(1000, split.size(CORE, CALIB) / 10)


def test_scoring_by_subforest_matches_full_forest(split):
    forest = RandomForestLearner(trees=10, max_depth=3, max_grove_trees=1)
    train_df = split.period(CALIB)
    test_df = split.period(TEST)
    assert_same_rows(
        forest.vote(train_df, test_df), predict(forest.fit(train_df), test_df)
    )


def test_calibration_is_monotonic_and_matches_outcome_frequencies(models, split):
    calibrators = models[CALIBRATED].stages[0].maps
    assert len(calibrators) == 3 and all(
        np.all(np.diff(stage.predictions.toArray()) >= 0) for stage in calibrators
    )
    predictions_pdf = predict(models[CALIBRATED], split.period(CALIB)).toPandas()
    for outcome in OUTCOMES:
        assert predictions_pdf[f"p_{outcome}"].mean() == pytest.approx(
            (predictions_pdf.result == outcome).mean(), abs=0.01
        )


def test_reloaded_model_gives_same_predictions_with_null_feature(
    spark, models, split, output_dir
):
    test_df = split.period(TEST).withColumn(
        "home_form_gf", F.when(F.col("elo_diff") > 0, F.col("home_form_gf"))
    )
    save_model(spark, models[CALIBRATED], output_dir)
    reordered_df = test_df.select(test_df.columns[::-1])
    assert_same_rows(
        predict(load_model(spark, output_dir), reordered_df),
        predict(models[CALIBRATED], test_df),
    )


def test_training_is_independent_of_test_labels_and_partitioning(split):
    corrupted_label = F.when(split.cutoffs.covers(TEST), "draw").otherwise(
        F.col("result")
    )
    modified_split = TimeSplit(
        split.rows.withColumn("result", corrupted_label).repartition(5)
    )
    fitted_suites = (
        FAST_MODEL_SUITE.fit_all(ALL_MODELS, time_split)
        for time_split in (split, modified_split)
    )
    assert_same_rows(
        *(score_models(models, split.period(TEST)) for models in fitted_suites)
    )


def test_logistic_model_matches_maximum_likelihood_fit(split):
    def build_design_matrix(pdf):
        return np.column_stack([np.ones(len(pdf)), pdf.elo_diff / 400, pdf.is_neutral])

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)

    train_pdf = split.training().toPandas()
    features = build_design_matrix(train_pdf)
    labels = np.column_stack([train_pdf.result == outcome for outcome in OUTCOMES])
    weights = np.zeros((3, 3))
    for _ in range(300):
        weights += 2 * np.linalg.solve(
            features.T @ features, features.T @ (labels - softmax(features @ weights))
        )

    test_pdf = (
        LogisticLearner().fit(split.training()).transform(split.period(TEST)).toPandas()
    )
    assert (
        np.abs(
            test_pdf[list(PROBABILITY_COLUMNS)].to_numpy()
            - softmax(build_design_matrix(test_pdf) @ weights)
        ).max()
        < 1e-3
    )


def test_models_handle_outcome_missing_from_training_data(split):
    train_df = split.period(CALIB).where("result <> 'away_win'")
    for learner in (
        FAST_MODEL_SUITE.forest,
        replace(FAST_MODEL_SUITE.boosting, balanced=True),
        LogisticLearner(),
    ):
        predicted_outcomes = {
            row.prediction for row in predict(learner.fit(train_df), train_df).collect()
        }
        assert "home_win" in predicted_outcomes and "away_win" not in predicted_outcomes

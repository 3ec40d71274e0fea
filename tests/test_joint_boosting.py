"""Tests for JointBoosting: hand-computed iterations, Spark job count, input validation and the loss curve."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, count_jobs
from touchline.functions.outcomes import OUTCOMES, PROBABILITY_COLUMNS
from touchline.models.classifiers import predict
from touchline.models.joint_boosting import JointBoosting
from touchline.operators.splits import CALIB, CORE, TEST, EmptySplitError, TimeSplit
from touchline.plans.training import read_examples
from touchline.sources.scratch import materialize

# Match counts by venue (rows: home, neutral) and outcome (columns: home win, draw, away win).
COUNTS = np.array([[40, 10, 10], [10, 10, 20]])


@pytest.fixture(scope="module")
def split(spark, medium_data):
    return TimeSplit(materialize(read_examples(spark, medium_data)))


@pytest.fixture(scope="module")
def grounds(spark):
    rows = [
        (venue, OUTCOMES[outcome])
        for (venue, outcome), count in np.ndenumerate(COUNTS)
        for _ in range(count)
    ]
    indexed_rows = [(seq, *row) for seq, row in enumerate(rows)]
    return spark.createDataFrame(
        indexed_rows, "seq long, is_neutral int, result string"
    )


def predict_by_venue(df, iterations):
    model = JointBoosting(
        ("is_neutral",), max_iterations=iterations, holdout_share=0
    ).fit(df)
    return np.array(
        sorted(
            model.transform(df)
            .select("is_neutral", *PROBABILITY_COLUMNS)
            .distinct()
            .collect()
        )
    )[:, 1:]


def test_first_iteration_is_newton_step_from_class_priors_with_shrinkage(grounds):
    # The class priors are 0.5, 0.2 and 0.3. Each leaf value is (observed rate - prior) / (prior * (1 - prior)),
    # scaled by the learning rate of 0.05.
    leaf_values = np.array([[2 / 3, -5 / 24, -40 / 63], [-1, 5 / 16, 20 / 21]])
    odds = np.array([0.5, 0.2, 0.3]) * np.exp(0.05 * leaf_values)
    assert predict_by_venue(grounds, 1) == pytest.approx(
        odds / odds.sum(axis=1, keepdims=True), abs=1e-12
    )


def test_later_iterations_start_from_joint_probabilities(grounds):
    observed_rates = COUNTS / COUNTS.sum(axis=1, keepdims=True)
    expected = np.array([0.5, 0.2, 0.3])
    for _ in range(3):
        odds = expected * np.exp(
            0.05 * (observed_rates - expected) / (expected * (1 - expected))
        )
        expected = odds / odds.sum(axis=1, keepdims=True)
    assert predict_by_venue(grounds, 3) == pytest.approx(expected, abs=1e-12)


def test_per_class_trees_share_one_job_per_level(spark, grounds):
    def count_fit_jobs(iterations):
        learner = JointBoosting(
            ("is_neutral",), max_iterations=iterations, max_depth=1, holdout_share=0
        )
        return count_jobs(spark, lambda: learner.fit(grounds))

    assert 0 < count_fit_jobs(3) - count_fit_jobs(1) <= 2 * 2


def test_fit_raises_when_training_data_lacks_an_outcome(grounds):
    with pytest.raises(EmptySplitError, match="lack draw"):
        JointBoosting(("is_neutral",)).fit(grounds.filter("result <> 'draw'"))


def test_changing_test_labels_and_partitioning_only_affects_test_loss(split):
    learner, (train_df, validation_df, test_df) = JointBoosting(max_iterations=2), map(
        split.period, (CORE, CALIB, TEST)
    )
    _, curve_df = learner.trace(train_df, validation_df, test_df)
    _, modified_curve_df = learner.trace(
        train_df.repartition(5),
        validation_df,
        test_df.withColumn("result", F.lit("draw")),
    )
    assert_same_rows(curve_df.drop("test_loss"), modified_curve_df.drop("test_loss"))
    assert curve_df.first().test_loss < modified_curve_df.first().test_loss

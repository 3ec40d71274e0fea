"""Tests for calibrating arbitrary classifiers, checked against a reference isotonic regression."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from touchline.functions.outcomes import OUTCOMES, PROBABILITY_COLUMNS
from touchline.models.calibration import CalibratedClassifier
from touchline.models.classifiers import predict
from touchline.models.supplied import RAW_PROBABILITIES, calibrate, fit_classifier
from touchline.operators.splits import CALIB, CORE, TEST, EmptySplitError, TimeSplit
from touchline.plans.serving import load_model, save_model
from touchline.plans.training import read_examples
from touchline.sources.scratch import materialize


def reference_calibration(raw_probs, one_hot_labels, weights):
    """Calibrate each class with isotonic regression, then normalise each row to sum to one.

    The isotonic fit is the slope of the greatest convex minorant of the class's cumulative sums.
    """
    calibrated = np.empty_like(raw_probs)
    has_weight = weights > 0
    for class_idx in range(raw_probs.shape[1]):
        scores, score_idx = np.unique(
            raw_probs[has_weight, class_idx], return_inverse=True
        )
        x, y = (
            np.r_[0, np.bincount(score_idx, w[has_weight]).cumsum()]
            for w in (weights, weights * one_hot_labels[:, class_idx])
        )
        fitted = []
        while len(fitted) < len(scores):
            slopes = (y[len(fitted) + 1 :] - y[len(fitted)]) / (
                x[len(fitted) + 1 :] - x[len(fitted)]
            )
            fitted += [slopes.min()] * (slopes.argmin() + 1)
        calibrated[:, class_idx] = np.interp(raw_probs[:, class_idx], scores, fitted)
    calibrated[calibrated.sum(axis=1) == 0] = 1
    return calibrated / calibrated.sum(axis=1, keepdims=True)


def assert_calibrated(pdf):
    one_hot_labels = np.column_stack([pdf.result == outcome for outcome in OUTCOMES])
    expected = reference_calibration(
        pdf[list(RAW_PROBABILITIES)].to_numpy(),
        one_hot_labels,
        (pdf.split == CALIB).to_numpy(),
    )
    assert pdf[list(PROBABILITY_COLUMNS)].to_numpy() == pytest.approx(
        expected, abs=1e-9
    )
    test_pdf = pdf[pdf.split == TEST]
    assert (test_pdf.prediction == test_pdf.result).mean() > (
        test_pdf.result == "home_win"
    ).mean() + 0.05


@pytest.fixture(scope="module")
def split(spark, medium_data):
    return TimeSplit(materialize(read_examples(spark, medium_data)))


@pytest.fixture(scope="module")
def points(spark):
    random_df = spark.range(0, 1500, 1, 3).selectExpr(
        "id", "rand(1) AS x", "id % 4 AS weight", "id % 3 = 0 AS later"
    )
    label = F.least(F.floor(3 * F.col("x") + 2 * F.rand(9)), F.lit(3)).cast("double")
    return materialize(
        random_df.withColumns(
            {"features": array_to_vector(F.array("x")), "label": label}
        )
    )


def test_estimator_supports_multiclass_weights_param_maps_and_persistence(
    points, tmp_path
):
    tree = DecisionTreeClassifier(maxDepth=1)
    CalibratedClassifier(
        tree, calibrationIndicatorCol="later", weightCol="weight"
    ).save(str(tmp_path / "estimator"))
    estimator = CalibratedClassifier.load(str(tmp_path / "estimator"))
    param_map = {estimator.getClassifier().maxDepth: 5}
    Pipeline(stages=[estimator]).fit(points, param_map).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    assert (
        model.stages[0].classifier.getMaxDepth(),
        estimator.getClassifier().getMaxDepth(),
    ) == (5, 1)

    pdf = model.transform(points).orderBy("id").toPandas()
    raw_probs, calibrated = (
        np.array([v.toArray() for v in pdf[name]])
        for name in ("probability", "calibratedProbability")
    )
    expected = reference_calibration(
        raw_probs, np.eye(4)[pdf.label.astype(int)], (pdf.weight * pdf.later).to_numpy()
    )
    assert calibrated == pytest.approx(expected, abs=1e-9)
    assert list(pdf.prediction) == list(calibrated.argmax(axis=1))
    uncalibrated_df = (
        tree.setMaxDepth(5).fit(points.where("NOT later")).transform(points)
    )
    assert list(uncalibrated_df.orderBy("id").toPandas().probability) == list(
        pdf.probability
    )


def test_estimator_raises_on_empty_split_or_unset_indicator_column(points):
    estimator = CalibratedClassifier(
        DecisionTreeClassifier(maxDepth=1), calibrationIndicatorCol="later"
    )
    for df, empty_split in (
        (points.where("later"), "training"),
        (points.where("NOT later"), "calibration"),
    ):
        with pytest.raises(EmptySplitError, match=f"{empty_split} split is empty"):
            estimator.fit(df)
    with pytest.raises(ValueError, match="needs calibrationIndicatorCol"):
        CalibratedClassifier(DecisionTreeClassifier()).fit(points)


@pytest.mark.parametrize("kind", ["pipeline", "own labels", "no weights"])
def test_user_supplied_models_are_calibrated_and_served_without_labels(
    spark, split, output_dir, kind
):
    stages = [
        VectorAssembler(inputCols=["elo_diff"], outputCol="features"),
        LogisticRegression(maxIter=10),
    ]
    classifier = {
        "pipeline": Pipeline(stages=stages),
        "own labels": Pipeline(
            stages=[StringIndexer(inputCol="result", outputCol="label"), *stages]
        ),
        "no weights": MultilayerPerceptronClassifier(
            layers=[15, 3], maxIter=30, seed=1
        ),
    }[kind]
    model = calibrate(
        fit_classifier(classifier, split.period(CORE)),
        split.period(CALIB),
        keep_raw=True,
    )
    scored_df = model.transform(
        split.rows.withColumn("split", split.cutoffs.split_name())
    )
    assert_calibrated(
        scored_df.select(
            "split", "result", "prediction", *RAW_PROBABILITIES, *PROBABILITY_COLUMNS
        ).toPandas()
    )

    save_model(spark, model, output_dir)
    served_df = load_model(spark, output_dir).transform(
        split.period(TEST).drop("result")
    )
    expected_df = predict(model, split.period(TEST)).drop("result")
    assert_same_rows(served_df.select(expected_df.columns), expected_df)

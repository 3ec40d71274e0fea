"""Isotonic calibration of any MLlib classifier (Zadrozny and Elkan, "Transforming classifier scores", 2002).

This module is domain-agnostic: the estimator supports any number of classes, and can be tuned, saved and used in a
`Pipeline` like a built-in MLlib estimator.
"""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasWeightCol,
)
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.concurrency import map_concurrently
from touchline.operators.splits import EmptySplitError
from touchline.sources.scratch import release_materialized, materialize

_SCORE_COLUMN = "_calibration_score_{}".format
_CALIBRATED_COLUMN = "_calibration_mapped_{}".format


class _CalibrationParams(
    HasLabelCol, HasWeightCol, HasProbabilityCol, HasOutputCol, HasPredictionCol
):
    def __init__(self) -> None:
        super().__init__()
        self._setDefault(outputCol="calibratedProbability")


class CalibratedClassifier(Estimator, _CalibrationParams, MLReadable, MLWritable):
    """Calibrates a classifier with a per-class isotonic regression from predicted probability to observed frequency.

    `classifier` is an estimator, such as a classifier, `Pipeline` or `CrossValidator`, whose model adds a vector in
    `probabilityCol`. It is trained on the rows where `calibrationIndicatorCol` is false, and calibrated on those where
    it is true. It may also be an already fitted model; without an indicator, all rows are then used for calibration.
    `labelCol` holds the class index. Rows with a null label or indicator, or without a positive weight, are excluded
    from calibration.
    """

    classifier = Param(
        Params._dummy(),
        "classifier",
        "the estimator to fit, or the fitted model to keep",
    )
    calibrationIndicatorCol = Param(
        Params._dummy(),
        "calibrationIndicatorCol",
        "true for the rows kept for calibration",
        TypeConverters.toString,
    )

    def __init__(self, classifier: Estimator | Transformer, **params: str):
        super().__init__()
        self._set(classifier=classifier, **params)

    def getClassifier(self) -> Estimator | Transformer:
        return self.getOrDefault(self.classifier)

    def copy(self, extra: dict | None = None) -> "CalibratedClassifier":
        """Return a copy, forwarding extra params to the wrapped classifier so that a parameter grid can tune it."""
        copied = super().copy(extra)
        return copied._set(classifier=copied.getClassifier().copy(extra))

    def _fit(self, dataset: DataFrame) -> "CalibratedClassifierModel":
        base_model, calibration_df = self._freeze(dataset)
        weight = F.col(self.getWeightCol()) if self.isSet(self.weightCol) else F.lit(1)
        scored_df = base_model.transform(calibration_df).select(
            vector_to_array(self.getProbabilityCol()).alias("scores"),
            F.col(self.getLabelCol()).alias("label"),
            weight.cast("double").alias("weight"),
        )
        scored_df = materialize(scored_df.filter("label IS NOT NULL AND weight > 0"))
        first_row = scored_df.first()
        if first_row is None:
            raise EmptySplitError("the calibration split is empty")
        calibrators = map_concurrently(
            dataset.sparkSession,
            lambda index: _fit_isotonic_model(scored_df, index),
            range(len(first_row.scores)),
        )
        release_materialized(scored_df)
        return self._copyValues(
            CalibratedClassifierModel(base_model, *calibrators.values())
        )

    def _freeze(self, dataset: DataFrame) -> tuple[Transformer, DataFrame]:
        """Fit the classifier if needed, and return it with the calibration split."""
        classifier = self.getClassifier()
        if not self.isSet(self.calibrationIndicatorCol):
            if isinstance(classifier, Estimator):
                raise ValueError(
                    "an unfitted classifier needs calibrationIndicatorCol to tell which rows it may see"
                )
            return classifier, dataset
        is_calibration = F.col(self.getOrDefault(self.calibrationIndicatorCol))
        if isinstance(classifier, Estimator):
            if dataset.filter(~is_calibration).isEmpty():
                raise EmptySplitError("the training split is empty")
            classifier = classifier.fit(dataset.filter(~is_calibration))
        return classifier, dataset.filter(is_calibration)

    def write(self) -> MLWriter:
        return _CompositeWriter(self, [self.getClassifier()])

    @classmethod
    def read(cls) -> MLReader:
        return _CompositeReader(cls)


class CalibratedClassifierModel(Model, _CalibrationParams, MLReadable, MLWritable):
    """A fitted `classifier` with one isotonic regression model per class, stored in `maps`.

    Each isotonic model interpolates linearly between its boundaries and is constant outside them.

    The classifier's output columns are preserved. `outputCol` holds the calibrated probabilities normalised to sum to
    one, or a uniform distribution if they are all zero. `predictionCol`, unless empty, is set to the argmax, with ties
    going to the lowest index.
    """

    def __init__(self, classifier: Transformer, *calibrators: IsotonicRegressionModel):
        super().__init__()
        self.classifier = classifier
        self.maps = list(calibrators)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        classes = range(len(self.maps))
        raw_probs = vector_to_array(self.getProbabilityCol())
        scored_df = self.classifier.transform(dataset).withColumns(
            {_SCORE_COLUMN(index): raw_probs[index] for index in classes}
        )
        total = sum(F.col(_CALIBRATED_COLUMN(index)) for index in classes)
        uniform_prob = F.lit(1 / len(classes))
        probs = F.array(
            *(
                F.coalesce(F.try_divide(_CALIBRATED_COLUMN(index), total), uniform_prob)
                for index in classes
            )
        )
        output_cols = {self.getOutputCol(): array_to_vector(probs)}
        if self.getPredictionCol():
            output_cols[self.getPredictionCol()] = (
                F.array_position(probs, F.array_max(probs)) - 1.0
            )
        calibrated_df = (
            PipelineModel(self.maps).transform(scored_df).withColumns(output_cols)
        )
        return calibrated_df.drop(
            *map(_SCORE_COLUMN, classes), *map(_CALIBRATED_COLUMN, classes)
        )

    def write(self) -> MLWriter:
        return _CompositeWriter(self, [self.classifier, *self.maps])

    @classmethod
    def read(cls) -> MLReader:
        return _CompositeReader(cls)


def _fit_isotonic_model(scored_df: DataFrame, index: int) -> IsotonicRegressionModel:
    # Pre-aggregate by score to avoid skew: MLlib sends equal scores to one task, and tree models produce many ties.
    positive_weight = F.sum(
        F.when(F.col("label") == index, F.col("weight")).otherwise(0.0)
    )
    by_score = scored_df.groupBy(F.col("scores")[index].alias(_SCORE_COLUMN(index)))
    points_df = by_score.agg(
        (positive_weight / F.sum("weight")).alias("label"),
        F.sum("weight").alias("weight"),
    )
    return IsotonicRegression(
        featuresCol=_SCORE_COLUMN(index),
        weightCol="weight",
        predictionCol=_CALIBRATED_COLUMN(index),
    ).fit(points_df)


class _CompositeWriter(MLWriter):
    """Saves simple params as JSON, and nested estimators or models as the stages of a pipeline."""

    def __init__(self, instance: Params, stages: Sequence[Estimator | Transformer]):
        super().__init__()
        self._instance = instance
        self._parts = list(stages)

    def saveImpl(self, path: str) -> None:
        param_map = self._instance.extractParamMap()
        json_params = {
            param.name: value
            for param, value in param_map.items()
            if not isinstance(value, Params)
        }
        DefaultParamsWriter.saveMetadata(
            self._instance, path, self.sparkSession, paramMap=json_params
        )
        Pipeline(stages=self._parts).save(f"{path}/parts")


class _CompositeReader(MLReader):
    def __init__(self, factory: Callable[..., Params]):
        super().__init__()
        self._assemble = factory

    def load(self, path: str) -> Params:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        instance = self._assemble(
            *Pipeline.load(f"{path}/parts").getStages()
        )._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(instance, metadata)
        return instance

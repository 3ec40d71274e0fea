"""Fit and calibrate outcome models from any classifier: a touchline learner, an MLlib classifier or a pipeline."""

from collections.abc import Iterator, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.param import Params
from pyspark.sql import DataFrame

from touchline.functions.outcomes import OUTCOMES
from touchline.models.calibration import CalibratedClassifier
from touchline.models.classifiers import Learner, CustomClassifierLearner, class_index
from touchline.models.stages import (
    OutcomePredictor,
    OutcomeScorer,
    make_outcome_predictor,
    score_column,
    temp_column_name,
)

RAW_PREFIX = "raw_"
RAW_PROBABILITIES = tuple(f"{RAW_PREFIX}{outcome}" for outcome in OUTCOMES)


def fit_classifier(classifier: Learner | Estimator, train_df: DataFrame) -> Transformer:
    """Fit any classifier to predict the `result` column.

    A bare MLlib classifier receives all features as its vector. A pipeline or tuner must assemble its own from the
    feature columns. Unless it indexes `result` itself, it receives the result's index in `OUTCOMES` as `label`.
    """
    if isinstance(classifier, ProbabilisticClassifier):
        classifier = CustomClassifierLearner(classifier=classifier)
    if isinstance(classifier, Learner) or _find_result_indexer(classifier):
        return classifier.fit(train_df)
    return classifier.fit(train_df.select("*", class_index()))


def calibrate(
    model: Transformer, calibration_df: DataFrame, keep_raw: bool = False
) -> PipelineModel:
    """Wrap a fitted model with isotonic calibration of each outcome's score, without modifying the model.

    The model can be any transformer that adds a class probability vector. The class order comes from its own `result`
    indexer if it has one, and from `OUTCOMES` otherwise. `calibration_df` must be held out from its training data.
    `keep_raw` also outputs the uncalibrated scores, as `RAW_PROBABILITIES`.
    """
    scorer, raw_col, classes = _resolve_class_scores(model)
    label_col = temp_column_name("label")
    calibrated_col = temp_column_name("calibrated")
    calibrator = CalibratedClassifier(
        scorer,
        labelCol=label_col,
        probabilityCol=raw_col,
        outputCol=calibrated_col,
        predictionCol="",
    )

    def make_outcome_scorer(vector_col: str, **options: str) -> OutcomeScorer:
        return OutcomeScorer(
            {outcome: {vector_col: classes.index(outcome)} for outcome in OUTCOMES},
            **options,
        )

    calibrated_model = calibrator.fit(
        calibration_df.withColumn(label_col, class_index(classes))
    )
    raw_stages = [make_outcome_scorer(raw_col, prefix=RAW_PREFIX)] if keep_raw else []
    return PipelineModel(
        [
            calibrated_model,
            make_outcome_scorer(calibrated_col),
            *raw_stages,
            make_outcome_predictor(),
        ]
    )


def _resolve_class_scores(model: Transformer) -> tuple[Transformer, str, Sequence[str]]:
    """Return a transformer that outputs the model's class score vector, that vector's column, and its class order."""
    *upstream_stages, last_stage = stages = list(_flatten_stages(model))
    if isinstance(last_stage, OutcomePredictor):
        assembler = VectorAssembler(
            inputCols=list(map(score_column, OUTCOMES)),
            outputCol=temp_column_name("scores"),
        )
        return (
            PipelineModel([*upstream_stages, assembler]),
            assembler.getOutputCol(),
            OUTCOMES,
        )
    probability_cols = [
        stage.getOrDefault("probabilityCol")
        for stage in stages
        if stage.hasParam("probabilityCol")
    ]
    if not probability_cols or not probability_cols[-1]:
        raise ValueError(f"{model.uid} gives no class probabilities to calibrate")
    indexer = _find_result_indexer(model)
    classes = indexer.labels if indexer else OUTCOMES
    if set(classes) != set(OUTCOMES):
        raise ValueError(f"the model must know all of {OUTCOMES}, not {classes}")
    return model, probability_cols[-1], classes


def _flatten_stages(stage: Params) -> Iterator[Params]:
    """Recursively yield the leaf stages of pipelines and tuners, whether fitted or not."""
    if isinstance(stage, Pipeline | PipelineModel):
        for child in stage.getStages() if isinstance(stage, Pipeline) else stage.stages:
            yield from _flatten_stages(child)
    elif stage.hasParam("estimator"):
        yield from _flatten_stages(
            stage.getEstimator() if isinstance(stage, Estimator) else stage.bestModel
        )
    else:
        yield stage


def _find_result_indexer(pipeline: Params) -> Params | None:
    indexers = (
        stage
        for stage in _flatten_stages(pipeline)
        if isinstance(stage, StringIndexer | StringIndexerModel)
    )
    return next(
        (
            stage
            for stage in indexers
            if stage.isSet("inputCol") and stage.getInputCol() == "result"
        ),
        None,
    )

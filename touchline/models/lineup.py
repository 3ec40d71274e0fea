"""The four models under comparison, and helpers for scoring several models on the same matches."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.concurrency import map_concurrently
from touchline.functions.outcomes import log_loss
from touchline.models.classifiers import Boosting, RandomForestLearner, predict
from touchline.models.joint_boosting import JointBoosting
from touchline.models.supplied import calibrate
from touchline.operators.splits import CALIB, CORE, TimeSplit

FOREST = "random_forest"
BOOSTED = "grad_boosting"
BALANCED = "grad_boosting_balanced"
CALIBRATED = "grad_boosting_calibrated"

BOOSTED_MODELS = (BOOSTED, BALANCED, CALIBRATED)
ALL_MODELS = (FOREST, *BOOSTED_MODELS)


@dataclass(frozen=True)
class Lineup:
    """Configuration for the four models. The calibrated model is the one used for serving."""

    forest: RandomForestLearner = RandomForestLearner()
    boosting: Boosting | JointBoosting = Boosting()

    def fit(self, name: str, split: TimeSplit) -> PipelineModel:
        """Fit one model on the rows before the test period."""
        if name == CALIBRATED:
            split.require(CORE, CALIB)
            return calibrate(self.boosting.fit(split.period(CORE)), split.period(CALIB))
        learners = {
            FOREST: self.forest,
            BOOSTED: self.boosting,
            BALANCED: replace(self.boosting, balanced=True),
        }
        return learners[name].fit(split.training())

    def fit_all(
        self, names: Iterable[str], split: TimeSplit
    ) -> dict[str, PipelineModel]:
        return map_concurrently(
            split.rows.sparkSession, lambda name: self.fit(name, split), names
        )


DEFAULT_MODEL_SUITE = Lineup()


def score_models(models: Mapping[str, PipelineModel], df: DataFrame) -> DataFrame:
    return to_scored_rows({name: predict(model, df) for name, model in models.items()})


def to_scored_rows(predictions: Mapping[str, DataFrame]) -> DataFrame:
    """Union the predictions of several models, adding the `model_name` and `loss` that evaluation reports expect."""
    tagged_dfs = (
        df.withColumn("model_name", F.lit(name)) for name, df in predictions.items()
    )
    return reduce(DataFrame.union, tagged_dfs).withColumn("loss", log_loss())

"""Custom pipeline stages that impute missing values before the MLlib stages and map their output to outcomes."""

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.outcomes import (
    OUTCOMES,
    most_likely_outcome,
    normalise_probabilities,
)

_TEMP_PREFIX = "_model_"
_SCORE_PREFIX = f"{_TEMP_PREFIX}score_"
FEATURE_VECTOR = f"{_TEMP_PREFIX}features"
FEATURE_ARRAY = f"{_TEMP_PREFIX}values"


def temp_column_name(*parts: object) -> str:
    """Build the name of a temporary column that exists only between pipeline stages."""
    return _TEMP_PREFIX + "_".join(map(str, parts))


def nan_to_null(feature: str) -> Column:
    return F.nanvl(F.col(feature).cast("double"), F.lit(None))


def feature_array(df: DataFrame) -> Column:
    """Return the features as an array, using `FEATURE_ARRAY` if present to avoid building a vector per row."""
    return (
        F.col(FEATURE_ARRAY)
        if FEATURE_ARRAY in df.columns
        else vector_to_array(FEATURE_VECTOR)
    )


def score_column(outcome: str) -> str:
    return _SCORE_PREFIX + outcome


class MeanImputer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Imputes null and NaN with each feature's mean, writing the results to temporary columns and `FEATURE_ARRAY`."""

    means = Param(
        Params._dummy(), "means", "per feature, its mean over the training rows"
    )

    def __init__(self, means: dict[str, float] | None = None):
        super().__init__()
        self._set(means=means)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = self.getOrDefault(self.means)
        imputed = {
            temp_column_name("filled", name): F.coalesce(
                nan_to_null(name), F.lit(means[name])
            )
            for name in means
        }
        return dataset.withColumns(imputed).withColumn(FEATURE_ARRAY, F.array(*imputed))


class OutcomeScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds one score column per outcome: the mean of the vector elements mapped to it in `sources`."""

    sources = Param(
        Params._dummy(),
        "sources",
        "per outcome, the element to take from each vector column",
    )
    prefix = Param(
        Params._dummy(), "prefix", "what precedes the outcome in the name of its score"
    )

    def __init__(
        self,
        sources: dict[str, dict[str, int]] | None = None,
        prefix: str = _SCORE_PREFIX,
    ):
        super().__init__()
        self._set(sources=sources, prefix=prefix)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prefix = self.getOrDefault(self.prefix)
        return dataset.withColumns(
            {
                prefix
                + outcome: sum(
                    vector_to_array(name)[index] for name, index in indices.items()
                )
                / len(indices)
                for outcome, indices in self.getOrDefault(self.sources).items()
            }
        )


class OutcomePredictor(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Final stage: normalises scores to probabilities, predicts the most likely outcome and drops temporary columns."""

    scores = Param(
        Params._dummy(),
        "scores",
        "per outcome, the column that holds its non-negative score",
    )

    def __init__(self, scores: dict[str, str] | None = None):
        super().__init__()
        self._set(scores=scores)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scores = {
            outcome: F.col(name)
            for outcome, name in self.getOrDefault(self.scores).items()
        }
        predictions = dataset.withColumns(normalise_probabilities(scores)).withColumn(
            "prediction", most_likely_outcome()
        )
        return predictions.drop(
            *(name for name in dataset.columns if name.startswith(_TEMP_PREFIX))
        )


def make_outcome_predictor() -> OutcomePredictor:
    return OutcomePredictor({outcome: score_column(outcome) for outcome in OUTCOMES})

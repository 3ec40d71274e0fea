"""Multiclass boosting with a softmax loss (Friedman, Hastie and Tibshirani, "Additive logistic regression").

Each iteration fits one regression tree per outcome to the Newton step of the log loss: the target is residual / hessian
and the sample weight is the hessian, so a leaf value is sum(residual) / sum(hessian). Features are binned once and the
rows are cached with their margins, so the cost per iteration does not grow as trees are added.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.concurrency import map_concurrently
from touchline.functions.outcomes import MIN_PROBABILITY, OUTCOMES, is_result
from touchline.models.binned_rows import BinnedRows
from touchline.models.boosted_trees import BoostedTrees, Tree, export_tree, softmax
from touchline.models.classifiers import SEED, Learner
from touchline.models.stages import FEATURE_VECTOR, make_outcome_predictor
from touchline.operators.splits import EmptySplitError
from touchline.sources.scratch import release_materialized, materialize

# Without this floor, probabilities near 0 or 1 would produce unbounded Newton steps.
MIN_HESSIAN = 1e-3


@dataclass(frozen=True)
class BoostingRun:
    """All fitted trees and the loss history, indexed by the number of completed iterations starting from 0."""

    trees: BoostedTrees
    train_losses: Sequence[float]
    validation_losses: Sequence[float | None]

    @property
    def best(self) -> int:
        return _best_iteration(self.validation_losses)


@dataclass(frozen=True)
class JointBoosting(Learner):
    """Softmax boosting that stops early after `patience` iterations without improvement and keeps the best iteration.

    `fit` validates on a `holdout_share` of the rows, selected by a hash of `seq`; if that split is empty, early
    stopping is disabled. Margins are initialised to the log class priors, so the training data must contain all three
    outcomes. Each feature is split into at most `max_bins` quantile bins, computed from up to `bin_sample_rows`
    training rows that are also sampled by hash.
    """

    max_iterations: int = 400
    learning_rate: float = 0.05
    max_depth: int = 6
    seed: int = SEED
    min_leaf_rows: int = 20
    max_bins: int = 64
    bin_sample_rows: int = 100_000
    holdout_share: float = 0.1
    patience: int = 10

    def trace(
        self, train_df: DataFrame, validation_df: DataFrame, test_df: DataFrame
    ) -> tuple[PipelineModel, DataFrame]:
        """Return the best model and the learning curve: each split's loss per `round_no`, with the best `chosen`.

        The test set is not read until training has finished.
        """
        feature_pipeline, examples_df, size = self._prepare(train_df)
        holdout_df = (
            feature_pipeline.transform(validation_df)
            .withColumn("weight", F.lit(1.0))
            .select(*examples_df.columns, F.lit(True))
        )
        run = self._boost(
            examples_df.withColumn("held_out", F.lit(False)).union(holdout_df), size
        )
        losses = zip(
            run.train_losses,
            run.validation_losses,
            run.trees.losses(feature_pipeline.transform(test_df)),
        )
        curve_df = train_df.sparkSession.createDataFrame(
            [
                (round_no, *round_losses, round_no == run.best)
                for round_no, round_losses in enumerate(losses)
            ],
            "round_no int, train_loss double, validation_loss double, test_loss double, chosen boolean",
        )
        return (
            PipelineModel(
                [
                    *feature_pipeline.stages,
                    run.trees.first(run.best),
                    make_outcome_predictor(),
                ]
            ),
            curve_df,
        )

    def _fit_scorers(self, examples_df: DataFrame, size: int) -> list[Transformer]:
        uniform_hash = (
            F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), "seq"), 11) / 2.0**53
        )
        run = self._boost(
            examples_df.withColumn("held_out", uniform_hash < self.holdout_share), size
        )
        return [run.trees.first(run.best)]

    def _boost(self, examples_df: DataFrame, size: int) -> BoostingRun:
        train_df = examples_df.filter("NOT held_out")
        initial_margins = _initial_margins(train_df)
        cuts = self._bin_cuts(train_df)
        outcomes = range(len(OUTCOMES))
        with BinnedRows(
            examples_df, size, cuts, list(initial_margins.values())
        ) as binned_rows:
            grow_trees = partial(
                binned_rows.grow,
                outcomes,
                _residuals_and_hessians,
                self.max_depth,
                self.min_leaf_rows,
                self.learning_rate,
            )
            iterations = []
            losses = [_mean_losses(binned_rows)]
            while len(iterations) < min(
                self.max_iterations,
                _best_iteration([val_loss for _, val_loss in losses]) + self.patience,
            ):
                trees = (
                    grow_trees()
                    if iterations
                    else binned_rows.add(
                        self._first_trees(train_df, initial_margins, cuts)
                    )
                )
                iterations.append(list(trees.values()))
                losses.append(_mean_losses(binned_rows))
        return BoostingRun(BoostedTrees(initial_margins, iterations), *zip(*losses))

    def _bin_cuts(self, train_df: DataFrame) -> list[list[float]]:
        """Return each feature's lower bin edges, excluding the first. Low-cardinality features get a bin per value."""
        sample_df = train_df.orderBy(F.xxhash64("seq"), "seq").limit(
            self.bin_sample_rows
        )
        values = (
            sample_df.select(vector_to_array(FEATURE_VECTOR))
            .toArrow()[0]
            .combine_chunks()
            .flatten()
            .to_numpy()
        )
        cuts = []
        for column in np.sort(values.reshape(-1, len(self.features)).T):
            if len(np.unique(column)) > self.max_bins:
                column = column[np.arange(self.max_bins) * len(column) // self.max_bins]
            distinct_values = np.unique(column).tolist()
            cuts.append(distinct_values[1:] or distinct_values)
        return cuts

    def _first_trees(
        self,
        train_df: DataFrame,
        initial_margins: dict[str, float],
        cuts: list[list[float]],
    ) -> dict[int, Tree]:
        """Fit the first iteration with MLlib so that it breaks the many split ties caused by identical margins."""
        inverse_probs = {
            outcome: sum(
                F.exp(F.lit(initial_margins[other] - initial_margins[outcome]))
                for other in OUTCOMES
            )
            for outcome in OUTCOMES
        }
        binned_df = materialize(
            _bin_features(train_df, cuts).withColumns(
                {
                    f"p_{outcome}": 1 / inverse_prob
                    for outcome, inverse_prob in inverse_probs.items()
                }
            )
        )
        trees = map_concurrently(
            binned_df.sparkSession, partial(self._grow, binned_df), OUTCOMES
        ).values()
        release_materialized(binned_df)
        cut_bin_indices = [range(1, len(feature_cuts) + 1) for feature_cuts in cuts]
        return {
            index: export_tree(tree, cut_bin_indices, self.learning_rate)
            for index, tree in enumerate(trees)
        }

    def _grow(self, binned_df: DataFrame, outcome: str) -> DecisionTreeRegressionModel:
        probability = F.col(f"p_{outcome}")
        hessian = F.greatest(probability * (1 - probability), F.lit(MIN_HESSIAN))
        target = (is_result(outcome).cast("double") - probability) / hessian
        regressor = DecisionTreeRegressor(
            featuresCol="bins",
            weightCol="weight",
            predictionCol=f"step_{outcome}",
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )
        training_cols = (
            "bins",
            target.alias("label"),
            (F.col("weight") * hessian).alias("weight"),
        )
        return regressor.fit(binned_df.select(*training_cols))


def _best_iteration(validation_losses: Sequence[float | None]) -> int:
    """Return the earliest iteration with the lowest validation loss, or the last if there is no validation set."""
    return (
        len(validation_losses) - 1
        if None in validation_losses
        else int(np.argmin(validation_losses))
    )


def _initial_margins(train_df: DataFrame) -> dict[str, float]:
    weights = train_df.agg(
        *(F.sum(F.when(is_result(outcome), F.col("weight"))) for outcome in OUTCOMES)
    ).first()
    missing = [outcome for outcome, weight in zip(OUTCOMES, weights) if not weight]
    if missing:
        raise EmptySplitError(
            f"joint boosting needs every outcome, but the training rows lack {' and '.join(missing)}"
        )
    return {
        outcome: math.log(weight / sum(weights))
        for outcome, weight in zip(OUTCOMES, weights)
    }


def _bin_features(examples_df: DataFrame, cuts: Sequence[Sequence[float]]) -> DataFrame:
    value_cols, bin_cols = (
        [f"{prefix}_{index}" for index in range(len(cuts))]
        for prefix in ("value", "bin")
    )
    expanded_df = examples_df.withColumns(
        {
            name: vector_to_array(FEATURE_VECTOR)[index]
            for index, name in enumerate(value_cols)
        }
    )
    bucketizer = Bucketizer(
        splitsArray=[[-math.inf, *feature_cuts, math.inf] for feature_cuts in cuts],
        inputCols=value_cols,
        outputCols=bin_cols,
    )
    bin_vector = array_to_vector(F.array(*bin_cols)).alias("bins")
    return bucketizer.transform(expanded_df).select("result", "weight", bin_vector)


def _residuals_and_hessians(
    margins: np.ndarray, outcome: int, hits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = softmax(margins)[outcome]
    return hits - probabilities, np.maximum(
        probabilities * (1 - probabilities), MIN_HESSIAN
    )


def _log_losses(margins: np.ndarray, hits: np.ndarray) -> np.ndarray:
    return -np.log(
        np.maximum(
            (softmax(margins) * hits).sum(axis=0, keepdims=True), MIN_PROBABILITY
        )
    )


def _mean_losses(binned_rows: BinnedRows) -> list[float | None]:
    """Return the mean training and validation losses. The latter is None if no rows are held out."""
    return [
        split_losses and split_losses[0]
        for split_losses in binned_rows.losses(_log_losses)
    ]

"""Match outcome classifiers: gradient-boosted trees and models built on MLlib classifiers.

Training data must have a unique `seq`, a `result` and the feature columns.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import product
from typing import ClassVar

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegression,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.concurrency import Key, map_concurrently
from touchline.functions.outcomes import OUTCOMES, PROBABILITY_COLUMNS
from touchline.models.bin_cuts import compute_midpoint_cuts
from touchline.models.binned_rows import BinnedRows, BoosterKey, TreeParams
from touchline.models.boosted_trees import EMPTY_TREE, OneVsRestTrees, Tree, sigmoid
from touchline.models.large_forest import ForestParams, compute_forest_votes
from touchline.models.stages import (
    FEATURE_ARRAY,
    FEATURE_VECTOR,
    MeanImputer,
    OutcomeScorer,
    make_outcome_predictor,
    nan_to_null,
    score_column,
    temp_column_name,
)
from touchline.operators.splits import EmptySplitError, class_weights
from touchline.schemas import FEATURES
from touchline.settings import SHUFFLE_PARTITIONS
from touchline.sources.scratch import (
    release_materialized,
    materialize,
    get_checkpoint_dir,
)

SEED = 42

# Tree training runs one job per level, so the scheduling overhead of small partitions outweighs the parallelism.
_MIN_PARTITION_ROWS = 40_000
_MAX_PARTITION_ROWS = 2_000_000

# Limits on concurrently trained subforests and on nodes per subforest. The node limit never restricts a single tree.
_MAX_CONCURRENT_SUBFORESTS = 8
_MAX_SUBFOREST_NODES = 1_000_000


def _fit_classifier(
    classifier: ProbabilisticClassifier, df: DataFrame, label: Column, output_col: str
) -> Transformer:
    """Fit an MLlib classifier whose only output is its probability vector, in `output_col`."""
    if classifier.hasParam("weightCol"):
        classifier.setWeightCol("weight")
    classifier.setFeaturesCol(FEATURE_VECTOR).setProbabilityCol(
        output_col
    ).setRawPredictionCol("").setPredictionCol("")
    return classifier.fit(df.select("*", label))


def _fit_multiclass_stages(
    classifier: ProbabilisticClassifier, examples_df: DataFrame
) -> list[Transformer]:
    votes_col = temp_column_name("votes")
    scorer = OutcomeScorer(
        {outcome: {votes_col: index} for index, outcome in enumerate(OUTCOMES)}
    )
    return [_fit_classifier(classifier, examples_df, class_index(), votes_col), scorer]


def _build_feature_pipeline(
    features: Sequence[str], means: Mapping[str, float]
) -> PipelineModel:
    """Build a pipeline that imputes missing feature values with their means and assembles the feature vector."""
    imputed_cols = [temp_column_name("filled", name) for name in features]
    imputer = MeanImputer({name: means[name] for name in features})
    return PipelineModel(
        [imputer, VectorAssembler(inputCols=imputed_cols, outputCol=FEATURE_VECTOR)]
    )


def class_index(classes: Sequence[str] = OUTCOMES) -> Column:
    """Return the index of `result` as `label`, with metadata declaring every class even if the data lacks one."""
    index = F.array_position(F.lit(list(classes)), F.col("result")) - 1.0
    return index.alias(
        "label", metadata={"ml_attr": {"type": "nominal", "vals": list(classes)}}
    )


def predict(model: Transformer, df: DataFrame) -> DataFrame:
    """Return each labelled row's `seq` and `result`, with the model's probabilities and prediction."""
    return model.transform(df).select(
        "seq", "result", *PROBABILITY_COLUMNS, "prediction"
    )


@dataclass(frozen=True)
class Learner(ABC):
    """Base class holding a model's hyperparameters. `balanced` gives every outcome the same total sample weight."""

    features: tuple[str, ...] = FEATURES
    balanced: bool = False

    # Examples are checkpointed in the format the learner reads: MLlib vectors or plain arrays.
    _reads_vectors: ClassVar[bool] = True

    def fit(self, df: DataFrame) -> PipelineModel:
        """Fit the model. At prediction time, null features are imputed with their training means."""
        feature_pipeline, examples_df, size = self._prepare(df)
        return PipelineModel(
            [
                *feature_pipeline.stages,
                *self._fit_scorers(examples_df, size),
                make_outcome_predictor(),
            ]
        )

    def fit_variants(
        self, df: DataFrame, overrides: Mapping[Key, Mapping[str, object]]
    ) -> dict[Key, PipelineModel]:
        """Fit one model on the same data for each set of hyperparameter overrides."""
        return map_concurrently(
            df.sparkSession,
            lambda key: replace(self, **overrides[key]).fit(df),
            overrides,
        )

    def _prepare(self, df: DataFrame) -> tuple[PipelineModel, DataFrame, int]:
        """Return the feature pipeline, the checkpointed training examples and their row count."""
        spark = df.sparkSession
        size, *means = df.agg(
            F.count("*"), *(F.avg(nan_to_null(name)) for name in self.features)
        ).first()
        if not size:
            raise EmptySplitError("there are no rows to fit a model on")
        if None in means:
            raise ValueError(
                f"no row has a value for the feature {self.features[means.index(None)]}"
            )
        # MLlib only checkpoints its iterations if the SparkContext has a checkpoint directory.
        get_checkpoint_dir(spark)

        feature_pipeline = _build_feature_pipeline(
            self.features, dict(zip(self.features, means))
        )

        # MLlib samples by partition and row position. Fixing both makes the model independent of input partitioning.
        num_partitions = min(
            math.ceil(size / _MIN_PARTITION_ROWS), SHUFFLE_PARTITIONS.get(spark)
        )
        num_partitions = max(num_partitions, math.ceil(size / _MAX_PARTITION_ROWS), 2)
        # Vectors are larger than their raw values, so assemble them after the shuffle and sort.
        weighted_df = self._weighted(df).select(
            *dict.fromkeys(["seq", "result", "weight", *self.features])
        )
        sorted_df = weighted_df.repartition(num_partitions, "seq").sortWithinPartitions(
            "seq"
        )
        features_col = FEATURE_VECTOR if self._reads_vectors else FEATURE_ARRAY
        examples_df = (
            feature_pipeline.transform(sorted_df)
            .select("seq", "result", "weight", features_col)
            .checkpoint()
        )
        if not self._reads_vectors:
            examples_df = examples_df.withColumn(
                FEATURE_VECTOR, array_to_vector(F.col(FEATURE_ARRAY))
            )
        return feature_pipeline, examples_df, size

    def _weighted(self, df: DataFrame) -> DataFrame:
        if not self.balanced:
            return df.withColumn("weight", F.lit(1.0))
        # The class weights have one row per outcome, so they are small enough to broadcast.
        return df.join(
            F.broadcast(class_weights(df).select("result", "weight")), "result"
        )

    @abstractmethod
    def _fit_scorers(self, examples_df: DataFrame, size: int) -> list[Transformer]:
        """Fit the stages that compute each outcome's `score_column` from the feature vector."""


@dataclass(frozen=True)
class Boosting(Learner):
    """One-vs-rest gradient-boosted trees, equivalent to one MLlib `GBTClassifier` per outcome.

    The three boosters are trained in shared passes over a single binned copy of the data.

    A random `holdout_share` of the rows is held out for early stopping: boosting stops once an iteration's relative
    improvement in validation loss is below `tolerance`. If the dataset is so small that either split is empty, all
    rows are used for training and early stopping is disabled.
    """

    max_iterations: int = 400
    learning_rate: float = 0.05
    max_depth: int = 6
    seed: int = SEED
    min_leaf_rows: int = 20
    max_bins: int = 255
    holdout_share: float = 0.1
    tolerance: float = 1e-4

    _reads_vectors: ClassVar[bool] = False

    def fit_variants(
        self, df: DataFrame, overrides: Mapping[Key, Mapping[str, object]]
    ) -> dict[Key, PipelineModel]:
        """Fit the variants, sharing binned data and passes if they differ only in features, depth and learning rate."""
        if not overrides or any(
            params.keys() - {"features", "max_depth", "learning_rate"}
            for params in overrides.values()
        ):
            return super().fit_variants(df, overrides)
        variants = [replace(self, **params) for params in overrides.values()]
        shared_learner = replace(
            self,
            features=tuple(
                dict.fromkeys(name for variant in variants for name in variant.features)
            ),
        )
        feature_pipeline, examples_df, size = shared_learner._prepare(df)
        means = feature_pipeline.stages[0].getOrDefault("means")
        return {
            key: PipelineModel(
                [
                    *_build_feature_pipeline(variant.features, means).stages,
                    trees,
                    make_outcome_predictor(),
                ]
            )
            for key, variant, trees in zip(
                overrides, variants, shared_learner._boost(examples_df, size, variants)
            )
        }

    def _fit_scorers(self, examples_df: DataFrame, size: int) -> list[Transformer]:
        return self._boost(examples_df, size, [self])

    def _boost(
        self, examples_df: DataFrame, size: int, variants: Sequence["Boosting"]
    ) -> list[Transformer]:
        examples_df = examples_df.withColumn(
            "held_out", F.rand(self.seed) < self.holdout_share
        )
        if any(
            examples_df.filter(F.col("held_out") == is_held_out).isEmpty()
            for is_held_out in (True, False)
        ):
            examples_df = examples_df.withColumn("held_out", F.lit(False))
        cuts = compute_midpoint_cuts(
            examples_df.filter("NOT held_out"), self.max_bins, self.seed
        )
        initial_margins = dict.fromkeys(OUTCOMES, 0.0)
        model_ids = range(len(variants))

        def build_params(
            boosters: Iterable[BoosterKey], scales: Sequence[float]
        ) -> dict[BoosterKey, TreeParams]:
            params_by_model = [
                TreeParams(
                    list(map(self.features.index, variant.features)),
                    variant.max_depth,
                    variant.min_leaf_rows,
                    scale,
                )
                for variant, scale in zip(variants, scales)
            ]
            return {
                (model_id, outcome): params_by_model[model_id]
                for model_id, outcome in boosters
            }

        with BinnedRows(
            examples_df, size, cuts, list(initial_margins.values()), len(variants)
        ) as binned_rows:
            # Friedman's margins are half the log odds. On that scale, the first tree is fitted at full weight to labels
            # of 1 and -1, which is twice the residual, and each later one to a gradient of four times the residual.
            first_scales = [4.0] * len(variants)
            later_scales = [8 * variant.learning_rate for variant in variants]
            iterations = [
                binned_rows.grow_each(
                    build_params(
                        product(model_ids, range(len(OUTCOMES))), first_scales
                    ),
                    _compute_residuals,
                )
            ]
            losses, roots = binned_rows.look_ahead(
                build_params(iterations[-1], later_scales),
                _compute_residuals,
                _compute_deviances,
            )
            while len(iterations) < self.max_iterations:
                trees = binned_rows.grow_each(
                    build_params(iterations[-1], later_scales),
                    _compute_residuals,
                    roots,
                )
                prev_losses, (losses, roots) = losses, binned_rows.look_ahead(
                    build_params(trees, later_scales),
                    _compute_residuals,
                    _compute_deviances,
                )
                if losses:
                    trees = {
                        key: tree
                        for key, tree in trees.items()
                        if self._gains(prev_losses[key], losses[key])
                    }
                if not trees:
                    break
                iterations.append(trees)
        return [
            OneVsRestTrees(
                initial_margins, _group_trees_by_iteration(model_id, iterations)
            )
            for model_id in model_ids
        ]

    def _gains(self, prev_loss: float, loss: float) -> bool:
        return prev_loss - loss >= self.tolerance * max(loss, 0.01)


def _group_trees_by_iteration(
    model_id: int, iterations: Sequence[Mapping[BoosterKey, Tree]]
) -> list[list[Tree]]:
    """Return one tree per outcome for each of the model's iterations, padding stopped boosters with `EMPTY_TREE`."""
    boosters = [(model_id, outcome) for outcome in range(len(OUTCOMES))]
    return [
        [trees.get(key, EMPTY_TREE) for key in boosters]
        for trees in iterations
        if trees.keys() & boosters
    ]


def _compute_residuals(
    margins: np.ndarray, outcome: int, hits: np.ndarray
) -> tuple[np.ndarray, None]:
    return hits - sigmoid(margins[outcome]), None


def _compute_deviances(margins: np.ndarray, hits: np.ndarray) -> np.ndarray:
    return 2 * (
        np.log1p(np.exp(-np.abs(margins))) + np.maximum(margins, 0) - hits * margins
    )


@dataclass(frozen=True)
class RandomForestLearner(Learner):
    """A random forest whose trees grow until they reach `max_depth` or their leaves are pure, down to single rows.

    It is trained as equal-sized subforests in parallel, which is several times faster in MLlib than a single fit. The
    forest has millions of nodes, so `fit` needs a large heap on large data; `vote` holds only a few subforests at once.
    """

    trees: int = 300
    max_depth: int = 18
    seed: int = SEED
    min_leaf_rows: int = 1
    max_bins: int = 64
    max_grove_trees: int = 20
    max_mllib_rows: int = 100_000

    def vote(self, train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        """Compute `predict(self.fit(train_df), test_df)`, releasing each subforest once it has scored the test set.

        Above `max_mllib_rows`, `compute_forest_votes` trains the trees instead, with the same hyperparameters but
        different random sampling.
        """
        feature_pipeline, examples_df, size = self._prepare(train_df)
        if size > self.max_mllib_rows:
            votes_df = compute_forest_votes(
                examples_df,
                size,
                feature_pipeline.transform(test_df),
                self.trees,
                self._rules(examples_df),
            )
            return predict(make_outcome_predictor(), votes_df)
        trees_per_subforest = self._grove_trees(size)
        score_cols = [score_column(outcome) for outcome in OUTCOMES]
        subforest_ids = range(self.trees // trees_per_subforest)
        zero_scores = map(F.lit(0.0).alias, score_cols)
        totals_df = materialize(
            feature_pipeline.transform(test_df).select(
                "seq", "result", FEATURE_VECTOR, *zero_scores
            )
        )

        def fit_and_score(subforest_id: int) -> DataFrame:
            scored_df = self._grow(
                examples_df, subforest_id, trees_per_subforest
            ).transform(totals_df)
            return materialize(
                scored_df.select(
                    "seq",
                    vector_to_array(temp_column_name("votes", subforest_id)).alias(
                        "votes"
                    ),
                )
            )

        for batch_start in subforest_ids[::_MAX_CONCURRENT_SUBFORESTS]:
            vote_dfs = map_concurrently(
                train_df.sparkSession,
                fit_and_score,
                subforest_ids[batch_start : batch_start + _MAX_CONCURRENT_SUBFORESTS],
            ).values()
            vote_sums = F.array(
                *(F.sum(F.col("votes")[index]) for index in range(len(score_cols)))
            ).alias("votes")
            joined_df = totals_df.join(
                reduce(DataFrame.union, vote_dfs).groupBy("seq").agg(vote_sums), "seq"
            )
            updated_scores = {
                name: F.col(name) + F.col("votes")[index]
                for index, name in enumerate(score_cols)
            }
            prev_totals_df, totals_df = totals_df, materialize(
                joined_df.withColumns(updated_scores).drop("votes")
            )
            release_materialized(prev_totals_df, *vote_dfs)
        return predict(make_outcome_predictor(), totals_df)

    def _fit_scorers(self, examples_df: DataFrame, size: int) -> list[Transformer]:
        trees = self._grove_trees(size)
        fit_subforest = partial(self._grow, examples_df, trees=trees)
        subforests = map_concurrently(
            examples_df.sparkSession, fit_subforest, range(self.trees // trees)
        )
        vote_cols = [
            temp_column_name("votes", subforest_id) for subforest_id in subforests
        ]
        scorer = OutcomeScorer(
            {
                outcome: dict.fromkeys(vote_cols, index)
                for index, outcome in enumerate(OUTCOMES)
            }
        )
        return [*subforests.values(), scorer]

    def _rules(self, examples_df: DataFrame) -> ForestParams:
        weight_by_outcome = dict(
            examples_df.groupBy("result").agg(F.max("weight")).collect()
        )
        cuts = compute_midpoint_cuts(examples_df, self.max_bins, self.seed)
        weights = [weight_by_outcome.get(outcome, 1.0) for outcome in OUTCOMES]
        return ForestParams(
            cuts, weights, self.max_depth, self.min_leaf_rows, self.seed
        )

    def _grove_trees(self, size: int) -> int:
        max_trees = min(
            self.max_grove_trees,
            _MAX_SUBFOREST_NODES // min(2 ** (self.max_depth + 1), size),
        )
        return max(
            (trees for trees in range(1, max_trees + 1) if self.trees % trees == 0),
            default=1,
        )

    def _grow(
        self, examples_df: DataFrame, subforest_id: int, trees: int
    ) -> Transformer:
        forest = RandomForestClassifier(
            numTrees=trees,
            maxDepth=self.max_depth,
            # MLlib adds the partition index to the seed, so subforest seeds must be far apart to avoid overlap.
            seed=self.seed + subforest_id * 2**32,
            featureSubsetStrategy="sqrt",
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.max_bins,
            cacheNodeIds=True,
        )
        return _fit_classifier(
            forest, examples_df, class_index(), temp_column_name("votes", subforest_id)
        )


@dataclass(frozen=True)
class LogisticLearner(Learner):
    """Unregularised multinomial logistic regression on Elo difference and neutral venue: the tree models' baseline."""

    features: tuple[str, ...] = ("elo_diff", "is_neutral")

    def _fit_scorers(self, examples_df: DataFrame, size: int) -> list[Transformer]:
        return _fit_multiclass_stages(
            LogisticRegression(family="multinomial", regParam=0.0, tol=1e-8),
            examples_df,
        )


@dataclass(frozen=True, kw_only=True)
class CustomClassifierLearner(Learner):
    """Wraps any probabilistic MLlib classifier that supports three classes, overriding only its column params."""

    classifier: ProbabilisticClassifier

    def _fit_scorers(self, examples_df: DataFrame, size: int) -> list[Transformer]:
        if self.balanced and not self.classifier.hasParam("weightCol"):
            raise ValueError(
                f"{self.classifier.uid} takes no weights, so it cannot be balanced"
            )
        return _fit_multiclass_stages(self.classifier.copy(), examples_df)

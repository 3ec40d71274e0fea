"""A boosted tree ensemble as a single pipeline stage.

MLlib would save, load and apply each of a thousand trees as a separate stage and job. Here the splits are stored as
plain lists, which are saved as one document and applied to whole Arrow batches.
"""

import re
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.outcomes import MIN_PROBABILITY, OUTCOMES
from touchline.models.stages import feature_array, score_column, temp_column_name

# A node is [feature, threshold, left, right, value]. Rows below the threshold go left. A leaf's children are itself.
Tree = list[list[float]]
EMPTY_TREE: Tree = [[0, 0.0, 0, 0, 0.0]]

_DEBUG_STRING_PATTERN = re.compile(
    r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)|Else "
)


def export_tree(
    tree: DecisionTreeRegressionModel, cuts: Sequence[Sequence[float]], scale: float
) -> Tree:
    """Convert an MLlib tree trained on bin indices to a node list, with thresholds from `cuts` and scaled leaf values."""
    nodes, split_stack = [], []
    for feature, last_bin, value in _DEBUG_STRING_PATTERN.findall(tree.toDebugString):
        if feature:
            split_stack.append(len(nodes))
            nodes.append(
                [
                    int(feature),
                    cuts[int(feature)][int(float(last_bin))],
                    len(nodes) + 1,
                    None,
                    0.0,
                ]
            )
        elif value:
            nodes.append([0, 0.0, len(nodes), len(nodes), scale * float(value)])
        else:
            nodes[split_stack.pop()][3] = len(nodes)
    return nodes


class BoostedTrees(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Scores the outcomes by the softmax of their margins, each an initial margin plus one leaf value per iteration."""

    start = Param(
        Params._dummy(),
        "start",
        "the margin of each outcome before any tree, in the order of the trees",
    )
    iterations = Param(
        Params._dummy(), "iterations", "per iteration, one tree for each outcome"
    )

    def __init__(
        self,
        start: dict[str, float] | None = None,
        iterations: list[list[Tree]] | None = None,
    ):
        super().__init__()
        self._set(start=start, iterations=iterations)

    @staticmethod
    def _scores(margins: np.ndarray) -> np.ndarray:
        return softmax(margins)

    def first(self, iterations: int) -> "BoostedTrees":
        return type(self)(
            self.getOrDefault(self.start),
            self.getOrDefault(self.iterations)[:iterations],
        )

    def losses(self, df: DataFrame) -> list[float]:
        """Compute the mean log loss after 0, 1, 2... iterations in one pass. `df` needs `result` and the feature vector."""
        start, iterations, score_fn = self._parts()
        ensemble = _CompiledEnsemble(start, iterations)
        num_steps = len(iterations) + 1

        def sum_partition_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals, count = np.zeros(num_steps), 0
            for batch in filter(len, batches):
                label_indices = (batch["label"].to_numpy(), np.arange(len(batch)))
                count = count + len(batch)
                for step, margins in enumerate(
                    ensemble.margins(to_feature_matrix(batch["features"]))
                ):
                    scores = score_fn(margins)
                    totals[step] -= np.log(
                        np.maximum(
                            scores[label_indices] / scores.sum(axis=0), MIN_PROBABILITY
                        )
                    ).sum()
            yield pa.record_batch(
                {
                    "done": np.arange(len(totals)),
                    "loss": totals,
                    "n": np.full(len(totals), count),
                }
            )

        label = F.array_position(F.lit(list(start)), F.col("result")) - 1
        examples = df.select(feature_array(df).alias("features"), label.alias("label"))
        losses_by_step = examples.mapInArrow(
            sum_partition_losses, "done long, loss double, n long"
        ).groupBy("done")
        return [
            loss
            for _, loss in sorted(
                losses_by_step.agg(F.try_divide(F.sum("loss"), F.sum("n"))).collect()
            )
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probabilities_col = temp_column_name("softmax")
        scores = {
            score_column(outcome): F.col(probabilities_col)[outcome]
            for outcome in OUTCOMES
        }
        return dataset.withColumn(
            probabilities_col, self._probabilities(feature_array(dataset))
        ).withColumns(scores)

    def _probabilities(self, features: Column) -> Column:
        start, iterations, score_fn = self._parts()
        ensemble = _CompiledEnsemble(start, iterations)

        @F.arrow_udf(", ".join(f"{outcome} double" for outcome in start))
        def boosted_trees(vectors: pa.Array) -> pa.Array:
            (margins,) = deque(ensemble.margins(to_feature_matrix(vectors)), maxlen=1)
            return pa.StructArray.from_arrays(list(score_fn(margins)), list(start))

        return boosted_trees(features)

    def _parts(
        self,
    ) -> tuple[dict[str, float], list[list[Tree]], Callable[[np.ndarray], np.ndarray]]:
        return (
            self.getOrDefault(self.start),
            self.getOrDefault(self.iterations),
            self._scores,
        )


class OneVsRestTrees(BoostedTrees):
    """Scores each outcome independently by the sigmoid of its margin, which is its one-vs-rest log-odds."""

    @staticmethod
    def _scores(margins: np.ndarray) -> np.ndarray:
        return sigmoid(margins)


def to_feature_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length feature arrays to a matrix with one row per feature."""
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).T
    )


def predict_leaf_indices(columns: np.ndarray, tree: Tree) -> np.ndarray:
    """Return each example's leaf index. For shallow trees, vectorizing every split is faster than per-row traversal."""
    leaf_indices = _subtree_leaf_indices(
        columns, tree, 0, np.min_scalar_type(len(tree)).type
    )
    return np.broadcast_to(leaf_indices, columns.shape[1])


def predict_leaf_values(columns: np.ndarray, tree: Tree) -> np.ndarray:
    return np.array([node[-1] for node in tree]).take(
        predict_leaf_indices(columns, tree)
    )


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins with one row per outcome to probabilities."""
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / exp_margins.sum(axis=0)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def _subtree_leaf_indices(
    columns: np.ndarray, tree: Tree, node: int, index_type: type
) -> np.ndarray:
    feature, threshold, left, right, _ = tree[node]
    if left == node:
        return index_type(node)
    left_leaves = _subtree_leaf_indices(columns, tree, left, index_type)
    right_leaves = _subtree_leaf_indices(columns, tree, right, index_type)
    return left_leaves ^ (left_leaves ^ right_leaves) * (
        columns[feature] >= threshold
    ).view(np.uint8)


class _CompiledEnsemble:
    """Trees compiled for scoring. Many splits share a condition, so each distinct one is evaluated once per batch."""

    def __init__(self, start: dict[str, float], iterations: list[list[Tree]]):
        self._start = list(start.values())
        self._questions: dict[tuple[int, float], int] = {}
        self._iterations = [
            [self._lay_out(tree) for tree in trees] for trees in iterations
        ]

    def margins(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the margins after 0, 1, 2... iterations."""
        condition_masks = np.empty((len(self._questions), columns.shape[1]), bool)
        for mask, (feature, threshold) in zip(condition_masks, self._questions):
            np.greater_equal(columns[feature], threshold, out=mask)
        margins = np.outer(self._start, np.ones(columns.shape[1]))
        yield margins
        for trees in self._iterations:
            margins = margins + [
                values.take(self._reached(condition_masks.view(np.uint8), levels))
                for values, levels in trees
            ]
            yield margins

    def _lay_out(self, tree: Tree) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """Return the node values and, per level from the deepest up, its node indices, split mask and condition indices."""
        levels, nodes = [], [0]
        while nodes:
            is_split = [tree[node][2] != node for node in nodes]
            splits = [tree[node] for node in compress(nodes, is_split)]
            condition_indices = [
                self._questions.setdefault((feature, threshold), len(self._questions))
                for feature, threshold, *_ in splits
            ]
            levels.append(
                (
                    np.array(nodes, np.min_scalar_type(len(tree)))[:, None],
                    np.array(is_split),
                    np.array(condition_indices),
                )
            )
            nodes = [child for split in splits for child in split[2:4]]
        return np.array([node[-1] for node in tree]), levels[::-1]

    @staticmethod
    def _reached(
        condition_masks: np.ndarray, levels: list[tuple[np.ndarray, ...]]
    ) -> np.ndarray:
        (leaf_indices, _, _), *upper_levels = levels
        for nodes, is_split, condition_indices in upper_levels:
            selected_leaves = condition_masks.take(condition_indices, axis=0).astype(
                nodes.dtype, copy=False
            )
            selected_leaves *= leaf_indices[0::2] ^ leaf_indices[1::2]
            selected_leaves ^= leaf_indices[0::2]
            leaf_indices = selected_leaves
            if len(selected_leaves) < len(nodes):
                leaf_indices = np.full((len(nodes), condition_masks.shape[1]), nodes)
                leaf_indices[is_split] = selected_leaves
        return np.broadcast_to(leaf_indices[0], condition_masks.shape[1])

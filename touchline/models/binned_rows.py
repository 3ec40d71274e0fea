"""Histogram-based regression tree training for gradient boosting.

Rows are binned once and cached across the cluster in blocks, at one byte per feature plus their margins. One job grows
one level of every outcome's tree: tasks sum the residuals per node, feature and bin, and splits are chosen from these
histograms, whose size is independent of the row count. Only the smaller of two siblings is aggregated; the other is
derived by histogram subtraction (Ke et al., "LightGBM", 2017). Several models may share the rows and the jobs.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from touchline.functions.outcomes import OUTCOMES
from touchline.models.boosted_trees import (
    EMPTY_TREE,
    Tree,
    to_feature_matrix,
    predict_leaf_values,
    predict_leaf_indices,
)
from touchline.models.stages import feature_array

# Keys: `bins` (one row per feature), `margins` (per model, one row per outcome), `weights` (None if all are 1),
# `labels` and `held_out`.
Block = dict
# (model index, outcome index)
BoosterKey = tuple[int, int]
# Maps a model's margins, an outcome and its binary labels to residuals and Hessians (None if all are 1).
ResidualFn = Callable[
    [np.ndarray, int, np.ndarray], tuple[np.ndarray, np.ndarray | None]
]
# Maps margins and one-hot labels to one or more rows of losses.
LossFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
# A task's partial aggregate: arrays that are summed element-wise across tasks.
PartialSums = Sequence[np.ndarray]

_PACKED_SCHEMA = "held_out boolean, bins binary, labels binary, weights binary"
_BLOCK_ROWS = 2**16
# Launching a task costs as much as aggregating a few hundred thousand rows, and a fit takes thousands of passes.
_MIN_TASK_ROWS = 250_000
_MAX_TASK_ROWS = 4_000_000
_SUMS_PER_MERGE = 32
_ITERATIONS_PER_CHECKPOINT = 40

# Two features are bundled if their joint histogram, over all nodes, is small enough to fit in the CPU cache.
_MAX_PAIR_CELLS = 2**14

# Above the number of objects the interpreter freezes on its own, and below the number a worker's libraries hold.
_GC_FREEZE_THRESHOLD = 10_000

# Sums carry rounding errors, so gains this close count as ties, and a gain this small per unit of weight as zero.
_GAIN_TIE_FACTOR = 1 - 1e-10
_MIN_GAIN = 1e-16


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. A leaf value is `scale` times the weighted sum of its residuals over that of its Hessians."""

    features: Sequence[int]
    max_depth: int
    min_leaf_rows: int
    scale: float


class BinnedRows:
    """Binned examples with a `held_out` flag and a margin per model and outcome, cached until the `with` block exits.

    `cuts` holds each feature's lower bin edges, excluding the first bin.
    """

    def __init__(
        self,
        examples: DataFrame,
        size: int,
        cuts: Sequence[Sequence[float]],
        start: Sequence[float],
        num_models: int = 1,
    ):
        self._cuts = cuts
        self._models = list(range(num_models))
        self._widths = [len(feature_cuts) + 1 for feature_cuts in cuts]
        label = F.array_position(F.lit(list(OUTCOMES)), F.col("result")) - 1
        input_df = examples.select(
            "held_out",
            "weight",
            label.alias("label"),
            feature_array(examples).alias("x"),
        )
        bin_dtype = np.min_scalar_type(max(self._widths))
        packed_df = input_df.mapInArrow(
            partial(_pack_blocks, cuts, bin_dtype), _PACKED_SCHEMA
        )
        num_tasks = _choose_task_count(
            size, examples.sparkSession.sparkContext.defaultParallelism
        )
        self._blocks = _cache_blocks(
            packed_df.coalesce(num_tasks).rdd.map(
                partial(_unpack_block, bin_dtype, start, num_models)
            )
        )
        self._spent: list[RDD] = []
        self._iterations = 0

    def __enter__(self) -> "BinnedRows":
        return self

    def __exit__(self, *_: object) -> None:
        for blocks in (*self._spent, self._blocks):
            blocks.unpersist()

    def grow(
        self,
        outcomes: Iterable[int],
        residual_fn: ResidualFn,
        max_depth: int,
        min_leaf_rows: int,
        scale: float,
    ) -> dict[int, Tree]:
        """Call `grow_each` for the outcomes of a single model that may split on every feature."""
        params = TreeParams(range(len(self._cuts)), max_depth, min_leaf_rows, scale)
        trees = self.grow_each(
            {(0, outcome): params for outcome in outcomes}, residual_fn
        )
        return {outcome: tree for (_, outcome), tree in trees.items()}

    def grow_each(
        self,
        tree_params: Mapping[BoosterKey, TreeParams],
        residual_fn: ResidualFn,
        root_histograms: Mapping[BoosterKey, np.ndarray] | None = None,
    ) -> dict[BoosterKey, Tree]:
        """Fit one tree per entry in `tree_params` on the training rows, and add its leaf values to every row's margins.

        Feature indices in a returned tree are positions in its `TreeParams.features`. A model with no entry is treated
        as finished and its margins are dropped. Passing `root_histograms` skips the first pass; they must come from a
        `look_ahead` call made since the last margin update.
        """
        builders = {
            booster: _TreeBuilder(self._widths, params)
            for booster, params in tree_params.items()
        }
        if root_histograms:
            for booster, builder in builders.items():
                builder.receive(0, root_histograms[booster])
        while active_builders := {
            booster: builder for booster, builder in builders.items() if builder.awaited
        }:
            requests = {
                key: (builder.nodes, list(builder.awaited), tree_params[key].features)
                for key, builder in active_builders.items()
            }
            counts, excess_weights, residual_sums = self._add_up(
                partial(_compute_histograms, requests, residual_fn, self._widths)
            )
            histograms = np.stack([counts, counts + excess_weights, residual_sums])
            for builder in active_builders.values():
                for node in list(builder.awaited):
                    builder.receive(node, histograms[:, : builder.width])
                    histograms = histograms[:, builder.width :]
        self._move({booster: builder.nodes for booster, builder in builders.items()})
        return {
            booster: self._on_values(builder.nodes, tree_params[booster].features)
            for booster, builder in builders.items()
        }

    def add(self, trees: Mapping[int, Tree]) -> dict[int, Tree]:
        """Update a single model's margins with trees that split on bin indices, and return them with value thresholds."""
        self._move({(0, outcome): tree for outcome, tree in trees.items()})
        return {
            outcome: self._on_values(tree, range(len(self._cuts)))
            for outcome, tree in trees.items()
        }

    def losses(
        self, loss: LossFn, with_training: bool = True
    ) -> list[list[float] | None]:
        """Return the weighted mean losses as [training, held-out], with None for a set that is skipped or empty."""
        (sums,) = self._add_up(partial(_compute_loss_sums, loss, with_training))
        return [
            (subset_sums[1:] / subset_sums[0]).tolist() if subset_sums[0] else None
            for subset_sums in sums
        ]

    def look_ahead(
        self,
        tree_params: Mapping[BoosterKey, TreeParams],
        residual_fn: ResidualFn,
        loss: LossFn,
    ) -> tuple[dict[BoosterKey, float], dict[BoosterKey, np.ndarray]]:
        """Compute the early-stopping losses and the root histograms of the next trees in a single pass.

        The losses are means over the held-out rows, one per outcome of every active model; empty if no row is held out.
        """
        requests = {
            booster: (EMPTY_TREE, [0], params.features)
            for booster, params in tree_params.items()
        }
        aggregate_fn = partial(
            _append_held_out_losses,
            partial(_compute_histograms, requests, residual_fn, self._widths),
            loss,
        )
        counts, excess_weights, residual_sums, (held_out_weight, *loss_sums) = (
            self._add_up(aggregate_fn)
        )
        end_offsets = np.cumsum(
            [
                sum(self._widths[feature] for feature in params.features)
                for params in tree_params.values()
            ]
        )
        root_histograms = np.hsplit(
            np.stack([counts, counts + excess_weights, residual_sums]), end_offsets[:-1]
        )
        boosters = product(self._models, range(len(OUTCOMES)))
        return {
            booster: float(loss_sum / held_out_weight)
            for booster, loss_sum in zip(boosters, loss_sums)
        }, dict(zip(tree_params, root_histograms))

    def _move(self, trees: Mapping[BoosterKey, Tree]) -> None:
        self._models = sorted({model for model, _ in trees})
        self._spent.append(self._blocks)
        self._blocks = _cache_blocks(
            self._blocks.map(partial(_update_margins, self._models, trees))
        )
        self._iterations += 1
        if self._iterations % _ITERATIONS_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()

    def _add_up(
        self, aggregate_fn: Callable[[Iterator[Block]], Iterator[PartialSums]]
    ) -> PartialSums:
        depth = max(
            math.ceil(math.log(self._blocks.getNumPartitions(), _SUMS_PER_MERGE)), 1
        )
        total = (
            self._blocks.mapPartitions(_gc_freeze_imports)
            .mapPartitions(aggregate_fn)
            .treeReduce(_merge_sums, depth)
        )
        while self._spent:
            self._spent.pop().unpersist()
        return total

    def _on_values(self, tree: Tree, features: Sequence[int]) -> Tree:
        return [
            (
                [0, 0.0, left, right, value]
                if left == right
                else [
                    features.index(feature),
                    self._cuts[feature][split_bin - 1],
                    left,
                    right,
                    value,
                ]
            )
            for feature, split_bin, left, right, value in tree
        ]


class _TreeBuilder:
    """Builds a tree that splits on bin indices. A histogram holds each bin's row count, weight and residual sum."""

    def __init__(self, bin_counts: Sequence[int], params: TreeParams):
        bin_counts = [bin_counts[feature] for feature in params.features]
        self._features = np.repeat(np.arange(len(bin_counts)), bin_counts)
        self._first_bins = np.cumsum([0, *bin_counts])
        self._plan, self.width = params, sum(bin_counts)
        self.nodes: Tree = [[0, 0, 0, 0, 0.0]]
        # Maps each node whose histogram is pending to (depth, sibling, parent histogram).
        self.awaited: dict[int, tuple] = {0: (0, None, None)}

    def receive(self, node: int, histogram: np.ndarray) -> None:
        depth, sibling, parent_histogram = self.awaited.pop(node)
        if sibling is None:
            self.nodes[node] = self._leaf(node, self._total(histogram))
        else:
            self._split(sibling, depth, parent_histogram - histogram)
        self._split(node, depth, histogram)

    def _split(self, node: int, depth: int, histogram: np.ndarray) -> None:
        """Apply the split that reduces squared error the most, if any does. Ties go to the first candidate."""
        total = self._total(histogram)[:, None]
        left_sums = histogram.cumsum(axis=1) - total * self._features
        candidates = np.flatnonzero(
            np.minimum(left_sums[0], total[0] - left_sums[0])
            >= max(self._plan.min_leaf_rows, 1)
        )
        left_sums, right_sums = (
            left_sums[:, candidates],
            total - left_sums[:, candidates],
        )
        gains = (
            left_sums[1]
            * right_sums[1]
            * ((left_sums[2] / left_sums[1] - right_sums[2] / right_sums[1]) / total[1])
            ** 2
        )
        if depth == self._plan.max_depth or gains.max(initial=0) <= _MIN_GAIN:
            return
        best = np.argmax(gains >= gains.max() * _GAIN_TIE_FACTOR)
        feature = int(self._features[candidates[best]])
        left = len(self.nodes)
        right = len(self.nodes) + 1
        split_bin = int(candidates[best] - self._first_bins[feature]) + 1
        self.nodes[node] = [self._plan.features[feature], split_bin, left, right, 0.0]
        self.nodes += [
            self._leaf(left, left_sums[:, best]),
            self._leaf(right, right_sums[:, best]),
        ]
        if depth + 1 < self._plan.max_depth:
            smaller, larger = (
                (left, right)
                if left_sums[0, best] <= right_sums[0, best]
                else (right, left)
            )
            self.awaited[smaller] = depth + 1, larger, histogram

    def _total(self, histogram: np.ndarray) -> np.ndarray:
        return histogram[:, : self._first_bins[1]].sum(axis=1)

    def _leaf(self, node: int, sums: np.ndarray) -> list[float]:
        return [0, 0, node, node, float(self._plan.scale * sums[2] / sums[1])]


def _choose_task_count(size: int, num_cores: int) -> int:
    """Choose a task count that leaves cores free for concurrent fits on small inputs and fills whole waves on large ones."""
    return max(
        min(
            math.ceil(size / _MIN_TASK_ROWS),
            num_cores * math.ceil(size / _MAX_TASK_ROWS / num_cores),
        ),
        2,
    )


def _cache_blocks(blocks: RDD) -> RDD:
    """Persist blocks deserialized. Serialized storage levels compress them, so every pass would have to decompress."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _gc_freeze_imports(blocks: Iterator[Block]) -> Iterator[Block]:
    """Exclude a worker's imports from the full GC after each task, which would take longer than a short pass."""
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.freeze()
    return blocks


def _merge_sums(one: PartialSums, other: PartialSums) -> PartialSums:
    return [np.add(*pair, dtype=float) for pair in zip(one, other)]


def _pack_blocks(
    cuts: Sequence[Sequence[float]],
    bin_dtype: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def pack_block(held_out: bool, chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        (combined,) = pa.Table.from_batches(chunks).combine_chunks().to_batches()
        bins = [
            np.searchsorted(feature_cuts, column, "right")
            for feature_cuts, column in zip(cuts, to_feature_matrix(combined["x"]))
        ]
        arrays = (
            np.array(bins, bin_dtype),
            combined["label"].to_numpy().astype(np.uint8),
            combined["weight"].to_numpy(),
        )
        fields = {
            name: [array.tobytes()]
            for name, array in zip(("bins", "labels", "weights"), arrays)
        }
        return pa.record_batch({"held_out": [held_out]} | fields)

    buffers: dict[bool, list[pa.RecordBatch]] = {}
    for batch in batches:
        held_out_flags = batch["held_out"].to_numpy(zero_copy_only=False)
        for held_out in np.unique(held_out_flags).tolist():
            buffers.setdefault(held_out, []).append(
                batch.filter(held_out_flags == held_out)
            )
            if sum(map(len, buffers[held_out])) >= _BLOCK_ROWS:
                yield pack_block(held_out, buffers.pop(held_out))
    for held_out, chunks in buffers.items():
        yield pack_block(held_out, chunks)


def _unpack_block(
    bin_dtype: np.dtype, start: Sequence[float], num_models: int, packed_row: Row
) -> Block:
    labels = np.frombuffer(packed_row.labels, np.uint8)
    weights = np.frombuffer(packed_row.weights)
    return {
        "held_out": packed_row.held_out,
        "bins": np.frombuffer(packed_row.bins, bin_dtype).reshape(-1, len(labels)),
        "labels": labels,
        "weights": None if (weights == 1).all() else weights,
        "margins": dict.fromkeys(
            range(num_models), np.outer(start, np.ones(len(labels)))
        ),
    }


def _one_hot_labels(block: Block) -> np.ndarray:
    return block["labels"] == np.arange(len(OUTCOMES), dtype=np.uint8)[:, None]


def _update_margins(
    models: Sequence[int], trees: Mapping[BoosterKey, Tree], block: Block
) -> Block:
    margins = {model: block["margins"][model].copy() for model in models}
    for (model, outcome), tree in trees.items():
        margins[model][outcome] += predict_leaf_values(block["bins"], tree)
    return block | {"margins": margins}


def _compute_loss_sums(
    loss: LossFn, with_training: bool, blocks: Iterator[Block]
) -> Iterator[PartialSums]:
    for block in blocks:
        if with_training or block["held_out"]:
            losses = np.concatenate(
                [
                    loss(margins, _one_hot_labels(block))
                    for margins in block["margins"].values()
                ]
            )
            weights = (
                np.ones(losses.shape[1])
                if block["weights"] is None
                else block["weights"]
            )
            sums = np.zeros((2, 1 + len(losses)))
            sums[int(block["held_out"])] = weights.sum(), *(losses * weights).sum(
                axis=1
            )
            yield [sums]
    yield [np.zeros((2, 1))]


def _append_held_out_losses(
    aggregate_fn: Callable[[Iterator[Block]], Iterator[PartialSums]],
    loss: LossFn,
    blocks: Iterator[Block],
) -> Iterator[PartialSums]:
    """Yield the single result of `aggregate_fn` for a partition, followed by its held-out weight and loss sums."""
    held_out_sums = [np.zeros(1)]

    def record_held_out_losses(block: Block) -> Block:
        held_out_sums.extend(
            sums[1] for (sums,) in _compute_loss_sums(loss, False, iter([block]))
        )
        return block

    (partial_sums,) = aggregate_fn(map(record_held_out_losses, blocks))
    yield *partial_sums, sum(held_out_sums)


def _compute_histograms(
    requests: Mapping[BoosterKey, tuple[Tree, list[int], Sequence[int]]],
    residual_fn: ResidualFn,
    bin_counts: Sequence[int],
    blocks: Iterator[Block],
) -> Iterator[PartialSums]:
    """Yield a partition's partial histograms for all requested nodes, concatenated in request order.

    Each bin has a row count, an excess weight (total weight minus row count) and a residual sum.
    """
    accumulators = [
        _LevelHistogramAccumulator(booster, *request, bin_counts)
        for booster, request in requests.items()
    ]
    bundles = {bundle for accumulator in accumulators for bundle in accumulator.bundles}
    for block in blocks:
        if not block["held_out"]:
            joint_bins = {
                bundle: _joint_bins(block["bins"], bundle, bin_counts)
                for bundle in bundles
            }
            for accumulator in accumulators:
                accumulator.add(block, joint_bins, residual_fn)
    residuals_and_counts, excess_weights = map(
        np.concatenate, zip(*(accumulator.histograms() for accumulator in accumulators))
    )
    counts = residuals_and_counts.imag.astype(
        np.min_scalar_type(int(residuals_and_counts.imag.max()))
    )
    yield counts, (
        excess_weights if excess_weights.any() else np.zeros(1)
    ), residuals_and_counts.real.copy()


def _bundle_features(
    features: Iterable[int], bin_counts: Sequence[int], max_cells: int
) -> list[tuple[int, ...]]:
    """Pair up as many features as possible with at most `max_cells` joint bins per pair, leaving the rest unpaired."""
    remaining = sorted(features, key=bin_counts.__getitem__)
    bundles = []
    while remaining:
        widest = remaining.pop()
        can_pair = (
            remaining and bin_counts[widest] * bin_counts[remaining[0]] <= max_cells
        )
        bundles.append((widest, remaining.pop(0)) if can_pair else (widest,))
    return bundles


def _joint_bins(
    bins: np.ndarray, bundle: tuple[int, ...], bin_counts: Sequence[int]
) -> np.ndarray:
    first, last = bundle[0], bundle[-1]
    return (
        bins[first]
        if len(bundle) == 1
        else bins[first].astype(np.uint16) * bin_counts[last] + bins[last]
    )


class _LevelHistogramAccumulator:
    """Accumulates histograms for selected nodes of one outcome's tree.

    The residual and row count are packed into the real and imaginary parts of a complex number, so one pass per feature
    bundle sums both. A second pass is needed only for rows whose weight is not 1.
    """

    def __init__(
        self,
        booster: BoosterKey,
        tree: Tree,
        nodes: Sequence[int],
        features: Sequence[int],
        bin_counts: Sequence[int],
    ):
        (self._model, self._outcome), self._tree, self._features = (
            booster,
            tree,
            features,
        )
        self.bundles = _bundle_features(
            self._features, bin_counts, _MAX_PAIR_CELLS // len(nodes)
        )
        self._grids = [
            [bin_counts[feature] for feature in bundle] for bundle in self.bundles
        ]
        self._node_cells = max(map(math.prod, self._grids))
        self._first_cells = np.full(len(tree), -1)
        self._first_cells[nodes] = np.arange(len(nodes)) * self._node_cells
        self._counted = np.zeros(
            (len(self.bundles), len(nodes) * self._node_cells), complex
        )
        self._surplus: np.ndarray | None = None

    def add(
        self,
        block: Block,
        joint_bins: Mapping[tuple[int, ...], np.ndarray],
        residual_fn: ResidualFn,
    ) -> None:
        columns, row_indices, cell_offsets = (
            [block["margins"][self._model], block["labels"], block["weights"]],
            None,
            0,
        )
        if len(self._tree) > 1:
            leaves = predict_leaf_indices(block["bins"], self._tree)
            row_indices = np.flatnonzero((self._first_cells >= 0).take(leaves))
            columns = [
                None if values is None else values.take(row_indices, axis=-1)
                for values in columns
            ]
            cell_offsets = self._first_cells.take(leaves.take(row_indices))
        margins, labels, weights = columns
        residuals, hessians = residual_fn(
            margins, self._outcome, labels == self._outcome
        )
        residuals_and_counts = (
            residuals if weights is None else residuals * weights
        ) + 1j
        if hessians is not None:
            weights = hessians if weights is None else weights * hessians
        excess_weights = None if weights is None else weights - 1
        if excess_weights is not None and self._surplus is None:
            self._surplus = np.zeros(self._counted.shape)
        for bundle_index, column in enumerate(map(joint_bins.get, self.bundles)):
            cells = (
                column.astype(np.intp)
                if row_indices is None
                else np.add(column.take(row_indices), cell_offsets, dtype=np.intp)
            )
            np.add.at(self._counted[bundle_index], cells, residuals_and_counts)
            if excess_weights is not None:
                # An unpickled array has its own dtype instance, which makes `add.at` many times slower without the view.
                np.add.at(
                    self._surplus[bundle_index], cells, excess_weights.view(float)
                )

    def histograms(self) -> tuple[np.ndarray, np.ndarray]:
        residuals_and_counts = self._by_feature(self._counted)
        return residuals_and_counts, (
            np.zeros(len(residuals_and_counts))
            if self._surplus is None
            else self._by_feature(self._surplus)
        )

    def _by_feature(self, sums: np.ndarray) -> np.ndarray:
        """Convert per-bundle sums to per-feature sums, flattened in (node, feature, bin) order."""
        feature_sums = {}
        for bundle, shape, bundle_sums in zip(self.bundles, self._grids, sums):
            bundle_sums = bundle_sums.reshape(-1, self._node_cells)[
                :, : math.prod(shape)
            ].reshape(-1, *shape)
            feature_sums.update(
                zip(
                    bundle,
                    (
                        [bundle_sums]
                        if len(bundle) == 1
                        else [bundle_sums.sum(axis=2), bundle_sums.sum(axis=1)]
                    ),
                )
            )
        return np.hstack([feature_sums[feature] for feature in self._features]).ravel()

"""A random forest for large tables, trained as in Panda et al., "PLANET" (2009).

MLlib scans all rows for every few thousand nodes, and a deep forest has tens of millions. Here only the top of each
tree, its nodes with many rows, is grown from histograms of the whole table. Below that, a node's rows are shuffled
to one task, which grows the subtree locally. The trees stay on the executors, where the test rows are scored.

Bootstrap samples and candidate features are derived from hashes of the tree, the row and the node, so the forest does
not depend on partitioning. A node is identified by its path: the root is 1, and the children of p are 2p and 2p + 1.
"""

import math
import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from touchline.functions.outcomes import OUTCOMES
from touchline.models.boosted_trees import to_feature_matrix
from touchline.models.stages import FEATURE_VECTOR, score_column
from touchline.settings import BRANCH_ROWS
from touchline.sources.scratch import release_materialized, materialize

_BLOCK_ROWS = 2**15
_TREES_PER_BATCH = 60
_PREDICTION_BLOCKS = 16

# Target task sizes: input rows per map task (shared by all trees), and sampled rows per subtree-growing task.
_MAP_TASK_ROWS = 250_000
_TASK_ROWS = 8_000_000

# A split must improve purity by this factor, so that rounding error alone cannot trigger one.
_MIN_GAIN_FACTOR = 1 + 1e-13

# Fixed-point scale for votes. Integer sums are order-independent, so identical rows get exactly the same scores.
_VOTE_SCALE = 2**44

# Rows whose bin is below `cut` go left, and a leaf has `cut` 0. `counts` holds the node's sampled rows per outcome.
_NODE_DTYPE = np.dtype(
    [("path", "i8"), ("feature", "i4"), ("cut", "i4"), ("counts", "f8", len(OUTCOMES))]
)

# Lookup table from 16 random bits to a row's bootstrap count: the quantiles of a Poisson distribution with mean 1.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


@dataclass(frozen=True)
class ForestParams:
    """Forest parameters. `cuts` holds each feature's inner bin edges, and `weights` one class weight per outcome."""

    cuts: Sequence[Sequence[float]]
    weights: Sequence[float]
    max_depth: int
    min_leaf_rows: int
    seed: int

    @property
    def width(self) -> int:
        return max(map(len, self.cuts)) + 1

    def bins(self, block: Row) -> np.ndarray:
        """Decode a block's bin indices into a matrix with one row per example."""
        return np.frombuffer(block.bins, np.min_scalar_type(self.width)).reshape(
            -1, len(self.cuts)
        )

    def draws(self, tree: int, row_hashes: np.ndarray) -> np.ndarray:
        """Return the number of times each row appears in the tree's bootstrap sample."""
        return _POISSON_TABLE.take(
            (row_hashes * self._key(tree) >> np.uint64(48)).view(np.int64)
        )

    def candidates(self, tree: int, paths: np.ndarray) -> np.ndarray:
        """Return each node's candidate split features: a random subset of size ceil(sqrt(n_features))."""
        node_hashes = _splitmix64(paths.astype(np.uint64) ^ self._key(tree))
        feature_hashes = _splitmix64(
            node_hashes[:, None] + np.arange(len(self.cuts), dtype=np.uint64)
        )
        return feature_hashes.argsort(axis=1)[:, : math.ceil(math.sqrt(len(self.cuts)))]

    def _key(self, tree: int) -> np.ndarray:
        return np.random.SeedSequence([self.seed % 2**64, tree]).generate_state(
            1, np.uint64
        ) | np.uint64(1)


@dataclass
class _TreeTop:
    """The top of a tree: finished `nodes`, paths still to split (`awaited`), and subtree sizes by path (`branches`)."""

    nodes: np.ndarray = field(default_factory=lambda: np.zeros(0, _NODE_DTYPE))
    awaited: list[int] = field(default_factory=lambda: [1])
    branches: dict[int, float] = field(default_factory=dict)


def compute_forest_votes(
    train_df: DataFrame, size: int, test_df: DataFrame, trees: int, rules: ForestParams
) -> DataFrame:
    """Train a forest and return each test row's `seq`, `result` and per-outcome leaf probabilities summed over trees."""
    spark = train_df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    max_subtree_rows = min(BRANCH_ROWS.get(spark), size // 4)
    test_blocks = materialize(_pack_test_blocks(test_df, rules))
    n_test_partitions = max(math.ceil(test_blocks.count() / _PREDICTION_BLOCKS), 1)
    # Checkpoint both inputs so that they survive the cleanup of each batch's shuffle files below.
    test_partitions = (
        test_blocks.select("block", "bins")
        .repartition(n_test_partitions)
        .checkpoint()
        .rdd.glom()
    )
    train_blocks = (
        _pack_training_blocks(train_df, rules)
        .repartition(max(parallelism, math.ceil(size / _MAP_TASK_ROWS)))
        .checkpoint()
        .rdd
    )

    batch_votes = []
    for start in range(0, trees, _TREES_PER_BATCH):
        tree_tops = _grow_tree_tops(
            train_blocks,
            range(start, min(start + _TREES_PER_BATCH, trees)),
            rules,
            max_subtree_rows,
        )
        subforests = _grow_full_trees(train_blocks, tree_tops, rules).glom()
        partial_votes = subforests.cartesian(test_partitions).flatMap(
            partial(_compute_subforest_votes, rules)
        )
        vote_sums = (
            partial_votes.reduceByKey(operator.add, max(parallelism, n_test_partitions))
            .mapValues(np.ndarray.tolist)
            .cache()
        )
        batch_votes.append(
            materialize(
                spark.createDataFrame(
                    vote_sums, "block string, votes array<array<long>>"
                )
            )
        )
        vote_sums.cleanShuffleDependencies()
        vote_sums.unpersist()

    row_votes = F.arrays_zip(
        *(
            F.col("votes")[index].alias(outcome)
            for index, outcome in enumerate(OUTCOMES)
        )
    )
    votes = (
        reduce(DataFrame.union, batch_votes)
        .select("block", F.posexplode(row_votes))
        .groupBy("block", "pos")
    )
    scores = votes.agg(
        *(
            (F.sum(F.col("col")[outcome]) / _VOTE_SCALE).alias(score_column(outcome))
            for outcome in OUTCOMES
        )
    )
    scored_df = test_blocks.select("block", F.posexplode("rows")).join(
        scores.hint("merge"), ["block", "pos"]
    )
    result_df = materialize(scored_df.select("col.*", *map(score_column, OUTCOMES)))
    release_materialized(test_blocks, *batch_votes)
    return result_df


def _pack_training_blocks(train_df: DataFrame, rules: ForestParams) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bins in _bin_batches(batches, rules):
            packed_columns = {
                name: [rows[name].to_numpy().tobytes()] for name in ("labels", "lots")
            }
            yield pa.record_batch({"bins": [bins]} | packed_columns)

    label = (
        (F.array_position(F.lit(list(OUTCOMES)), F.col("result")) - 1)
        .cast("byte")
        .alias("labels")
    )
    input_df = train_df.select(
        vector_to_array(FEATURE_VECTOR).alias("x"),
        label,
        F.xxhash64("seq").alias("lots"),
    )
    return input_df.mapInArrow(pack, "bins binary, labels binary, lots binary")


def _pack_test_blocks(test_df: DataFrame, rules: ForestParams) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bins in _bin_batches(batches, rules):
            yield pa.record_batch(
                {
                    "bins": [bins],
                    "rows": pa.ListArray.from_arrays([0, len(rows)], rows["row"]),
                }
            )

    input_df = test_df.select(
        vector_to_array(FEATURE_VECTOR).alias("x"),
        F.struct("seq", "result").alias("row"),
    )
    blocks = input_df.mapInArrow(
        pack,
        f"bins binary, rows array<{input_df.schema['row'].dataType.simpleString()}>",
    )
    return blocks.withColumn("block", F.monotonically_increasing_id().cast("string"))


def _bin_batches(
    batches: Iterator[pa.RecordBatch], rules: ForestParams
) -> Iterator[tuple[pa.RecordBatch, bytes]]:
    """Combine Arrow batches into blocks and yield each with the bin indices of its feature vectors `x`."""
    batches = filter(len, batches)
    for batch in batches:
        buffered = [batch]
        while (
            sum(map(len, buffered)) < _BLOCK_ROWS
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
        (rows,) = pa.Table.from_batches(buffered).combine_chunks().to_batches()
        bins = [
            np.searchsorted(edges, column, "right")
            for edges, column in zip(rules.cuts, to_feature_matrix(rows["x"]))
        ]
        yield rows, np.array(bins, np.min_scalar_type(rules.width)).T.tobytes()


def _grow_tree_tops(
    blocks: RDD, trees: Iterable[int], rules: ForestParams, max_subtree_rows: int
) -> dict[int, _TreeTop]:
    """Grow all trees one level per Spark job, until no splittable node has more than `max_subtree_rows` sampled rows."""
    tree_tops = {tree: _TreeTop() for tree in trees}
    while active_tops := {tree: top for tree, top in tree_tops.items() if top.awaited}:
        histograms = blocks.flatMap(
            partial(_compute_top_histograms, rules, active_tops)
        )
        for tree, counts in histograms.reduceByKey(
            operator.add, blocks.context.defaultParallelism
        ).collect():
            top, paths = tree_tops[tree], np.array(tree_tops[tree].awaited)
            parents, children, is_splittable = _split(
                rules, paths, rules.candidates(tree, paths), counts
            )
            sizes = dict(
                zip(
                    children["path"][is_splittable].tolist(),
                    children["counts"][is_splittable].sum(axis=1),
                )
            )
            top.nodes = np.concatenate([top.nodes, parents, children[~is_splittable]])
            top.awaited = [
                path for path, size in sizes.items() if size > max_subtree_rows
            ]
            top.branches |= {
                path: size for path, size in sizes.items() if size <= max_subtree_rows
            }
    return tree_tops


def _grow_full_trees(
    blocks: RDD, tree_tops: Mapping[int, _TreeTop], rules: ForestParams
) -> RDD:
    """Return each complete tree's nodes, sorted by path. Subtrees are partitioned round-robin in order of size."""
    sizes = {
        (tree, path): size
        for tree, top in tree_tops.items()
        for path, size in top.branches.items()
    }
    size_ranks = {
        subtree: rank for rank, subtree in enumerate(sorted(sizes, key=sizes.get))
    }
    parallelism = blocks.context.defaultParallelism
    n_partitions = parallelism * max(
        math.ceil(sum(sizes.values()) / _TASK_ROWS / parallelism), 1
    )
    subtree_rows = blocks.flatMap(
        partial(_emit_subtree_rows, rules, tree_tops)
    ).groupByKey(n_partitions, size_ranks.get)
    top_nodes = blocks.context.parallelize(
        [(tree, top.nodes) for tree, top in tree_tops.items()], 1
    )
    tree_parts = (
        subtree_rows.map(partial(_grow_subtree, rules))
        .union(top_nodes)
        .groupByKey(min(parallelism, len(tree_tops)))
    )
    return tree_parts.values().map(_assemble)


def _assemble(parts: Iterable[np.ndarray]) -> np.ndarray:
    nodes = np.concatenate(list(parts))
    return nodes.take(nodes["path"].argsort())


def _rows_reaching_nodes(
    top: _TreeTop, paths: Iterable[int], bins: np.ndarray, sample_counts: np.ndarray
) -> list[np.ndarray]:
    """Return, for each path, the indices of the sampled rows that reach that node."""
    splits = {
        path: split for path, *split in top.nodes[["path", "feature", "cut"]].tolist()
    }
    rows = {1: np.flatnonzero(sample_counts > 0)}
    for ancestor in sorted(
        {path >> shift for path in paths for shift in range(1, path.bit_length())}
    ):
        (feature, threshold), node_rows = splits[ancestor], rows.pop(ancestor)
        goes_left = bins.take(node_rows * bins.shape[1] + feature) < threshold
        rows[2 * ancestor], rows[2 * ancestor + 1] = node_rows.compress(
            goes_left
        ), node_rows.compress(~goes_left)
    return [rows[path] for path in paths]


def _compute_top_histograms(
    rules: ForestParams, tree_tops: Mapping[int, _TreeTop], block: Row
) -> Iterator[tuple[int, np.ndarray]]:
    bins = rules.bins(block)
    labels = np.frombuffer(block.labels, np.uint8)
    row_hashes = np.frombuffer(block.lots, np.uint64)
    for tree, top in tree_tops.items():
        sample_counts = rules.draws(tree, row_hashes)
        candidates = rules.candidates(tree, np.array(top.awaited))
        node_rows = _rows_reaching_nodes(top, top.awaited, bins, sample_counts)
        rows = np.concatenate(node_rows)
        node_indices = np.repeat(np.arange(len(node_rows)), list(map(len, node_rows)))
        yield tree, _compute_histograms(
            bins, labels, sample_counts, rows, node_indices, candidates, rules.width
        )


def _emit_subtree_rows(
    rules: ForestParams, tree_tops: Mapping[int, _TreeTop], block: Row
) -> Iterator[tuple[tuple, tuple]]:
    bins = rules.bins(block)
    labels = np.frombuffer(block.labels, np.uint8)
    row_hashes = np.frombuffer(block.lots, np.uint64)
    for tree, top in tree_tops.items():
        sample_counts = rules.draws(tree, row_hashes)
        for path, rows in zip(
            top.branches, _rows_reaching_nodes(top, top.branches, bins, sample_counts)
        ):
            yield (tree, path), tuple(
                values.take(rows, axis=0) for values in (bins, labels, sample_counts)
            )


def _grow_subtree(
    rules: ForestParams, subtree: tuple[tuple[int, int], Iterable[tuple]]
) -> tuple[int, np.ndarray]:
    """Grow a subtree level by level. `node_indices` maps each row to one of the current level's splittable nodes."""
    (tree, path), parts = subtree
    bins, labels, sample_counts = map(np.concatenate, zip(*parts))
    paths = np.array([path])
    rows = np.arange(len(labels))
    node_indices = np.zeros(len(labels), np.intp)
    finished_nodes = []
    while len(paths):
        candidates = rules.candidates(tree, paths)
        counts = _compute_histograms(
            bins, labels, sample_counts, rows, node_indices, candidates, rules.width
        )
        parents, children, is_splittable = _split(rules, paths, candidates, counts)
        finished_nodes += [parents, children[~is_splittable]]
        child_indices = np.full((len(paths), 2), -1)
        child_indices[parents["cut"] > 0] = np.where(
            is_splittable, is_splittable.cumsum() - 1, -1
        ).reshape(-1, 2)
        goes_right = bins.take(
            rows * bins.shape[1] + parents["feature"].take(node_indices)
        ) >= parents["cut"].take(node_indices)
        node_indices = child_indices.take(2 * node_indices + goes_right)
        paths = children["path"][is_splittable]
        rows = rows[node_indices >= 0]
        node_indices = node_indices[node_indices >= 0]
    return tree, np.concatenate(finished_nodes)


def _compute_histograms(
    bins: np.ndarray,
    labels: np.ndarray,
    sample_counts: np.ndarray,
    rows: np.ndarray,
    node_indices: np.ndarray,
    candidates: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """Sum the bootstrap counts of the given rows by candidate feature, outcome, node and bin."""
    shape = len(OUTCOMES), len(candidates), n_bins
    histogram_offsets = (
        labels.take(rows).astype(np.intp) * len(candidates) + node_indices
    ) * n_bins
    row_offsets = rows * bins.shape[1]
    row_weights = sample_counts.take(rows).astype(float)
    counts = np.zeros((candidates.shape[1], math.prod(shape)))
    for histogram, features in zip(counts, candidates.T):
        np.add.at(
            histogram,
            histogram_offsets + bins.take(row_offsets + features.take(node_indices)),
            row_weights,
        )
    return counts.reshape(-1, *shape)


def _split(
    rules: ForestParams, paths: np.ndarray, candidates: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Choose the split that most reduces each node's Gini impurity, if any does. Ties go to the first candidate.

    Returns the nodes, the children of those that were split, and a mask of the children that can be split further.
    """
    weights = np.array(rules.weights)[:, None]
    totals = counts[0].sum(axis=2)

    def purity(class_counts: np.ndarray) -> np.ndarray:
        weighted = class_counts * weights
        return (weighted * weighted).sum(axis=0) / np.maximum(
            weighted.sum(axis=0), np.finfo(float).tiny
        )

    parents = np.zeros(len(paths), _NODE_DTYPE)
    best_left_counts = np.zeros_like(totals)
    parents["path"], parents["counts"] = paths, totals.T
    preceding_totals = totals.cumsum(axis=1) - totals
    best_scores = purity(totals) * _MIN_GAIN_FACTOR
    for features, histogram in zip(candidates.T, counts):
        # Most nodes are small, so only non-empty bins are evaluated.
        nonempty_bins = np.flatnonzero(histogram.sum(axis=0) > 0)
        nodes = nonempty_bins // rules.width
        left_counts = histogram.reshape(len(histogram), -1).take(
            nonempty_bins, axis=1
        ).cumsum(axis=1) - preceding_totals.take(nodes, axis=1)
        right_counts = totals.take(nodes, axis=1) - left_counts
        is_valid = np.minimum(left_counts.sum(axis=0), right_counts.sum(axis=0)) >= max(
            rules.min_leaf_rows, 1
        )
        scores = (purity(left_counts) + purity(right_counts)) * is_valid
        previous_best = best_scores.copy()
        np.maximum.at(best_scores, nodes, scores)
        best_splits = np.flatnonzero(
            scores
            == np.where(best_scores > previous_best, best_scores, np.inf).take(nodes)
        )
        improved_nodes, first_indices = np.unique(nodes[best_splits], return_index=True)
        parents["feature"][improved_nodes] = features[improved_nodes]
        parents["cut"][improved_nodes] = (
            nonempty_bins[best_splits[first_indices]] % rules.width + 1
        )
        best_left_counts[:, improved_nodes] = left_counts[:, best_splits[first_indices]]

    parents["cut"][paths >= 2**rules.max_depth] = 0
    is_split = parents["cut"] > 0
    children = np.zeros(2 * is_split.sum(), _NODE_DTYPE)
    children["path"] = (2 * paths[is_split, None] + [0, 1]).ravel()
    children["counts"][0::2], children["counts"][1::2] = (
        best_left_counts.T[is_split],
        (totals - best_left_counts).T[is_split],
    )
    is_impure = np.count_nonzero(children["counts"], axis=1) > 1
    return parents, children, is_impure & (children["path"] < 2**rules.max_depth)


def _compute_subforest_votes(
    rules: ForestParams, meeting: tuple[list[np.ndarray], list[Row]]
) -> Iterable[tuple[str, np.ndarray]]:
    """Score a (subforest, test blocks) pair, returning a vote matrix per block with one row per outcome."""
    subforest, blocks = meeting
    votes = {
        block.block: np.zeros((len(OUTCOMES), len(rules.bins(block))), np.int64)
        for block in blocks
    }
    for nodes in subforest:
        paths, features, thresholds = (
            np.ascontiguousarray(nodes[name]) for name in ("path", "feature", "cut")
        )
        right_children = np.where(
            thresholds > 0, np.searchsorted(paths, 2 * paths + 1), np.arange(len(nodes))
        )
        weighted = nodes["counts"] * rules.weights
        probabilities = weighted.T / np.maximum(
            weighted.sum(axis=1), np.finfo(float).tiny
        )
        probabilities = np.ascontiguousarray(
            np.rint(probabilities * _VOTE_SCALE), np.int64
        )
        for block in blocks:
            bins = rules.bins(block)
            row_offsets = np.arange(len(bins)) * bins.shape[1]
            node_indices = np.zeros(len(bins), np.intp)
            for _ in range(int(paths[-1]).bit_length() - 1):
                node_indices = right_children.take(node_indices) - (
                    bins.take(row_offsets + features.take(node_indices))
                    < thresholds.take(node_indices)
                )
            votes[block.block] += probabilities.take(node_indices, axis=1)
    return votes.items()


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash the values with the SplitMix64 output function."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(multiplier)
    return values ^ values >> np.uint64(31)

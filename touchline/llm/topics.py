"""Unsupervised topic modelling: latent semantic analysis, followed by k-means.

A text's distinct words are projected onto a short sketch by signed feature hashing. Passes over all sketches compute
each stratum's mean direction, then the principal components of the residuals, and then the counts and sums per grid
cell in that space. Every aggregate has a fixed size and is integer-valued, so the clusters that are fitted on the grid
do not depend on how the corpus is partitioned.

A stratum is usually a language. Without removing its mean direction, topics would reflect language and text length.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    hash_spans,
    run_start_mask,
    slice_batches,
    slice_texts,
    find_true_runs,
)
from touchline.llm.corpus import tree_reduce

_SKETCH_SIZE = 512
_NUM_STRATA = 512
_GRID_BITS = 14
_ROWS_PER_SUM = 100_000
_SEEDS_PER_TOPIC = 6
_KMEANS_ITERATIONS = 20
# A cluster below this fraction of the average topic size is more likely duplicates than a topic, and is merged first.
_MIN_RELATIVE_CLUSTER_SIZE = 0.2

# Shorter words say little about a topic. Every non-ASCII byte counts as a letter.
_MIN_WORD_LENGTH = 4
_IS_LETTER = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))


@dataclass(frozen=True)
class LatentSpace:
    """Each stratum's mean sketch direction (`typical`) and the principal components of the residuals (`directions`)."""

    typical: np.ndarray
    directions: np.ndarray

    def locate(self, sketches: np.ndarray, strata: np.ndarray) -> np.ndarray:
        return np.rint(
            _remove_stratum_component(sketches, self.typical[strata]) @ self.directions
        )


@dataclass(frozen=True)
class TopicModel:
    space: LatentSpace
    centres: np.ndarray

    def topic(self) -> Column:
        """Return the index of the nearest centroid for rows with `topic_features`. Ties go to the lowest index."""

        @F.arrow_udf("int")
        def nearest_topic(sketches: pa.Array, strata: pa.Array) -> pa.Array:
            points = self.space.locate(_sketches_to_matrix(sketches), strata.to_numpy())
            return pa.array(
                _squared_distances(points, self.centres).argmin(axis=1), pa.int32()
            )

        # Marked nondeterministic so the optimizer does not duplicate the UDF into downstream filters and join keys.
        return nearest_topic.asNondeterministic()("_sketch", "_stratum")


def topic_features(text: Column, stratum: Column) -> list[Column]:
    """Return the topic model's two input columns for non-null text. Text without long words gets an all-zero sketch."""

    @F.arrow_udf("binary")
    def word_sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([], pa.binary()), *map(_sketch, slice_texts(texts))]
        )

    return [
        word_sketch(text).alias("_sketch"),
        F.pmod(F.xxhash64(stratum), F.lit(_NUM_STRATA)).alias("_stratum"),
    ]


def fit_topics(features_df: DataFrame, num_topics: int, seed: int = 0) -> TopicModel:
    """Fit on all rows of a materialized DataFrame with `topic_features`. Too few distinct texts yield fewer topics."""
    num_partitions = -(-features_df.count() // _ROWS_PER_SUM)
    if not num_partitions:
        return TopicModel(
            LatentSpace(
                np.zeros((_NUM_STRATA, _SKETCH_SIZE)), np.zeros((_SKETCH_SIZE, 1))
            ),
            np.zeros((1, 1)),
        )
    space = _fit_latent_space(
        features_df, num_partitions, min(max(2 * num_topics, _GRID_BITS), _SKETCH_SIZE)
    )

    def aggregate_by_grid_cell(sketches: np.ndarray, strata: np.ndarray) -> np.ndarray:
        points = space.locate(sketches, strata)
        return _count_and_sum_by_group(
            points,
            (points[:, :_GRID_BITS] > 0) @ 2 ** np.arange(_GRID_BITS),
            2**_GRID_BITS,
        )

    grid = _aggregate_sketches(features_df, num_partitions, aggregate_by_grid_cell)
    counts, sums = np.hsplit(grid[grid[:, 0] > 0], [1])
    rng = np.random.default_rng(seed % 2**64)
    return TopicModel(
        space, _fit_kmeans(sums / counts, counts.ravel(), num_topics, rng)
    )


def _sketch(texts: pa.Array) -> pa.Array:
    text_bytes, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    starts, ends = find_true_runs(np.frombuffer(text_bytes.translate(_IS_LETTER), bool))
    is_long = ends - starts >= _MIN_WORD_LENGTH
    hashes = hash_spans(text_bytes.lower(), starts[is_long], ends[is_long]).astype(
        np.uint32
    )
    doc_word_keys = np.sort(
        (np.searchsorted(offsets, starts[is_long], "right") - 1) << 32 | hashes
    )
    doc_word_keys = doc_word_keys[run_start_mask(doc_word_keys)]
    buckets = (doc_word_keys >> 32) * _SKETCH_SIZE + doc_word_keys % _SKETCH_SIZE
    signs = (doc_word_keys >> 30 & 2) - 1
    sums = np.bincount(buckets, signs, len(texts) * _SKETCH_SIZE).reshape(
        -1, _SKETCH_SIZE
    )
    scaled = np.rint(
        127 * sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    )
    return to_binary_array(
        scaled.astype(np.int8).ravel(), np.arange(len(texts) + 1) * _SKETCH_SIZE
    )


def _sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return (
        np.frombuffer(flatten_bytes(sketches)[0], np.int8)
        .reshape(-1, _SKETCH_SIZE)
        .astype(float)
    )


def _aggregate_sketches(
    df: DataFrame,
    num_partitions: int,
    aggregate_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply `aggregate_fn` to every batch of sketches and strata, and sum the fixed-shape matrices it returns."""
    shape = aggregate_fn(np.zeros((0, _SKETCH_SIZE)), np.zeros(0, np.int64)).shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = (
            aggregate_fn(
                _sketches_to_matrix(batch["_sketch"]), batch["_stratum"].to_numpy()
            )
            for batch in slice_batches(batches, "_sketch")
        )
        yield pa.record_batch({"sums": [sum(sums, np.zeros(shape)).tobytes()]})

    def merge_partials(partials: pa.Table) -> np.ndarray:
        return sum(
            np.frombuffer(buffer).reshape(shape)
            for buffer in partials["sums"].to_pylist()
        )

    partials_df = (
        df.select("_sketch", "_stratum")
        .coalesce(num_partitions)
        .mapInArrow(aggregate_partition, "sums binary")
    )
    return merge_partials(
        tree_reduce(
            partials_df,
            num_partitions,
            lambda partials: pa.table({"sums": [merge_partials(partials).tobytes()]}),
        )
    )


def _count_and_sum_by_group(
    points: np.ndarray, groups: np.ndarray, size: int
) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(groups, column, size)
            for column in (np.ones(len(points)), *points.T)
        ]
    )


def _remove_stratum_component(
    sketches: np.ndarray, mean_directions: np.ndarray
) -> np.ndarray:
    return np.rint(
        sketches
        - (sketches * mean_directions).sum(axis=1, keepdims=True) * mean_directions
    )


def _fit_latent_space(
    features_df: DataFrame, num_partitions: int, num_components: int
) -> LatentSpace:
    sums = _aggregate_sketches(
        features_df, num_partitions, partial(_count_and_sum_by_group, size=_NUM_STRATA)
    )[:, 1:]
    mean_directions = (
        sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    ).astype(np.float16)

    def compute_gram_matrix(sketches: np.ndarray, strata: np.ndarray) -> np.ndarray:
        residuals = _remove_stratum_component(sketches, mean_directions[strata])
        return residuals.T @ residuals

    _, eigenvectors = np.linalg.eigh(
        _aggregate_sketches(features_df, num_partitions, compute_gram_matrix)
    )
    return LatentSpace(
        mean_directions, eigenvectors[:, ::-1][:, :num_components].copy()
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum(
        (points**2).sum(axis=1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1),
        0,
    )


def _fit_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit weighted k-means. Oversample k-means++ seeds so that small topics get one, then merge by Ward's criterion."""
    seeds, min_distances = [], np.ones(len(points))
    while len(seeds) < _SEEDS_PER_TOPIC * k and min_distances.any():
        seeds.append(
            rng.choice(points, p=weights * min_distances / (weights @ min_distances))
        )
        distances = ((points - seeds[-1]) ** 2).sum(axis=1)
        min_distances = (
            np.minimum(min_distances, distances) if len(seeds) > 1 else distances
        )
    centroids = np.array(seeds)
    min_cluster_size = _MIN_RELATIVE_CLUSTER_SIZE * weights.sum() / k
    for _ in range(_KMEANS_ITERATIONS):
        centroids, sizes = _update_centroids(points, weights, centroids)
    while len(centroids) > k:
        costs = _squared_distances(centroids, centroids) / np.add.outer(
            1 / sizes, 1 / sizes
        )
        np.fill_diagonal(costs, np.inf)
        if len(centroids) <= 2 * k and sizes.min() < min_cluster_size:
            costs[sizes > sizes.min()] = np.inf
        pair = list(np.unravel_index(costs.argmin(), costs.shape))
        centroids = np.vstack(
            [
                np.delete(centroids, pair, axis=0),
                np.average(centroids[pair], axis=0, weights=sizes[pair]),
            ]
        )
        sizes = np.append(np.delete(sizes, pair), sizes[pair].sum())
    for _ in range(_KMEANS_ITERATIONS):
        new_centroids, _ = _update_centroids(points, weights, centroids)
        if (
            _update_centroids(points, weights, new_centroids)[1].min()
            < min_cluster_size
        ):
            break
        centroids = new_centroids
    return centroids


def _update_centroids(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one weighted step of Lloyd's algorithm and return the centroid and total weight of each non-empty cluster."""
    weighted = np.column_stack([weights, weights[:, None] * points])
    totals = _count_and_sum_by_group(
        weighted, _squared_distances(points, centroids).argmin(axis=1), len(centroids)
    )
    _, sizes, sums = np.hsplit(totals[totals[:, 0] > 0], [1, 2])
    return sums / sizes, sizes.ravel()

"""A quality classifier: Gaussian kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel with a fixed-width linear model. Its normal
equations are sums over rows, so each partition computes partial sums and only fixed-size matrices are shuffled. The
sums are accumulated per fold, which gives each labelled row an out-of-fold score. Isotonic regression on those scores
calibrates them into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import to_list_array, slice_texts
from touchline.llm.corpus import tree_reduce, store, text_or_empty
from touchline.llm.text_statistics import STATISTICS, compute_text_statistics
from touchline.sources.scratch import release_materialized

_NUM_FOLDS = 3
_ROWS_PER_SUM = 50_000
_MATMUL_BATCH_ROWS = 2048
_SCORE_BINS_PER_UNIT = 500
# Floor the standard deviation so that near-constant statistics are not scaled up to unit variance, and clip z-scores
# so that a single outlier statistic cannot push a text's kernel similarity to all other texts to zero.
_MIN_STDDEV = 0.05
_MAX_Z_SCORE = 4.0


@dataclass(frozen=True)
class KernelRidgeParams:
    """The number of random features, the kernel's bandwidth in standard deviations, and the ridge penalty."""

    features: int = 384
    bandwidth: float = 5.0
    penalty: float = 0.01
    seed: int = 7


@dataclass(frozen=True)
class RandomFourierFeatures:
    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return feature vectors whose dot products approximate the Gaussian kernel of the standardised statistics."""
        standardised = np.clip(
            (statistics - self.mean) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        return np.sqrt(2 / len(self.phases)) * np.cos(
            standardised @ self.directions + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights fitted to mean-centred labels, and the calibration curve that maps raw scores to probabilities."""

    fourier_map: RandomFourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.fourier_map(statistics) @ self.weights, self.knots, self.probabilities
        )

    def score_statistics(self, statistics: Column) -> Column:
        """Return the probability of label 1, given the `statistics` column from `compute_document_statistics`."""

        @F.arrow_udf("double")
        def predict_udf(batch: pa.Array) -> pa.Array:
            return pa.array(self.predict(_statistics_to_matrix(batch)))

        return predict_udf(statistics)


def score_quality(
    docs: DataFrame, labels: DataFrame, params: KernelRidgeParams = KernelRidgeParams()
) -> DataFrame:
    """Train on `labels` (`doc_id`, `quality` 0 or 1) and return `doc_id`, `score` and `predicted` for every document.

    Scores depend only on the text. Null text is treated as empty and scored normally, and long texts are not
    truncated. Each input row produces one output row, so null and duplicate ids are passed through; duplicate labelled
    rows each contribute to the fit. Labels that are null or match no document are ignored. With no usable labels every
    score is 0.5, and with a single class every score equals that class. A score of 0.5 predicts 1. Empty input returns
    an empty result. Other columns are ignored.
    """
    statistics_df = compute_document_statistics(docs)
    score = fit_quality_model(statistics_df, labels, params).score_statistics(
        F.col("statistics")
    )
    scored_df = statistics_df.select("doc_id", score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, params: KernelRidgeParams = KernelRidgeParams()
) -> DataFrame:
    """Return the documents that `score_quality` predicts to be high quality, with all their columns.

    Documents are materialized alongside their statistics, so the statistics are computed once and the documents are
    never shuffled.
    """
    statistics_df = compute_document_statistics(docs, F.struct("*").alias("document"))
    model = fit_quality_model(statistics_df.drop("document"), labels, params)
    return statistics_df.filter(
        model.score_statistics(F.col("statistics")) >= 0.5
    ).select("document.*")


def compute_document_statistics(docs: DataFrame, *carried: Column) -> DataFrame:
    """Return a materialized DataFrame of `doc_id`, the text `statistics` and any pass-through columns in `carried`."""

    @F.arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [
                [],
                *(
                    compute_text_statistics(chunk).ravel()
                    for chunk in slice_texts(texts)
                ),
            ]
        )
        return to_list_array(values, np.arange(len(texts) + 1) * len(STATISTICS))

    return store(
        docs.select(
            F.col("doc_id").cast("long"),
            statistics_udf(text_or_empty()).alias("statistics"),
            *carried,
        )
    )


def fit_quality_model(
    statistics_df: DataFrame,
    labels: DataFrame,
    params: KernelRidgeParams = KernelRidgeParams(),
) -> QualityModel:
    """Fit the model on all labelled documents, standardising the statistics over the whole corpus."""
    fourier_map = _fit_fourier_features(statistics_df, params)
    valid_labels_df = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    train_df = store(
        statistics_df.join(valid_labels_df, "doc_id").withColumn(
            "fold", F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_FOLDS))
        )
    )
    num_rows, mean_label = train_df.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.5))
    ).first()
    weights = np.zeros(params.features)
    calibration_curve = (np.zeros(1), np.array([mean_label]))
    if num_rows and 0 < mean_label < 1:
        sums = _compute_normal_equations(
            train_df, fourier_map, mean_label, -(-num_rows // _ROWS_PER_SUM)
        )
        weights = _solve_ridge(sums.sum(axis=0), params.penalty)
        out_of_fold_weights = np.array(
            [
                _solve_ridge(sums.sum(axis=0) - fold_sums, params.penalty)
                for fold_sums in sums
            ]
        )
        calibration_curve = fit_isotonic_curve(
            *_compute_score_histogram(train_df, fourier_map, out_of_fold_weights)
        )
    release_materialized(train_df)
    return QualityModel(fourier_map, weights, *calibration_curve)


def _statistics_to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _fit_fourier_features(
    statistics_df: DataFrame, params: KernelRidgeParams
) -> RandomFourierFeatures:
    columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    moments = statistics_df.agg(
        F.array(*map(F.avg, columns)), F.array(*map(F.stddev_pop, columns))
    ).first()
    mean, stddev = np.nan_to_num(np.array(moments, float))
    rng = np.random.default_rng(params.seed)
    directions = rng.normal(0, 1 / params.bandwidth, (len(STATISTICS), params.features))
    return RandomFourierFeatures(
        mean,
        np.maximum(stddev, _MIN_STDDEV),
        directions,
        rng.uniform(0, 2 * np.pi, params.features),
    )


def _iter_feature_batches(
    fourier_map: RandomFourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for start in range(0, len(batch), _MATMUL_BATCH_ROWS):
            chunk = batch.slice(start, _MATMUL_BATCH_ROWS)
            yield fourier_map(_statistics_to_matrix(chunk["statistics"])), chunk[
                "label"
            ].to_numpy(), chunk["fold"].to_numpy()


def _compute_normal_equations(
    train_df: DataFrame,
    fourier_map: RandomFourierFeatures,
    mean_label: float,
    num_partitions: int,
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for each fold, merging the per-partition sums with a tree reduce."""
    shape = (_NUM_FOLDS, len(fourier_map.phases), len(fourier_map.phases) + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for features, labels, folds in _iter_feature_batches(fourier_map, batches):
            for fold in range(_NUM_FOLDS):
                fold_rows = np.column_stack([features, labels - mean_label])[
                    folds == fold
                ]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"sums": [sums.tobytes()]})

    def merge_partial_sums(table: pa.Table) -> np.ndarray:
        return sum(
            np.frombuffer(buffer).reshape(shape) for buffer in table["sums"].to_pylist()
        )

    partial_sums_df = train_df.coalesce(num_partitions).mapInArrow(
        sum_partition, "sums binary"
    )
    return merge_partial_sums(
        tree_reduce(
            partial_sums_df,
            num_partitions,
            lambda table: pa.table({"sums": [merge_partial_sums(table).tobytes()]}),
        )
    )


def _solve_ridge(sums: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(sums[:, :-1] + penalty * np.eye(len(sums)), sums[:, -1])


def _compute_score_histogram(
    train_df: DataFrame,
    fourier_map: RandomFourierFeatures,
    out_of_fold_weights: np.ndarray,
) -> np.ndarray:
    """Return the mean score, mean label and row count per out-of-fold score bin (at most 1001), in ascending order."""
    scored_df = train_df.mapInArrow(
        partial(_score_out_of_fold, fourier_map, out_of_fold_weights),
        "score double, label double",
    )
    bins_df = scored_df.groupBy(F.floor(F.col("score") * _SCORE_BINS_PER_UNIT)).agg(
        F.avg("score"), F.avg("label"), F.count("*")
    )
    return np.array(sorted(bins_df.collect()), float).T[1:]


def _score_out_of_fold(
    fourier_map: RandomFourierFeatures,
    out_of_fold_weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for features, labels, folds in _iter_feature_batches(fourier_map, batches):
        yield pa.record_batch(
            {
                "score": np.clip(
                    (features * out_of_fold_weights[folds]).sum(axis=1), -1, 1
                ),
                "label": labels,
            }
        )


def fit_isotonic_curve(
    scores: np.ndarray, rates: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to `rates` at ascending `scores` with the pool adjacent violators algorithm (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for rate, count in zip(rates, counts):
        num_bins = 1
        while pools and pools[-1][0] >= rate:
            prev_rate, prev_count, prev_num_bins = pools.pop()
            rate = (rate * count + prev_rate * prev_count) / (count + prev_count)
            count = count + prev_count
            num_bins = num_bins + prev_num_bins
        pools.append((rate, count, num_bins))
    pooled_rates, _, bins_per_pool = zip(*pools)
    return scores, np.repeat(pooled_rates, bins_per_pool)

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import (
    make_documents_df,
    edge_case_rows,
    random_prose,
    random_words,
)
from tests.support import assert_same_rows
from touchline.llm import quality
from touchline.llm.corpus import read_corpus_table
from touchline.llm.queries import is_held_out, quality_scores
from touchline.llm.text_statistics import STATISTICS, compute_text_statistics

ROWS = [
    (
        n,
        (
            random_prose(n, 50 + n)
            if n % 3
            else "!! ".join(random_words(n, 50 + n)).upper()
        ),
    )
    for n in range(120)
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def labels(spark):
    return make_labels_df(
        spark,
        [*((n, int(n % 3 > 0)) for n in range(90)), (90, None), (None, 0), (999, 1)],
    )


def test_text_statistics_match_hand_computed_values():
    texts = ["go go GO!\n\ngo go GO!", "", "GO!"]
    first, empty, last = (
        dict(zip(STATISTICS, row)) for row in compute_text_statistics(pa.array(texts))
    )
    expected = {
        "upper_case": 0.2,
        "symbols": 0.1,
        "repeated_words": 4 / 6,
        "doubled_words": 2 / 6,
    }
    expected |= {"repeated_triples": 0.25, "repeated_lines": 0.5, "short_words": 1}
    assert {name: first[name] for name in expected} == pytest.approx(expected)
    assert not any(empty.values())
    assert last["doubled_words"] == 0 and last["byte_entropy"] == pytest.approx(
        np.log2(3)
    )


def test_distributed_fit_matches_ridge_solution_and_approximates_gaussian_kernel(
    spark, labels, monkeypatch, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    monkeypatch.setattr(quality, "_ROWS_PER_SUM", 1)
    statistics_df = quality.compute_document_statistics(
        make_documents_df(spark, ROWS, 10)
    )
    params = quality.KernelRidgeParams()
    model = quality.fit_quality_model(statistics_df, labels, params)
    inputs = compute_text_statistics(pa.array([text for _, text in ROWS[:90]]))
    features = model.fourier_map(inputs)
    targets = np.arange(90) % 3 > 0
    regularized_gram = features.T @ features + params.penalty * np.eye(params.features)
    assert model.weights == pytest.approx(
        np.linalg.solve(regularized_gram, features.T @ (targets - targets.mean())),
        abs=1e-8,
    )

    standardized = (inputs - model.fourier_map.mean) / model.fourier_map.spread
    kernel = np.exp(
        -((standardized[:, None] - standardized) ** 2).sum(axis=2)
        / (2 * params.bandwidth**2)
    )
    assert np.abs(features @ features.T - kernel).mean() < 0.06


def test_scores_match_cross_validated_calibrated_reference(spark):
    targets = np.array([(n % 3 > 0) != (n % 7 == 0) for n in range(90)], float)
    labels = make_labels_df(spark, list(enumerate(map(int, targets))))
    params = quality.KernelRidgeParams()
    folds = np.array(
        [
            fold
            for _, fold in sorted(
                labels.select("doc_id", F.pmod(F.xxhash64("doc_id"), 3)).collect()
            )
        ]
    )
    inputs = compute_text_statistics(pa.array([text for _, text in ROWS]))
    rng = np.random.default_rng(params.seed)
    standardized = np.clip(
        (inputs - inputs.mean(axis=0)) / np.maximum(inputs.std(axis=0), 0.05), -4, 4
    )
    projections = standardized @ rng.normal(
        0, 1 / params.bandwidth, (len(STATISTICS), params.features)
    )
    features = np.cos(projections + rng.uniform(0, 2 * np.pi, params.features))
    kernel = 2 / params.features * features @ features.T

    def fit_predict(train_idx):
        regularized_kernel = kernel[
            np.ix_(train_idx, train_idx)
        ] + params.penalty * np.eye(len(train_idx))
        return kernel[:, train_idx] @ np.linalg.solve(
            regularized_kernel, targets[train_idx] - targets.mean()
        )

    out_of_fold = np.clip(
        [fit_predict(np.flatnonzero(folds != fold))[n] for n, fold in enumerate(folds)],
        -1,
        1,
    )
    bins = np.floor(out_of_fold * 500)
    unique_bins = np.unique(bins)
    rates = [
        max(
            min(
                targets[(low <= bins) & (bins <= high)].mean()
                for high in unique_bins[k:]
            )
            for low in unique_bins[: k + 1]
        )
        for k in range(len(unique_bins))
    ]
    expected = np.interp(
        fit_predict(np.arange(90)),
        [out_of_fold[bins == bin_id].mean() for bin_id in unique_bins],
        rates,
    )
    scores = sorted(
        quality.score_quality(make_documents_df(spark, ROWS), labels).collect()
    )
    assert [row.score for row in scores] == pytest.approx(expected, abs=1e-6) and len(
        set(rates)
    ) > 2


def test_isotonic_curve_pools_violators_by_weight():
    _, rates = quality.fit_isotonic_curve(
        np.arange(5), np.array([0.1, 0.6, 0.8, 0.2, 0.9]), np.array([1, 1, 1, 2, 1])
    )
    assert rates == pytest.approx([0.1, 0.45, 0.45, 0.45, 0.9])


def test_edge_case_rows_are_scored_and_filter_matches_predictions(spark, labels):
    docs = make_documents_df(spark, [*ROWS, *edge_case_rows()])
    scores = quality.score_quality(docs, labels).collect()
    assert len(scores) == len(ROWS) + len(edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    by_id = {row.doc_id: row for row in scores}
    assert [by_id[n].predicted for n in range(90, 120)] == [0, 1, 1] * 10 and by_id[
        -1
    ].score == by_id[-2].score
    filtered_df = quality.filter_by_quality(docs, labels)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "score"),
        [(row.doc_id, "junk") for row in scores if row.predicted],
    )


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_score_is_constant_without_both_classes(spark, known, score):
    scores = quality.score_quality(
        make_documents_df(spark, ROWS[:4]), make_labels_df(spark, known)
    )
    assert [row.score for row in scores.collect()] == [score] * 4


def test_empty_input_returns_no_rows(spark, labels):
    assert quality.score_quality(make_documents_df(spark, []), labels).collect() == []


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_data, tmp_path
):
    labels = read_corpus_table(spark, medium_data, "labels")
    scores = quality_scores(spark, medium_data)
    held_out_rows = scores.filter("held_out").join(labels, "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 3 == 1 for row in held_out_rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if row.quality == label
                ]
            )
            > 0.9
        )
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out_rows]) < 0.02

    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_corpus_table(spark, medium_data).drop("lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores)

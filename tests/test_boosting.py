"""Tests that the one-vs-rest booster reproduces MLlib's model in far fewer passes over the data."""

import gc

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.support import assert_same_rows, count_jobs, get_executed_plan
from touchline.functions.outcomes import (
    OUTCOMES,
    PROBABILITY_COLUMNS,
    is_result,
    normalise_probabilities,
)
from touchline.models.binned_rows import (
    BinnedRows,
    _compute_histograms,
    _LevelHistogramAccumulator,
)
from touchline.models.classifiers import Boosting, Learner, LogisticLearner, predict
from touchline.models.stages import FEATURE_ARRAY, FEATURE_VECTOR, feature_array
from touchline.sources.scratch import materialize

FEATURES = ("gap", "form", "constant")


@pytest.fixture(scope="module")
def rows(spark):
    select_exprs = (
        "id AS seq",
        "randn(1) AS gap",
        "floor(rand(2) * 4) AS form",
        "1 AS constant",
        "randn(3) AS luck",
    )
    latent_score = F.expr("gap + form / 3 + luck")
    result = (
        F.when(latent_score > 0.6, "home_win")
        .when(latent_score > -0.4, "draw")
        .otherwise("away_win")
    )
    return materialize(
        spark.range(0, 15_000, 1, 2)
        .selectExpr(*select_exprs)
        .withColumn("result", result)
    )


@pytest.mark.parametrize("balanced", [False, True])
def test_probabilities_match_one_vs_rest_mllib_gbt(rows, balanced):
    boosting = Boosting(
        FEATURES, balanced, max_iterations=5, max_depth=3, max_bins=32, tolerance=2e-3
    )
    _, examples_df, _ = boosting._prepare(rows)
    scored_df = examples_df = examples_df.withColumn(
        "held_out", F.rand(boosting.seed) < boosting.holdout_share
    )
    for outcome in OUTCOMES:
        gbt = GBTClassifier(
            maxIter=5,
            maxDepth=3,
            maxBins=32,
            stepSize=0.05,
            minInstancesPerNode=20,
            seed=42,
        )
        gbt.setParams(
            featuresCol=FEATURE_VECTOR,
            weightCol="weight",
            validationIndicatorCol="held_out",
        )
        model = gbt.setParams(validationTol=2e-3).fit(
            examples_df.withColumn("label", is_result(outcome).cast("int"))
        )
        scored_df = model.transform(scored_df).select(
            *scored_df.columns, vector_to_array("probability")[1].alias(outcome)
        )
    expected_df = scored_df.withColumns(
        normalise_probabilities({outcome: F.col(outcome) for outcome in OUTCOMES})
    )
    assert_same_rows(
        *(
            df.select("seq", *PROBABILITY_COLUMNS)
            for df in (boosting.fit(rows).transform(rows), expected_df)
        )
    )


def test_boosters_share_one_job_per_tree_level(spark, rows):
    def count_fit_jobs(iterations):
        return count_jobs(
            spark,
            lambda: Boosting(FEATURES, max_iterations=iterations, max_depth=2).fit(
                rows
            ),
        )

    assert 0 < count_fit_jobs(4) - count_fit_jobs(2) <= 2 * 3


def test_residuals_and_losses_are_computed_only_for_aggregated_rows(spark, rows):
    _, examples_df, row_count = Boosting(("gap",))._prepare(rows)
    rows_processed = spark.sparkContext.accumulator(0)

    def residual_fn(_margins, _outcome, targets):
        rows_processed.add(targets.size)
        return targets - 0.5, None

    def loss_fn(margins, _targets):
        rows_processed.add(margins.shape[1])
        return np.ones_like(margins)

    with BinnedRows(
        examples_df.withColumn("held_out", F.col("seq") < 100),
        row_count,
        [[1.0]],
        [0.0] * 3,
    ) as binned:
        binned.grow([0], residual_fn, max_depth=2, min_leaf_rows=1, scale=1.0)
        root_and_smaller_child_count = (
            row_count - 100 + rows.filter("seq >= 100 AND gap >= 1").count()
        )
        assert rows_processed.value == root_and_smaller_child_count
        assert binned.losses(loss_fn, with_training=False) == [None, [1.0] * 3]
        assert rows_processed.value == root_and_smaller_child_count + 100


def test_small_input_uses_few_partitions_and_freezes_gc(rows):
    _, examples_df, row_count = Boosting(("gap",))._prepare(rows)
    repartitioned_df = examples_df.repartition(16).withColumn("held_out", F.lit(False))

    def probe_worker_state(margins, _targets):
        state = TaskContext.get().partitionId() < 2, gc.get_freeze_count() > 10_000
        return np.outer(state, np.ones(margins.shape[1]))

    with BinnedRows(repartitioned_df, row_count, [[1.0]], [0.0] * 3) as binned:
        assert binned.losses(probe_worker_state) == [[1.0, 1.0], None]


@pytest.mark.parametrize("weighted", [False, True])
def test_bundling_low_cardinality_features_preserves_per_feature_histograms(weighted):
    rng = np.random.default_rng(1)
    bins_per_feature = [255, 2, 30, 255, 40]
    row_count = 5000
    bins = np.array(
        [rng.integers(num_bins, size=row_count) for num_bins in bins_per_feature],
        np.uint8,
    )
    gradients = rng.normal(size=row_count)
    weights = rng.random(row_count) if weighted else np.ones(row_count)
    block = {
        "held_out": False,
        "bins": bins,
        "labels": bins[1],
        "margins": {0: gradients[None]},
    }
    request = (
        [[2, 10, 1, 2, 0.0], [0, 0, 1, 1, 0.0], [0, 0, 2, 2, 0.0]],
        [2, 1],
        range(len(bins_per_feature)),
    )
    blocks = [block | {"weights": weights if weighted else None}]
    ((counts, excess_weights, sums),) = _compute_histograms(
        {(0, 0): request},
        lambda margins, *_: (margins[0], None),
        bins_per_feature,
        blocks,
    )
    for actual, values in (
        (counts, np.ones(row_count)),
        (counts + excess_weights, weights),
        (sums, gradients * weights),
    ):
        child_masks = bins[2] >= 10, bins[2] < 10
        expected = [
            np.bincount(bin_ids[mask], values[mask], num_bins)
            for mask in child_masks
            for bin_ids, num_bins in zip(bins, bins_per_feature)
        ]
        assert np.allclose(actual, np.concatenate(expected), rtol=0, atol=1e-10)
    assert (
        len(_LevelHistogramAccumulator((0, 0), *request, bins_per_feature).bundles) == 3
    )


def assert_variants_equal_separate_fits(spark, df, variants):
    boosting = Boosting(FEATURES, max_iterations=5, max_depth=2, tolerance=2e-3)
    shared_models = {}
    separate_models = {}
    shared_jobs = count_jobs(
        spark, lambda: shared_models.update(boosting.fit_variants(df, variants))
    )
    separate_jobs = count_jobs(
        spark,
        lambda: separate_models.update(Learner.fit_variants(boosting, df, variants)),
    )
    assert shared_jobs < 0.8 * separate_jobs
    for name, overrides in variants.items():
        input_df = df.filter("seq < 500").select(
            "seq", *overrides.get("features", FEATURES)
        )
        assert_same_rows(
            shared_models[name].transform(input_df),
            separate_models[name].transform(input_df),
        )


def test_depth_and_learning_rate_variants_share_jobs_and_match_separate_fits(
    spark, rows
):
    variants = {
        "stops at once": {"max_depth": 3, "learning_rate": 1e-4},
        "goes on": {"learning_rate": 0.1},
    }
    assert_variants_equal_separate_fits(spark, rows, variants)


def test_feature_set_variants_share_jobs_and_match_separate_fits(spark, rows):
    variants = {
        "no gap": {"features": ("constant", "form")},
        "no constant": {"features": ("gap", "form")},
    }
    assert_variants_equal_separate_fits(spark, rows, variants)


def test_feature_vectors_are_assembled_after_shuffle_and_sort(rows, monkeypatch):
    monkeypatch.setattr(type(rows), "checkpoint", lambda df: df)
    plan = get_executed_plan(LogisticLearner(("gap", "form"))._prepare(rows)[1])
    assert FEATURE_VECTOR in plan and FEATURE_VECTOR not in plan[plan.index("Sort [") :]


def test_reloaded_model_scores_identically_with_and_without_feature_vectors(
    rows, output_dir
):
    Boosting(FEATURES, max_iterations=2, max_depth=3).fit(rows).save(output_dir)
    model = PipelineModel.load(output_dir)
    with_nulls_df = rows.filter("seq < 500").withColumn(
        "gap", F.when(F.col("seq") % 5 > 0, F.col("gap"))
    )
    vectors_df = (
        PipelineModel(model.stages[:2]).transform(with_nulls_df).drop(FEATURE_ARRAY)
    )
    assert_same_rows(
        predict(model, with_nulls_df),
        predict(PipelineModel(model.stages[2:]), vectors_df),
    )
    assert "UDF(" not in get_executed_plan(predict(model, with_nulls_df))


def test_booster_reads_features_without_assembling_vectors(rows):
    _, examples_df, _ = Boosting(FEATURES)._prepare(rows)
    features_df = examples_df.select("seq", feature_array(examples_df))
    assert "UDF(" not in get_executed_plan(features_df)
    assert_same_rows(features_df, rows.select("seq", F.array(*FEATURES)))


def test_all_null_feature_raises_error_naming_the_feature(rows):
    with pytest.raises(ValueError, match="feature form"):
        Boosting(FEATURES).fit(rows.withColumn("form", F.lit(None)))


def test_tracking_validation_loss_adds_no_jobs(spark, rows):
    def count_fit_jobs(iterations):
        return count_jobs(
            spark,
            lambda: Boosting(FEATURES, max_iterations=iterations, max_depth=3).fit(
                rows
            ),
        )

    assert count_fit_jobs(4) - count_fit_jobs(2) == 2 * 3

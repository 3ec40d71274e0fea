"""Tests that the large-table random forest matches a node-by-node reference, however its work is partitioned."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, count_jobs
from touchline.functions.outcomes import OUTCOMES, PROBABILITY_COLUMNS
from touchline.models.classifiers import RandomForestLearner
from touchline.settings import BRANCH_ROWS
from touchline.sources.scratch import materialize

FEATURES = ("gap", "form", "constant")


def make_matches_df(spark, size):
    exprs = (
        "id AS seq",
        "randn(1) AS gap",
        "floor(rand(2) * 4) AS form",
        "1 AS constant",
        "randn(3) AS luck",
    )
    margin = F.expr("gap + form / 3 + luck")
    result = (
        F.when(margin > 0.6, "home_win")
        .when(margin > -0.4, "draw")
        .otherwise("away_win")
    )
    return materialize(
        spark.range(0, size, 1, 2).selectExpr(*exprs).withColumn("result", result)
    )


def reference_leaf_probabilities(rules, tree_id, bins, counts, node_id=1):
    """Return each row's leaf class probabilities, using an exhaustive split search at every node.

    `counts` holds each row's bootstrap count in the column for its outcome.
    """

    def compute_purity(mask):
        weighted_counts = counts[mask].sum(axis=0) * rules.weights
        return (weighted_counts**2).sum() / weighted_counts.sum()

    best_score = compute_purity(slice(None)) + 1e-9
    best_mask = None
    for feature in (
        rules.candidates(tree_id, np.array([node_id]))[0]
        if node_id < 2**rules.max_depth
        else []
    ):
        for threshold in range(1, rules.width):
            left_mask = bins[:, feature] < threshold
            if (
                min(counts[left_mask].sum(), counts[~left_mask].sum())
                >= rules.min_leaf_rows
            ):
                if (
                    score := compute_purity(left_mask) + compute_purity(~left_mask)
                ) > best_score:
                    best_score, best_mask = score, left_mask
    weighted_counts = counts.sum(axis=0) * rules.weights
    probabilities = np.tile(weighted_counts / weighted_counts.sum(), (len(bins), 1))
    if best_mask is not None:
        for child_id, mask in enumerate((best_mask, ~best_mask), 2 * node_id):
            probabilities[mask] = reference_leaf_probabilities(
                rules, tree_id, bins[mask], counts[mask], child_id
            )
    return probabilities


@pytest.mark.parametrize(
    "branch_rows, forest",
    [
        (20, RandomForestLearner(FEATURES, trees=3, max_bins=16, max_mllib_rows=0)),
        (
            1000,
            RandomForestLearner(
                FEATURES,
                True,
                trees=62,
                max_depth=4,
                min_leaf_rows=5,
                max_bins=8,
                max_mllib_rows=0,
            ),
        ),
    ],
)
def test_predictions_match_reference_implementation(
    spark, configure, branch_rows, forest
):
    configure({BRANCH_ROWS.key: branch_rows})
    df = make_matches_df(spark, 400)
    rules = forest._rules(forest._prepare(df)[1])
    pdf = df.withColumn("lot", F.xxhash64("seq")).toPandas()
    bins = np.column_stack(
        [
            np.searchsorted(edges, pdf[name], "right")
            for edges, name in zip(rules.cuts, FEATURES)
        ]
    )
    one_hot_labels = np.column_stack(
        [pdf.result == outcome for outcome in OUTCOMES]
    ).astype(float)
    bootstrap_counts = [
        rules.draws(tree_id, pdf.lot.to_numpy().view(np.uint64))
        for tree_id in range(forest.trees)
    ]
    assert (np.mean(bootstrap_counts), np.var(bootstrap_counts)) == pytest.approx(
        (1, 1), abs=0.15
    )
    probabilities = np.mean(
        [
            reference_leaf_probabilities(
                rules, tree_id, bins, one_hot_labels * counts[:, None]
            )
            for tree_id, counts in enumerate(bootstrap_counts)
        ],
        axis=0,
    )
    expected = [
        (seq, result, *probs)
        for seq, result, probs in zip(
            pdf.seq.tolist(), pdf.result, probabilities.tolist()
        )
    ]
    assert_same_rows(
        forest.vote(df, df).select("seq", "result", *PROBABILITY_COLUMNS), expected
    )


def test_deeper_trees_need_no_extra_jobs_on_large_table(spark):
    df = make_matches_df(spark, 110_000)

    def count_forest_jobs(depth):
        return count_jobs(
            spark,
            lambda: RandomForestLearner(("gap",), trees=1, max_depth=depth).vote(
                df, df.limit(10)
            ),
        )

    assert count_forest_jobs(18) <= count_forest_jobs(5)

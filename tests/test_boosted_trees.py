"""Tests that vectorized ensemble scoring matches row-by-row tree traversal."""

import numpy as np

from touchline.models.boosted_trees import EMPTY_TREE, _CompiledEnsemble


def random_tree(rng, num_splits):
    tree = [[0, 0.0, 0, 0, 0.0]]
    for _ in range(num_splits):
        leaf_id = rng.choice(
            [node_id for node_id, node in enumerate(tree) if node[2] == node_id]
        )
        tree[leaf_id] = [
            int(rng.integers(3)),
            float(rng.integers(1, 5)),
            len(tree),
            len(tree) + 1,
            0.0,
        ]
        tree += [
            [0, 0.0, node_id, node_id, rng.normal()]
            for node_id in (len(tree), len(tree) + 1)
        ]
    return tree


def traverse_tree(tree, row, node_id=0):
    feature, threshold, left, right, value = tree[node_id]
    return (
        value
        if left == node_id
        else traverse_tree(tree, row, left if row[feature] < threshold else right)
    )


def test_compiled_ensemble_deduplicates_split_conditions_and_matches_traversal():
    rng = np.random.default_rng(1)
    iterations = [
        [random_tree(rng, num_splits), EMPTY_TREE] for num_splits in (1, 3, 40, 300)
    ]
    rows = rng.integers(5, size=(200, 3)).astype(float)
    ensemble = _CompiledEnsemble({"win": 0.5, "loss": -1.0}, iterations)
    leaf_values = [
        [[traverse_tree(tree, row) for row in rows] for tree in trees]
        for trees in iterations
    ]
    expected = np.cumsum(
        [np.outer([0.5, -1.0], np.ones(len(rows))), *leaf_values], axis=0
    )
    assert np.array_equal(list(ensemble.margins(rows.T)), expected)
    assert len(ensemble._questions) == 3 * 4

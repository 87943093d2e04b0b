"""Tests comparing bitmask leaf lookup with row-by-row traversal of a node table."""

from __future__ import annotations

import math
import random
from itertools import accumulate

import numpy as np
import pytest

from ballast.functions.leaf_masks import build_leaf_masks
from ballast.functions.trees import build_tree, make_ensemble_scorer

N_FEATURES = 4
# Rows use these values too, so many fall exactly on a threshold. No split uses the last feature.
VALUES = [-1e300, -2.5, -0.0, 0.0, 0.1, 1.0, 1.0 + 2**-52, 7.0, 1e300]
THRESHOLDS = [*VALUES, math.inf, -math.inf, math.nan]
COLUMNS = (
    "node_no",
    "feature_no",
    "split_at",
    "left_no",
    "right_no",
    "leaf_value",
    "weight",
)
LEAF = (-1, 0.0, -1, -1)


def random_nodes(rng: random.Random, n_leaves: int) -> list[list]:
    """Generate a random tree's nodes. Splits may contradict their ancestors, making some leaves unreachable."""
    weight, nodes = rng.uniform(-1, 1), []

    def add_leaf() -> int:
        nodes.append([len(nodes), *LEAF, rng.uniform(-1, 1), weight])
        return len(nodes) - 1

    leaves = [add_leaf()]
    while len(leaves) < n_leaves:
        node = nodes[leaves.pop(rng.randrange(len(leaves)))]
        children = [add_leaf(), add_leaf()]
        node[1:5] = rng.randrange(N_FEATURES - 1), rng.choice(THRESHOLDS), *children
        leaves += children
    return nodes


def traverse_tree(nodes: list[list], row: list[float]) -> float:
    _, feature, threshold, left, right, value, weight = nodes[0]
    while feature >= 0:
        _, feature, threshold, left, right, value, weight = nodes[
            right if row[feature] > threshold else left
        ]
    return value * weight


def build_trees(node_tables: list[list[list]]) -> list:
    return [
        build_tree(dict(zip(COLUMNS, map(np.array, zip(*nodes)))))
        for nodes in node_tables
    ]


@pytest.mark.parametrize(
    "sizes", [[1], [1, 1], [2, 1, 63, 64, 65], [128, 129, 3, 256], [20] * 40, [2000, 5]]
)
@pytest.mark.parametrize("n_rows", [0, 1, 300])
def test_ensemble_scores_exactly_match_row_by_row_traversal(sizes, n_rows):
    rng = random.Random(len(sizes))
    node_tables = [random_nodes(rng, size) for size in sizes]
    rows = np.array([rng.choices(VALUES, k=N_FEATURES) for _ in range(n_rows)]).reshape(
        -1, N_FEATURES
    )
    expected = [
        list(accumulate(traverse_tree(nodes, row) for nodes in node_tables))
        for row in rows
    ]
    trees = build_trees(node_tables)
    assert (build_leaf_masks(trees, N_FEATURES) is None) == (2000 in sizes)
    assert (
        make_ensemble_scorer(trees, N_FEATURES, by_round=True)(rows).tolist()
        == expected
    )
    assert make_ensemble_scorer(trees, N_FEATURES, by_round=False)(rows).tolist() == [
        sums[-1] for sums in expected
    ]


def test_many_stumps_with_distinct_thresholds_fall_back_to_traversal():
    node_tables = [
        [[0, 0, float(n), 1, 2, 0.0, 1.0], [1, *LEAF, 0.0, 1.0], [2, *LEAF, 1.0, 1.0]]
        for n in range(100)
    ]
    assert build_leaf_masks(build_trees(node_tables[:20]), 1) is not None
    assert build_leaf_masks(build_trees(node_tables), 1) is None
    assert make_ensemble_scorer(build_trees(node_tables), 1, by_round=False)(
        np.array([[0.0], [41.5], [1e9]])
    ).tolist() == [0, 42, 100]

"""Score tree ensembles, using SQL expressions for small ones and vectorized Arrow UDFs for large ones.

As SQL, an ensemble with thousands of nodes generates more code than the JVM compiles efficiently, and
joins would multiply the row count by the number of trees. The UDFs look up leaves with
:mod:`~ballast.functions.leaf_masks`, falling back to tree traversal if the masks would be too large. All three
implementations are narrow, shuffle-free transformations that sum the same values in the same order.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ballast.functions.leaf_masks import build_leaf_masks
from ballast.functions.sql_text import literal

# Pickle this module by value so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for a chunk's masks to fit in the CPU cache.
_ROWS_PER_CHUNK = 128


class Tree(NamedTuple):
    """A decision tree stored in breadth-first order, with each right child directly after its left sibling.

    A leaf is its own left child and has an infinite threshold, so rows that reach it stay there.
    """

    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray


def build_tree(nodes: dict[str, np.ndarray]) -> Tree:
    """Build a :class:`Tree` from the columns of its node table, which must be sorted by ``node_no``."""
    node_ids = nodes["node_no"]

    def find_row_indices(target_ids: np.ndarray) -> np.ndarray:
        indices = np.minimum(np.searchsorted(node_ids, target_ids), len(node_ids) - 1)
        if (node_ids[indices] != target_ids).any():
            raise ValueError(
                f"tree {nodes['tree_no'][0]} refers to a node that it lacks"
            )
        return indices

    children = np.stack([nodes["left_no"], nodes["right_no"]], axis=1)
    levels = [find_row_indices(np.array([0]))]
    while len(internal_nodes := levels[-1][nodes["feature_no"][levels[-1]] >= 0]):
        levels.append(find_row_indices(children[internal_nodes].ravel()))
        if sum(map(len, levels)) > len(node_ids):
            raise ValueError(f"tree {nodes['tree_no'][0]} reaches a node twice")

    order = np.concatenate(levels)
    is_internal = nodes["feature_no"][order] >= 0
    return Tree(
        depth=len(levels) - 1,
        feature=np.where(is_internal, nodes["feature_no"][order], 0).astype(np.intp),
        threshold=np.where(is_internal, nodes["split_at"][order], np.inf),
        left=np.where(
            is_internal, 2 * np.cumsum(is_internal) - 1, np.arange(len(order))
        ),
        value=nodes["leaf_value"][order] * nodes["weight"][order],
    )


def ensemble_sum_sql(trees: Sequence[Tree], feature_exprs: Sequence[str]) -> str:
    """Return SQL that sums the leaf values of all trees, given a SQL expression for each feature."""

    def subtree_sql(tree: Tree, node: int) -> str:
        left = tree.left[node]
        if left == node:
            return literal(tree.value[node])
        goes_right = (
            f"{feature_exprs[tree.feature[node]]} > {literal(tree.threshold[node])}"
        )
        return f"IF({goes_right}, {subtree_sql(tree, left + 1)}, {subtree_sql(tree, left)})"

    return " + ".join(subtree_sql(tree, 0) for tree in trees)


def iter_leaf_values(trees: Sequence[Tree], rows: np.ndarray) -> Iterator[np.ndarray]:
    """For each tree, yield the weighted leaf value for every row of a feature matrix."""
    flat_features = np.ascontiguousarray(rows).ravel()
    row_offsets = np.arange(len(rows)) * rows.shape[1]
    for tree in trees:
        node = np.zeros(len(rows), np.intp)
        for _ in range(tree.depth):
            goes_right = flat_features.take(
                tree.feature.take(node) + row_offsets
            ) > tree.threshold.take(node)
            node = tree.left.take(node) + goes_right
        yield tree.value.take(node)


def make_ensemble_scorer(
    trees: Sequence[Tree], n_features: int, *, by_round: bool
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that sums leaf values per matrix row, or gives cumulative sums per tree if ``by_round``."""
    masks = build_leaf_masks(trees, n_features)
    tree_index = slice(None) if by_round else -1

    def score_by_traversal(rows: np.ndarray) -> np.ndarray:
        values = iter_leaf_values(trees, rows)
        return np.stack(list(values), 1).cumsum(1) if by_round else sum(values)

    def score_by_masks(rows: np.ndarray) -> np.ndarray:
        chunks = np.array_split(rows, len(rows) // _ROWS_PER_CHUNK + 1)
        return np.concatenate(
            [masks.partial_sums(chunk, tree_index) for chunk in chunks]
        )

    return score_by_traversal if masks is None else score_by_masks


def _to_matrix(vectors: pa.Array, n_features: int) -> np.ndarray:
    """Stack the non-null vectors into a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(-1, n_features)


def ensemble_sum(trees: Sequence[Tree], vector: Column, n_features: int) -> Column:
    """Sum the leaf values of all trees for a feature array. Null arrays skip scoring and return null."""
    scorer = make_ensemble_scorer(trees, n_features, by_round=False)

    @arrow_udf("double")
    def sum_of_trees(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        sums = np.zeros(len(vectors))
        sums[is_valid] = scorer(_to_matrix(vectors, n_features))
        return pa.array(sums, mask=~is_valid)

    return sum_of_trees(vector)


def ensemble_partial_sums(
    trees: Sequence[Tree], vector: Column, n_features: int
) -> Column:
    """Return an array column with the cumulative sum of leaf values after each tree."""
    scorer = make_ensemble_scorer(trees, n_features, by_round=True)

    @arrow_udf("array<double>")
    def partial_sums_of_trees(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        sums = scorer(_to_matrix(vectors, n_features))
        offsets = pa.array(np.append(0, is_valid.cumsum()) * len(trees), pa.int32())
        return pa.ListArray.from_arrays(offsets, sums.ravel(), mask=pa.array(~is_valid))

    return partial_sums_of_trees(vector)

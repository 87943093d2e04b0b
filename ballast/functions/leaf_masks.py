"""Bitmask lookup of a row's exit leaf in every tree of an ensemble, without tree traversal.

The ensemble's thresholds split each feature into bins. Each bin has a mask with one bit per leaf, set
if a value in that bin can reach the leaf. ANDing a row's masks, one per feature, leaves one set bit
per tree (Lucchese et al. 2015). This costs a few word operations per tree instead of several lookups
per level.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
from pyspark import cloudpickle

if TYPE_CHECKING:
    from ballast.functions.trees import Tree

# Pickle this module by value so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Mask size grows with bins * leaves. Tasks hold the masks instead of the nodes, using up to three times the memory.
MAX_BYTES_PER_NODE = 96
# Above this many mask words per tree, traversal is faster than reading the masks.
MAX_WORDS_PER_TREE = 4

_BITS_PER_WORD = 64


class LeafMasks(NamedTuple):
    """Sorted bin thresholds (``cuts``) and one ``masks`` row per bin for each feature. Trees never share a word.

    ``values`` has one row per word: the leaf value for each bit, followed by a zero used when no bit is set.
    """

    cuts: Sequence[np.ndarray]
    masks: Sequence[np.ndarray]
    values: np.ndarray
    last_words: np.ndarray

    def partial_sums(self, rows: np.ndarray, tree_index: int | slice) -> np.ndarray:
        """Return each row's cumulative sum of leaf values up to each selected tree. Features must be finite."""
        feature_masks = (
            masks[cuts.searchsorted(feature)]
            for cuts, masks, feature in zip(self.cuts, self.masks, rows.T)
        )
        leaf_bits = next(feature_masks)
        for mask in feature_masks:
            leaf_bits &= mask
        leaf_bits -= np.uint64(1)
        leaf_indices = np.bitwise_count(leaf_bits) + np.arange(
            0, self.values.size, _BITS_PER_WORD + 1
        )
        return (
            self.values.take(leaf_indices)
            .cumsum(axis=1)
            .take(self.last_words[tree_index], axis=1)
        )


def build_leaf_masks(trees: Sequence[Tree], n_features: int) -> LeafMasks | None:
    """Build the leaf masks for an ensemble, or return None if they would be too large or too slow."""
    n_leaves = np.array([len(tree.left) // 2 + 1 for tree in trees])
    word_offsets = np.append(0, np.cumsum(-(-n_leaves // _BITS_PER_WORD)))
    n_words = word_offsets[-1]
    roots = np.cumsum([0, *(len(tree.left) for tree in trees[:-1])])
    reindexed = (
        (tree.feature, tree.threshold, tree.left + root, tree.value)
        for tree, root in zip(trees, roots)
    )
    feature, threshold, left, value = map(np.concatenate, zip(*reindexed))
    is_leaf = left == np.arange(len(left))
    cuts = [
        np.unique(threshold[~is_leaf & (feature == feature_index)])
        for feature_index in range(n_features)
    ]
    n_bytes = 8 * n_words * (n_features + sum(map(len, cuts)))
    if n_words > MAX_WORDS_PER_TREE * len(trees) or n_bytes > MAX_BYTES_PER_NODE * len(
        left
    ):
        return None

    bit_positions = np.arange(n_leaves.sum()) + np.repeat(
        _BITS_PER_WORD * word_offsets[:-1] - n_leaves.cumsum() + n_leaves, n_leaves
    )
    word, bit = np.divmod(bit_positions, _BITS_PER_WORD)
    values = np.zeros((n_words, _BITS_PER_WORD + 1))
    values[word, bit] = value[is_leaf]

    levels = [roots[~is_leaf[roots]]]
    while len(levels[-1]):
        children = np.concatenate([left[levels[-1]], left[levels[-1]] + 1])
        levels.append(children[~is_leaf[children]])

    def build_feature_masks(feature_index: int) -> np.ndarray:
        """Build one mask per bin by toggling each leaf's bit at both ends of the bin range that reaches it."""
        start = np.zeros(len(left), np.intp)
        stop = np.full(len(left), len(cuts[feature_index]) + 1)
        for nodes in levels:
            for children in (left[nodes], left[nodes] + 1):
                start[children], stop[children] = start[nodes], stop[nodes]
            nodes = nodes[feature[nodes] == feature_index]
            first_right_bin = np.clip(
                cuts[feature_index].searchsorted(threshold[nodes]) + 1,
                start[nodes],
                stop[nodes],
            )
            stop[left[nodes]] = start[left[nodes] + 1] = first_right_bin
        toggles = np.zeros((len(cuts[feature_index]) + 2, n_words), np.uint64)
        for boundary in (start, stop):
            np.bitwise_xor.at(
                toggles,
                (boundary[is_leaf], word),
                np.uint64(1) << bit.astype(np.uint64),
            )
        return np.bitwise_xor.accumulate(toggles[:-1])

    return LeafMasks(
        cuts,
        [build_feature_masks(feature_index) for feature_index in range(n_features)],
        values,
        word_offsets[1:] - 1,
    )

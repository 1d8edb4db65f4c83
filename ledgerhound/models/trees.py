"""Array-based regression trees and split finding. This module is pickled by value and shipped to executors."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of tree levels whose branch decisions are packed into a single lookup index.
_LEVELS_PER_LOOKUP = 12

# Above this many splits in a level, it pays to filter out the nodes that no row reaches.
_SMALL_TREE_SPLITS = 6


class Tree(NamedTuple):
    """A binary tree stored as parallel arrays indexed by node.

    A row goes to ``left[node]``, or to ``left[node] + 1`` if its ``feature`` exceeds the ``threshold``.
    A leaf is its own left child and has an infinite threshold. Nodes from ``first_open`` onwards form the deepest
    level, which is the only one that can still be split.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    first_open: int

    @classmethod
    def root(cls) -> Tree:
        return cls(
            np.zeros(1, np.intp),
            np.full(1, np.inf),
            np.zeros(1, np.intp),
            np.zeros(1),
            0,
            0,
        )

    @property
    def is_split(self) -> np.ndarray:
        return self.left != np.arange(len(self.left))

    def split(
        self, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
    ) -> Tree:
        """Return a copy with a new level containing two children for each of ``nodes``, in order."""
        size, num_new = len(self.left), 2 * len(nodes)
        feature = np.concatenate([self.feature, np.zeros(num_new, np.intp)])
        threshold = np.concatenate([self.threshold, np.full(num_new, np.inf)])
        left = np.concatenate([self.left, np.arange(size, size + num_new)])
        feature[nodes], threshold[nodes], left[nodes] = (
            features,
            thresholds,
            np.arange(size, size + num_new, 2),
        )
        return Tree(
            feature, threshold, left, self.value, self.depth + bool(num_new), size
        )


class SplitCandidates(NamedTuple):
    """Candidate split thresholds (cuts) for all features, sorted by feature and then by ascending ``value``.

    A row's bin for a feature is the number of that feature's cuts it exceeds, so it exceeds a cut if and only if
    its bin exceeds the cut's ``rank``. ``starts`` holds each feature's offset into the cuts.
    """

    feature: np.ndarray
    rank: np.ndarray
    value: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, thresholds: Sequence[Sequence[float]]) -> SplitCandidates:
        sizes = np.array([len(feature_cuts) for feature_cuts in thresholds], np.intp)
        starts = np.concatenate([[0], sizes.cumsum()])
        feature = np.repeat(np.arange(len(sizes)), sizes)
        return cls(
            feature,
            np.arange(len(feature)) - starts[feature],
            np.concatenate([[], *thresholds]),
            starts,
        )

    @classmethod
    def used_by(cls, trees: Sequence[Tree]) -> SplitCandidates:
        """Collect the distinct splits used by trees whose thresholds are feature values."""
        feature = np.concatenate([tree.feature[tree.is_split] for tree in trees])
        threshold = np.concatenate([tree.threshold[tree.is_split] for tree in trees])
        return cls.of(
            [
                np.unique(threshold[feature == index])
                for index in range(feature.max(initial=-1) + 1)
            ]
        )

    def bins_of(self, matrix: np.ndarray) -> np.ndarray:
        bins = np.zeros(matrix.shape, np.uint8, order="F")
        for index in np.unique(self.feature):
            feature_cuts = self.value[self.starts[index] : self.starts[index + 1]]
            bins[:, index] = np.searchsorted(feature_cuts, matrix[:, index])
        return bins

    def in_values(self, tree: Tree) -> Tree:
        """Convert a tree's thresholds from bin indices to feature values."""
        is_split = np.isfinite(tree.threshold)
        threshold = tree.threshold.copy()
        threshold[is_split] = self.value[
            self.starts[tree.feature[is_split]] + threshold[is_split].astype(np.intp)
        ]
        return tree._replace(threshold=threshold)

    def in_bins(self, tree: Tree) -> Tree:
        """Convert a tree's thresholds from feature values to bin indices; the inverse of ``in_values``."""
        is_split = tree.is_split
        threshold = tree.threshold.copy()
        for index in np.unique(tree.feature[is_split]):
            feature_cuts = self.value[self.starts[index] : self.starts[index + 1]]
            nodes = is_split & (tree.feature == index)
            threshold[nodes] = np.searchsorted(feature_cuts, threshold[nodes])
        return tree._replace(threshold=threshold)

    def exceeding(self, matrix: np.ndarray) -> np.ndarray:
        """Return a bitmask per cut marking the rows that exceed it, in ``pack_bits`` format."""
        columns = np.ascontiguousarray(matrix.T)
        cuts_by_feature = np.split(self.value, self.starts[1:-1])
        masks = [
            pack_bits(column > feature_cuts[:, None])
            for column, feature_cuts in zip(columns, cuts_by_feature)
        ]
        return np.concatenate([pack_bits(np.zeros((0, len(matrix)), bool)), *masks])

    def best_splits(
        self,
        histograms: np.ndarray,
        feature_mask: np.ndarray,
        l2_reg: float,
        min_hessian: float,
    ) -> np.ndarray:
        """Return each node's best cut (-1 if none) and the gradient and Hessian sums of both children.

        ``histograms`` is indexed by (gradient or Hessian, node, cell). Only features in ``feature_mask`` are
        considered, and each child needs a Hessian sum of at least ``min_hessian``.
        """
        totals = histograms[:, :, -1:]
        suffix_sums = histograms[:, :, ::-1].cumsum(axis=2)[:, :, ::-1]
        # The last cell represents no split: the right child is empty and the gain is zero.
        right = (
            suffix_sums
            - suffix_sums[
                :, :, np.append(self.starts[self.feature + 1], len(self.value))
            ]
        )
        left = totals - right
        gains = sum(
            sign * sums[0] ** 2 / (sums[1] + l2_reg)
            for sign, sums in ((1, left), (1, right), (-1, totals))
        )
        gains[
            (np.minimum(left[1], right[1]) < min_hessian)
            | ~np.append(feature_mask[self.feature], False)
        ] = 0
        nodes = np.arange(len(gains))
        best = gains.argmax(axis=1)
        selected_cuts = np.where(gains[nodes, best] > 0, best, -1)
        return np.column_stack(
            [selected_cuts, *left[:, nodes, best], *right[:, nodes, best]]
        )


class LeafRouter:
    """Routes rows to the leaves of a tree with binned thresholds, using bitmasks to process 64 rows at a time.

    Empty branches are skipped, so batches of similar rows traverse a large tree quickly.
    """

    def __init__(self, tree: Tree, cuts: SplitCandidates) -> None:
        self.depth = tree.depth
        self.left = tree.left
        self.is_split = tree.is_split
        self.cuts = cuts.starts[tree.feature] + np.where(
            self.is_split, tree.threshold, 0
        ).astype(np.intp)
        self.children = np.array([tree.left, tree.left + self.is_split])
        self.by_turns = np.zeros(1, np.intp)
        for _ in range(min(tree.depth, _LEVELS_PER_LOOKUP)):
            self.by_turns = self.children.take(self.by_turns, axis=1).ravel()

    def turns(self, cut_masks: np.ndarray) -> np.ndarray:
        """Return a bitmask per traversed level marking the rows that branch right, in ``pack_bits`` format."""
        nodes = np.zeros(1, np.intp)
        num_words = cut_masks.shape[1]
        node_masks = np.full((1, num_words), 2**64 - 1, np.uint64)
        decisions = np.empty((self.depth, num_words), np.uint64)
        for level, level_decisions in enumerate(decisions):
            (active,) = self.is_split[nodes].nonzero()
            if len(active) > _SMALL_TREE_SPLITS:
                active = active[
                    np.bitwise_or.reduce(node_masks, axis=1)[active].nonzero()
                ]
            if not len(active):
                return decisions[:level]
            nodes = nodes[active]
            child_masks = np.empty((2 * len(active), num_words), np.uint64)
            left = child_masks[: len(active)]
            right = child_masks[len(active) :]
            node_masks.take(active, axis=0, out=left, mode="wrap")
            cut_masks.take(self.cuts[nodes], axis=0, out=right, mode="wrap")
            right &= left
            left ^= right
            np.bitwise_or.reduce(right, axis=0, out=level_decisions)
            nodes = self.children.take(nodes, axis=1).ravel()
            node_masks = child_masks
        return decisions

    def pick(
        self, node_values: np.ndarray, cut_masks: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Look up each row's leaf in ``node_values``, given the bitmasks from ``SplitCandidates.exceeding``."""
        decisions = np.unpackbits(
            self.turns(cut_masks).view(np.uint8), axis=1, count=num_rows
        )
        paths = _pack_byte(decisions[:8])
        if len(decisions) > 8:
            paths = (
                _pack_byte(decisions[8:_LEVELS_PER_LOOKUP]).astype(np.uint16) * 256
                + paths
            )
        if len(decisions) <= _LEVELS_PER_LOOKUP:
            return node_values[self.by_turns].take(paths, mode="clip")
        nodes = self.by_turns[paths]
        for level_decisions in decisions[_LEVELS_PER_LOOKUP:]:
            nodes = self.left[nodes] + level_decisions
        return node_values[nodes]


def _pack_byte(flags: np.ndarray) -> np.ndarray:
    """Pack up to eight rows of 0/1 flags into one byte per column, with the first row as the lowest bit."""
    packed = np.zeros(flags.shape[1], np.uint8)
    for row in flags[::-1]:
        packed += packed
        packed += row
    return packed


def pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into zero-padded 64-bit words, one bit per element."""
    size = flags.shape[-1]
    words = np.zeros((*flags.shape[:-1], (size + 63) // 64), np.uint64)
    words.view(np.uint8)[..., : (size + 7) // 8] = np.packbits(flags, axis=-1)
    return words

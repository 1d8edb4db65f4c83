"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), fitted on a table of n-gram counts.

Each byte is decomposed into eight binary decisions, each with its own context tree over the preceding bytes. A node's
weighted probability is the mean of its Krichevsky-Trofimov (KT) estimate and the product of its children's weighted
probabilities. Prediction mixes the estimates along a context's path using the resulting posterior weights.

An n-gram is ``depth`` context bytes plus the predicted byte, packed into one little-endian integer. A node id encodes
the decision, then the context from newest to oldest byte, so shifting right by one byte gives the parent id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.llm.batches import rebatch_by_key

# Subtrees rooted at this depth are weighted independently, across up to 65,536 tasks.
SUBTREE_DEPTH = 2
MAX_DEPTH = 6

_GRAM_BATCH_SIZE = 1 << 14


@dataclass(frozen=True, eq=False)
class _TreeLevel:
    """The nodes at one depth, sorted by id, with their counts of zeros and ones."""

    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        counts: np.ndarray,
        log_children: np.ndarray | None = None,
    ) -> _TreeLevel:
        log_kt = _log_kt_probability(counts)
        if log_children is None:
            return cls(nodes, counts, log_kt, np.ones(len(nodes)))
        log_total = np.logaddexp(log_kt, log_children)
        return cls(nodes, counts, log_total - math.log(2), np.exp(log_kt - log_total))

    def parents(self) -> tuple[_TreeLevel, np.ndarray]:
        """Return the parent level and the index of each node's parent within it."""
        nodes, parent_indices = np.unique(self.nodes >> 8, return_inverse=True)
        counts = np.column_stack(
            [np.bincount(parent_indices, column) for column in self.counts.T]
        )
        return (
            _TreeLevel.of(
                nodes, counts, np.bincount(parent_indices, self.log_weighted)
            ),
            parent_indices,
        )

    def predict(
        self,
        node_indices: np.ndarray,
        bits: np.ndarray,
        child_probs: np.ndarray | float,
    ) -> np.ndarray:
        """Mix the selected nodes' KT estimates for ``bits`` with the predictions from their subtrees."""
        kt_probs = (self.counts[node_indices, bits] + 0.5) / (
            self.counts[node_indices, 0] + self.counts[node_indices, 1] + 1
        )
        return (
            self.own_share[node_indices] * kt_probs
            + (1 - self.own_share[node_indices]) * child_probs
        )


def gram_log_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Compute the ``log10_probability`` of the last byte of each ``gram``, including those with a ``count`` of 0.

    ``counts`` is read twice. The first pass aggregates the subtrees into the top two levels, which have at most
    255 * 257 nodes regardless of corpus size. The second mixes each subtree's predictions with those of the top levels.
    """
    subtree_key = F.shiftright("gram", 8 * (depth - SUBTREE_DEPTH)).bitwiseAND(
        256**SUBTREE_DEPTH - 1
    )
    subtrees = (
        counts.select("gram", "count", subtree_key.alias("subtree"))
        .repartition("subtree")
        .sortWithinPartitions("subtree")
    )

    def compute_root_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for grams in rebatch_by_key(batches, "subtree", _GRAM_BATCH_SIZE):
            for root_level, *_ in _compute_subtree_probabilities(grams, depth):
                columns = [
                    root_level.nodes >> 8,
                    *root_level.counts.T,
                    root_level.log_weighted,
                ]
                yield pa.record_batch(
                    columns, ["parent", "zeros", "ones", "log_weighted"]
                )

    parent_totals = (
        subtrees.mapInArrow(
            compute_root_stats,
            "parent long, zeros double, ones double, log_weighted double",
        )
        .groupBy("parent")
        .sum("zeros", "ones", "log_weighted")
    )
    nodes, zeros, ones, log_children = (
        column.to_numpy()
        for column in parent_totals.toArrow().sort_by("parent").columns
    )
    order1_level = _TreeLevel.of(nodes, np.column_stack([zeros, ones]), log_children)
    order0_level, parent_indices = order1_level.parents()

    def compute_log_probabilities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for grams in rebatch_by_key(batches, "subtree", _GRAM_BATCH_SIZE):
            log_probs = np.zeros(len(grams))
            for (
                root_level,
                root_indices,
                bits,
                bit_probs,
            ) in _compute_subtree_probabilities(grams, depth):
                order1_indices = np.searchsorted(
                    order1_level.nodes, root_level.nodes >> 8
                )[root_indices]
                log_probs += np.log10(
                    order0_level.predict(
                        parent_indices[order1_indices],
                        bits,
                        order1_level.predict(order1_indices, bits, bit_probs),
                    )
                )
            yield pa.record_batch(
                {"gram": grams["gram"], "log10_probability": log_probs}
            )

    return subtrees.mapInArrow(
        compute_log_probabilities, "gram long, log10_probability double"
    )


def _compute_subtree_probabilities(
    grams: pa.RecordBatch, depth: int
) -> Iterator[tuple[_TreeLevel, np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the eight bits, yield the subtree roots and each n-gram's root index, bit and bit probability."""
    symbols, contexts = np.divmod(grams["gram"].to_numpy(), 256**depth)
    gram_counts = grams["count"].to_numpy()
    for bit_position in reversed(range(8)):
        decisions = (256 + symbols) >> (bit_position + 1)
        bits = (symbols >> bit_position) & 1
        nodes, node_indices = np.unique(
            decisions * 256**depth + contexts, return_inverse=True
        )
        level = _TreeLevel.of(
            nodes,
            np.bincount(2 * node_indices + bits, gram_counts, 2 * len(nodes)).reshape(
                -1, 2
            ),
        )
        bit_probs = level.predict(node_indices, bits, 0.0)
        for _ in range(depth - SUBTREE_DEPTH):
            level, parent_indices = level.parents()
            node_indices = parent_indices[node_indices]
            bit_probs = level.predict(node_indices, bits, bit_probs)
        yield level, node_indices, bits, bit_probs


def _log_kt_probability(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given counts of zeros and ones."""
    zeros, ones = counts.T
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values.tolist()), np.float64)[
        inverse_indices
    ]

"""Gradient boosting that trains multiple models, and all levels of their trees, in shared passes over the data.

Each pass is one Spark aggregation. Tasks aggregate gradients into histograms, the histograms are shuffled by node
and merged, and only each node's best split is collected. Every pass starts a new tree and grows all unfinished
trees by one level, so n trees of depth d take n + d - 1 passes rather than n * d. A tree's upper splits therefore
use gradients that are a few trees stale; its last level and its leaf values account for all preceding trees.

Gradients are quantized to multiples of a power of two so that their sums are exact, and rows are sampled by a hash
of their id. The trees are therefore independent of row order, partitioning and the number of tasks.
"""

from __future__ import annotations

import gc
import json
import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial, reduce
from itertools import accumulate, chain, count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerhound.models.histograms import (
    GradientHistogram,
    FeaturePacking,
    group_trees_by_slots,
    find_sparse_row_indices,
)
from ledgerhound.models.trees import SplitCandidates, LeafRouter, Tree
from ledgerhound.models.vectors import to_array_column, to_matrix
from ledgerhound.schema import DEFAULT_SEED
from ledgerhound.session import (
    batches_of,
    delete_checkpoint,
    map_concurrently,
    materialize,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark config key for the number of tasks per pass. Defaults to the number of cores in the cluster.
TRAINING_PARTITIONS = "spark.ledgerhound.trainingPartitions"

# Split candidates are quantiles of about this many rows, sampled by id. All rows are used to choose among them.
_QUANTILE_ROWS = 20_000

# Checkpoint interval for per-row log-odds. Trees finished since the last checkpoint are sent in the task closure.
_PASSES_PER_CHECKPOINT = 12

# Bytes a task buffers per layout before clustering the rows into blocks of similar rows.
_GATHERED_BYTES = 32 << 20

# Send about one block per Arrow batch. Concatenating blocks into large batches costs as much as aggregating them.
_BATCH_BYTES = 1 << 20

_GRADIENT_STEP = 2.0**-20
_BLOCK_ROWS = 64_000
_MIXED_ROWS = 500
_NODES_PER_ROW = 32
_ALL_NODES = -1
_MAX_WALKED_OBJECTS = 30_000

_PIECES = "task int, layout int, ids binary, signed_weights binary, codes binary"
_BLOCKS = "layout int, ids binary, weights binary, weight_numbers binary, codes binary, log_odds binary"
_SUMS = "fit int, tree int, first_node int, sums binary"


@dataclass(frozen=True, order=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees with log loss.

    Each tree samples ``row_share`` of the rows and ``feature_share`` of the features. ``penalty`` is the L2
    regularization on leaf values. ``min_curvature`` is the minimum Hessian sum in each child, which prevents
    further splits where rows are already predicted well.
    """

    learning_rate: float = 0.1
    max_depth: int = 10
    n_estimators: int = 100
    row_share: float = 1.0
    feature_share: float = 1.0
    penalty: float = 1.0
    min_curvature: float = 1.0
    bins: int = 64
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            min(self.max_depth, self.n_estimators) < 1
            or self.penalty <= 0
            or not 2 <= self.bins <= 256
        ):
            raise ValueError(
                f"Depth, trees and penalty must be positive and bins from 2 to 256, got {self}"
            )


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of label 1."""

    trees: list[Tree]

    def log_odds(self, inputs: Column) -> Column:
        """Predict the log-odds for inputs given as an array or as ``compact_inputs``."""
        return staged_log_odds(inputs, [(self, [len(self.trees)])])[0]

    @cached_property
    def routers(self) -> tuple[SplitCandidates, list[LeafRouter]]:
        split_candidates = SplitCandidates.used_by(self.trees)
        return split_candidates, [
            LeafRouter(split_candidates.in_bins(tree), split_candidates)
            for tree in self.trees
        ]

    def running_log_odds(self, arrays: pa.Array) -> Iterator[np.ndarray]:
        """Iterate over the cumulative log-odds of a batch of inputs after each tree. Runs on executors."""
        _warm_up_allocator()
        split_candidates, routers = self.routers
        exceeding = split_candidates.exceeding(to_matrix(arrays))
        return accumulate(
            router.pick(tree.value, exceeding, len(arrays))
            for tree, router in zip(self.trees, routers)
        )

    def to_json(self) -> str:
        return json.dumps(
            [[np.asarray(part).tolist() for part in tree] for tree in self.trees]
        )

    @classmethod
    def from_json(cls, text: str) -> BoostedTrees:
        return cls(
            [
                Tree(*map(np.array, arrays), depth, first_open)
                for *arrays, depth, first_open in json.loads(text)
            ]
        )


def staged_log_odds(
    inputs: Column, stages: Sequence[tuple[BoostedTrees, Sequence[int]]]
) -> Column:
    """Return an array column of each model's log-odds at each of its given tree counts, in order."""

    @F.arrow_udf("array<double>")
    def log_odds(arrays: pa.Array) -> pa.Array:
        columns = []
        for model, tree_counts in stages:
            totals = {
                n: scores
                for n, scores in enumerate(model.running_log_odds(arrays), 1)
                if n in tree_counts
            }
            columns += [totals[n] for n in tree_counts]
        return pa.ListArray.from_arrays(
            len(columns) * np.arange(len(arrays) + 1), np.column_stack(columns).ravel()
        )

    return log_odds(inputs)


def training_partitions(spark: SparkSession) -> int:
    """Return the session's ``TRAINING_PARTITIONS`` setting, or the default parallelism if it is unset."""
    return int(
        spark.conf.get(TRAINING_PARTITIONS, str(spark.sparkContext.defaultParallelism))
    )


def fit_boosted_trees(
    tables: Sequence[DataFrame], candidates: Sequence[Boosting]
) -> list[list[BoostedTrees]]:
    """Train one model per hyperparameter candidate on each table.

    Each table needs a hashed ``id``, ``inputs`` as an array or as ``compact_inputs``, and a ``signed_weight`` that is
    negative for label 0. It is scanned three times, so materialize it first if it is expensive to compute.
    """
    spark = tables[0].sparkSession
    num_partitions = training_partitions(spark)
    row_counts = map_concurrently(spark, lambda df: df.count(), tables)
    keys = [
        (i, bins)
        for i in range(len(tables))
        for bins in sorted({params.bins for params in candidates})
    ]
    quantiles = map_concurrently(
        spark,
        lambda key: _quantile_cuts(tables[key[0]], row_counts[key[0]], key[1]),
        keys,
    )
    split_candidates = dict(zip(keys, quantiles))
    fits = [
        _FitState(i, params, split_candidates[i, params.bins])
        for i in range(len(tables))
        for params in candidates
    ]
    fit_indices = defaultdict(list)
    for fit_idx, fit in enumerate(fits):
        fit_indices[fit.table, fit.settings.bins].append(fit_idx)
    layouts = [
        _BinnedTable(key[0], FeaturePacking.of(split_candidates[key]), fit_indices[key])
        for key in keys
    ]

    blocks = materialize(
        _build_partitioned_blocks(tables, row_counts, layouts, fits, num_partitions)
    )
    models = [BoostedTrees([]) for _ in fits]
    for pass_no in count():
        for fit in fits:
            fit.begin(pass_no)
        if not any(fit.growing for fit in fits):
            delete_checkpoint(blocks)
            return [
                models[start : start + len(candidates)]
                for start in range(0, len(fits), len(candidates))
            ]
        for (fit_idx, tree_idx), rows in groupby(
            _run_training_pass(blocks, layouts, fits, num_partitions),
            lambda row: row[:2],
        ):
            if finished_tree := fits[fit_idx].deepen(
                tree_idx, {row.first_node: np.frombuffer(row.sums) for row in rows}
            ):
                models[fit_idx].trees.append(
                    fits[fit_idx].cuts.in_values(finished_tree)
                )
        if max(len(fit.recent) for fit in fits) >= _PASSES_PER_CHECKPOINT:
            previous_blocks = blocks
            with batches_of(spark, _BATCH_BYTES):
                blocks = materialize(
                    previous_blocks.mapInArrow(
                        partial(_update_log_odds, layouts, fits), _BLOCKS
                    )
                )
            delete_checkpoint(previous_blocks)
            fits = [replace(fit, recent=[]) for fit in fits]


class _BinnedTable(NamedTuple):
    """One binning of a table. Its rows are stored once, along with the log-odds of each of the ``fits`` using them."""

    table: int
    packing: FeaturePacking
    fits: list[int]


@dataclass(eq=False)
class _FitState:
    """Training state of one fit: unfinished trees by index, and finished trees not yet in the checkpointed log-odds."""

    table: int
    settings: Boosting
    cuts: SplitCandidates
    growing: dict[int, Tree] = field(default_factory=dict)
    recent: list[Tree] = field(default_factory=list)
    pass_no: int = 0

    def begin(self, pass_no: int) -> None:
        self.pass_no = pass_no
        if pass_no < self.settings.n_estimators:
            self.growing[pass_no] = Tree.root()

    def finishes(self, tree_idx: int) -> bool:
        return self.pass_no == tree_idx + self.settings.max_depth - 1

    def drawn_features(self, tree_idx: int) -> np.ndarray:
        num_features = len(self.cuts.starts) - 1
        order = np.random.default_rng(
            [self.settings.seed % 2**64, tree_idx]
        ).permutation(num_features)
        return order < max(1, int(num_features * self.settings.feature_share))

    def row_draw(self, tree_idx: int) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps row ids to a tree's sampling mask.

        The ids are already hashed, so multiplying them by a random odd number gives a new sample.
        """
        multiplier = (
            np.random.default_rng([self.settings.seed % 2**64, tree_idx]).integers(
                2**64, dtype=np.uint64
            )
            | 1
        )
        return lambda ids: ids * multiplier <= int(self.settings.row_share * 2.0**64)

    def deepen(self, tree_idx: int, results: dict[int, np.ndarray]) -> Tree | None:
        """Apply the results of a pass to a tree. Return the tree if it is now finished, otherwise None."""
        tree = self.growing.pop(tree_idx)
        totals = results.pop(_ALL_NODES, None)
        splits = np.concatenate([[], *results.values()]).reshape(-1, 5)
        node_offsets = np.flatnonzero(splits[:, 0] >= 0)
        split_indices = splits[node_offsets, 0].astype(np.intp)
        tree = tree.split(
            tree.first_open + node_offsets,
            self.cuts.feature[split_indices],
            self.cuts.rank[split_indices],
        )
        if totals is None:
            self.growing[tree_idx] = tree
            return None
        gradients, hessians = np.hstack(
            [totals.reshape(2, -1), splits[node_offsets, 1:].reshape(-1, 2).T]
        )
        value = (
            -self.settings.learning_rate
            * gradients
            / (hessians + self.settings.penalty)
        )
        self.recent.append(tree._replace(value=value))
        return self.recent[-1]


def _quantile_cuts(df: DataFrame, size: int, bins: int) -> SplitCandidates:
    """Compute each feature's quantiles, including its minimum, which is the only threshold a rare indicator needs."""
    sample_df = df.filter(
        F.pmod(F.xxhash64(F.lit("cuts"), "id"), F.lit(max(size, 1))) < _QUANTILE_ROWS
    )
    sorted_values = F.col("ascending")
    steps = F.sequence(F.lit(0), F.lit(bins - 2))
    stride = F.size(sorted_values) / (bins - 1)
    quantiles = F.array_distinct(
        F.transform(
            steps, lambda step: F.get(sorted_values, (step * stride).cast("int"))
        )
    )
    # Use an outer explode, or Spark would compute every row's inputs for a non-empty check before sampling.
    feature_quantiles = sorted(
        sample_df.select(F.posexplode_outer(to_array_column(df, "inputs")))
        .groupBy("pos")
        .agg(F.sort_array(F.collect_list("col")).alias("ascending"))
        .select("pos", quantiles)
        .collect()
    )
    return SplitCandidates.of(
        [values for feature_idx, values in feature_quantiles if feature_idx is not None]
    )


def _build_partitioned_blocks(
    tables: Sequence[DataFrame],
    row_counts: list[int],
    layouts: list[_BinnedTable],
    fits: list[_FitState],
    num_partitions: int,
) -> DataFrame:
    """Bin the rows and pack them into blocks, giving each layout a range of partitions proportional to its cost.

    This balances the load across tasks, while each task shuffles histograms for only a few layouts.
    """
    costs = [
        1
        + row_counts[layout.table]
        * len(layout.packing.sizes)
        * sum(fits[i].settings.max_depth for i in layout.fits)
        for layout in layouts
    ]
    edges = num_partitions * np.cumsum([0, *costs]) / sum(costs)
    samples_rows = any(fit.settings.row_share < 1 for fit in fits)
    chunk_dfs = (
        tables[layout.table].mapInArrow(
            partial(_to_binned_chunks, i, layout.packing, edges, samples_rows), _PIECES
        )
        for i, layout in enumerate(layouts)
    )
    partitioned_df = reduce(DataFrame.union, chunk_dfs).repartitionById(
        num_partitions, "task"
    )
    return partitioned_df.mapInArrow(
        lambda batches: _cluster_blocks(layouts, _merge_chunks_into_blocks(batches)),
        _BLOCKS,
    )


def _run_training_pass(
    blocks: DataFrame,
    layouts: list[_BinnedTable],
    fits: list[_FitState],
    num_partitions: int,
) -> list[Row]:
    """Collect the best split of each open node, and the node totals of trees that finish in this pass.

    Returns sorted rows of (fit, tree, first_node, sums).
    """
    fits_without_trees = [replace(fit, growing={}, recent=[]) for fit in fits]
    with batches_of(blocks.sparkSession, _BATCH_BYTES):
        return sorted(
            blocks.mapInArrow(partial(_histograms, layouts, fits), _SUMS)
            .repartition(num_partitions, "fit", "tree", "first_node")
            .mapInArrow(partial(_find_best_splits, fits_without_trees), _SUMS)
            .collect()
        )


def _warm_up_allocator() -> None:
    """Allocate and free a large array so that glibc reuses memory for smaller ones instead of mapping new pages."""
    np.empty(30 << 20, np.uint8)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    # Workers run garbage collection after every task. These tasks are so short that scanning the imported
    # libraries' objects each time would double their cost, so freeze those objects once.
    if len(gc.get_objects()) > _MAX_WALKED_OBJECTS:
        gc.freeze()
    _warm_up_allocator()
    for batch in batches:
        for scalars in zip(*batch.columns):
            values = (
                (
                    value.as_buffer()
                    if isinstance(value, pa.BinaryScalar)
                    else value.as_py()
                )
                for value in scalars
            )
            yield dict(zip(batch.schema.names, values))


def _to_record_batch(rows: list[dict]) -> pa.RecordBatch:
    def to_arrow_array(values: list) -> pa.Array:
        return (
            pa.array(values, pa.int32())
            if isinstance(values[0], int)
            else pa.array(map(bytes, values), pa.binary())
        )

    return pa.record_batch(
        {name: to_arrow_array([row[name] for row in rows]) for name in rows[0]}
    )


def _to_binned_chunks(
    layout: int,
    packing: FeaturePacking,
    edges: np.ndarray,
    with_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        arrays = {
            "ids": batch["id"].to_numpy() if with_ids else np.zeros(0),
            "signed_weights": batch["signed_weight"].to_numpy(),
            "codes": np.ascontiguousarray(
                packing.codes_of(to_matrix(batch["inputs"])).T
            ),
        }
        partition_ids = np.linspace(
            edges[layout], edges[layout + 1], len(batch), endpoint=False
        ).astype(int)
        tasks, starts = np.unique(partition_ids, return_index=True)
        yield _to_record_batch(
            [
                {"task": task, "layout": layout}
                | {name: array[start:end].tobytes() for name, array in arrays.items()}
                for task, start, end in zip(
                    tasks.tolist(), starts, [*starts[1:], len(batch)]
                )
            ]
        )


def _merge_chunks_into_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge chunks into blocks of about ``_GATHERED_BYTES``. The initial log-odds are all 0 and are left empty."""
    buffers_by_layout: dict[int, dict[str, bytearray]] = defaultdict(
        lambda: defaultdict(bytearray)
    )

    def flush_block(layout: int) -> pa.RecordBatch:
        buffers = buffers_by_layout.pop(layout)
        weights, weight_indices = np.unique(
            np.frombuffer(buffers["signed_weights"]), return_inverse=True
        )
        arrays = {
            "ids": buffers["ids"],
            "weights": weights.tobytes(),
            "weight_numbers": weight_indices.astype(
                np.min_scalar_type(len(weights))
            ).tobytes(),
            "codes": np.frombuffer(buffers["codes"], np.uint8)
            .reshape(len(weight_indices), -1)
            .T.tobytes(),
        }
        return _to_record_batch([{"layout": layout, **arrays, "log_odds": b""}])

    for chunk in _iter_rows(batches):
        buffers = buffers_by_layout[chunk["layout"]]
        for name in "ids", "signed_weights", "codes":
            buffers[name] += chunk[name]
        if sum(map(len, buffers.values())) >= _GATHERED_BYTES:
            yield flush_block(chunk["layout"])
    yield from map(flush_block, list(buffers_by_layout))


def _cluster_blocks(
    layouts: list[_BinnedTable], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split new blocks into clusters of at most ``_BLOCK_ROWS`` similar rows, each reaching only a few tree nodes.

    A small block of evenly sampled rows is emitted first, because a pass uses its first block to estimate which
    nodes hold many rows.
    """
    for row in _iter_rows(batches):
        packing = layouts[row["layout"]].packing
        codes = np.frombuffer(row["codes"], np.uint8).reshape(len(packing.sizes), -1)
        indices = np.arange(codes.shape[1], dtype=np.int32)
        if len(indices) <= _BLOCK_ROWS:
            yield _to_record_batch([row])
            continue
        columns = {
            name: np.frombuffer(row[name], np.uint8).reshape(len(indices), -1)
            for name in ("ids", "weight_numbers")
        }
        is_sampled = indices % math.ceil(len(indices) / _MIXED_ROWS) == 0
        for block_indices in chain(
            [indices[is_sampled]],
            packing.similar_rows(codes, indices[~is_sampled], _BLOCK_ROWS),
        ):
            arrays = {
                name: values[block_indices].tobytes()
                for name, values in columns.items()
            }
            yield _to_record_batch(
                [row | arrays | {"codes": codes.take(block_indices, axis=1).tobytes()}]
            )


class _Block:
    """A stored block deserialized into NumPy arrays."""

    def __init__(self, row: dict, layout: _BinnedTable) -> None:
        weights = np.frombuffer(row["weights"])
        self.signed_weights = weights.take(
            np.frombuffer(row["weight_numbers"], np.min_scalar_type(len(weights)))
        )
        self.size = len(self.signed_weights)
        self.ids = np.frombuffer(row["ids"], np.uint64)
        self.codes = np.frombuffer(row["codes"], np.uint8).reshape(-1, self.size)
        self.rare = find_sparse_row_indices(self.codes)
        self.exceeding = layout.packing.exceeding(self.codes)
        self.stored_log_odds = dict(
            zip(layout.fits, np.frombuffer(row["log_odds"]).reshape(-1, self.size))
        )


class _PartitionAggregator:
    """Aggregates gradients over the blocks of one partition for all unfinished trees of one fit."""

    def __init__(self, fit_idx: int, fit: _FitState, packing: FeaturePacking) -> None:
        self.number = fit_idx
        self.fit = fit
        self.recent = [(tree.value, LeafRouter(tree, fit.cuts)) for tree in fit.recent]
        self.open = {
            key: size
            for key, tree in fit.growing.items()
            if (size := len(tree.left) - tree.first_open)
        }
        self.totals = {
            key: np.zeros(len(tree.left) + 1, complex)
            for key, tree in fit.growing.items()
            if fit.finishes(key)
        }
        self.routers = {
            key: LeafRouter(fit.growing[key], fit.cuts)
            for key in self.open | self.totals
        }
        self.draws = {
            key: fit.row_draw(key) for key in self.routers if fit.settings.row_share < 1
        }
        self.slots = {key: self._slots_by_node(key) for key in self.open}
        self.groups: list[tuple[dict[int, int], GradientHistogram]] = []
        for slot_counts in group_trees_by_slots(
            {key: int(slots[-1]) + 1 for key, slots in self.slots.items()}
        ):
            first_histogram = self.groups[0][1] if self.groups else None
            self.groups.append(
                (
                    slot_counts,
                    GradientHistogram(
                        packing, math.prod(slot_counts.values()), first_histogram
                    ),
                )
            )

    def _slots_by_node(self, key: int) -> np.ndarray:
        """Map each node to a histogram slot, with open nodes in the last slots.

        If rows can be unsampled or fall outside every open node, slot 0 is reserved for them.
        """
        tree = self.fit.growing[key]
        has_excluded_rows = (
            key in self.draws or not tree.is_split[: tree.first_open].all()
        )
        slots = np.maximum(
            np.arange(len(tree.left)) - tree.first_open + has_excluded_rows, 0
        )
        return slots.astype(np.min_scalar_type(slots[-1]))

    def log_odds(self, block: _Block) -> np.ndarray:
        stored = (
            block.stored_log_odds[self.number]
            if block.stored_log_odds
            else np.zeros(block.size)
        )
        return sum(
            (
                router.pick(value, block.exceeding, block.size)
                for value, router in self.recent
            ),
            stored,
        )

    def add(self, block: _Block) -> None:
        if not self.routers:
            return
        probabilities = (1 + np.tanh(self.log_odds(block) * 0.5)) * 0.5
        gradients = np.empty(block.size, complex)
        weights = np.abs(block.signed_weights) * (1 / _GRADIENT_STEP)
        float_view = gradients.view(float)
        np.multiply(
            weights, probabilities - (block.signed_weights > 0), out=gradients.real
        )
        np.multiply(weights, probabilities * (1 - probabilities), out=gradients.imag)
        np.multiply(np.rint(float_view, out=float_view), _GRADIENT_STEP, out=float_view)
        slots = {key: self._route(key, block, gradients) for key in self.routers}
        for slot_counts, histogram in self.groups:
            first_key, *other_keys = slot_counts
            combined_slots = reduce(
                lambda acc, key: acc * slot_counts[key] + slots[key],
                other_keys,
                slots[first_key],
            )
            histogram.add(block.codes, gradients, block.rare, combined_slots)

    def _route(
        self, key: int, block: _Block, gradients: np.ndarray
    ) -> np.ndarray | None:
        """Return each row's histogram slot, or None if the tree has no open nodes.

        Also updates the node totals if the tree finishes in this pass.
        """

        def lookup_node_values(node_values: np.ndarray) -> np.ndarray:
            row_values = self.routers[key].pick(
                node_values, block.exceeding, block.size
            )
            return row_values * self.draws[key](block.ids) if self.draws else row_values

        if key not in self.totals:
            return lookup_node_values(self.slots[key])
        nodes = lookup_node_values(np.arange(1, len(self.totals[key])))
        np.add.at(self.totals[key], nodes, gradients)
        return (
            np.insert(self.slots[key], 0, 0).take(nodes, mode="clip")
            if key in self.open
            else None
        )

    def sums(self) -> dict[tuple[int, int, int], np.ndarray]:
        sums = {}
        for key, totals in self.totals.items():
            sums[self.number, key, _ALL_NODES] = np.array([totals.real, totals.imag])[
                :, 1:
            ]
        for slot_counts, group_histogram in self.groups:
            combined = group_histogram.histograms().reshape(
                2, *slot_counts.values(), -1
            )
            for key in slot_counts:
                other_axes = tuple(
                    axis
                    for axis, other_key in enumerate(slot_counts, 1)
                    if other_key != key
                )
                histograms = combined.sum(axis=other_axes)[:, -self.open[key] :]
                for first_node in range(0, self.open[key], _NODES_PER_ROW):
                    sums[self.number, key, first_node] = histograms[
                        :, first_node : first_node + _NODES_PER_ROW
                    ]
        return sums


def _update_log_odds(
    layouts: list[_BinnedTable],
    fits: list[_FitState],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    aggregators: dict[int, list[_PartitionAggregator]] = {}
    for row, block in _iter_blocks(
        layouts, [replace(fit, growing={}) for fit in fits], batches, aggregators
    ):
        log_odds = np.array(
            [aggregator.log_odds(block) for aggregator in aggregators[row["layout"]]]
        )
        yield _to_record_batch([row | {"log_odds": log_odds.tobytes()}])


def _histograms(
    layouts: list[_BinnedTable],
    fits: list[_FitState],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    aggregators: dict[int, list[_PartitionAggregator]] = {}
    for row, block in _iter_blocks(layouts, fits, batches, aggregators):
        for aggregator in aggregators[row["layout"]]:
            aggregator.add(block)
    for layout_aggregators in aggregators.values():
        while layout_aggregators:
            if sums := layout_aggregators.pop().sums():
                yield _sums_to_record_batch(sums)


def _iter_blocks(
    layouts: list[_BinnedTable],
    fits: list[_FitState],
    batches: Iterator[pa.RecordBatch],
    aggregators: dict[int, list[_PartitionAggregator]],
) -> Iterator[tuple[dict, _Block]]:
    """Yield a partition's blocks, populating ``aggregators`` for each layout's fits when its first block is read."""
    for row in _iter_rows(batches):
        layout = layouts[row["layout"]]
        if row["layout"] not in aggregators:
            aggregators[row["layout"]] = [
                _PartitionAggregator(i, fits[i], layout.packing) for i in layout.fits
            ]
        yield row, _Block(row, layout)


def _find_best_splits(
    fits: list[_FitState], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums: dict[tuple[int, int, int], np.ndarray] = defaultdict(float)
    for row in _iter_rows(batches):
        sums[row["fit"], row["tree"], row["first_node"]] += np.frombuffer(row["sums"])
    for (fit_idx, tree_idx, first_node), node_sums in sums.items():
        if first_node != _ALL_NODES:
            fit = fits[fit_idx]
            histograms = node_sums.reshape(2, -1, len(fit.cuts.value) + 1)
            split_params = (
                fit.drawn_features(tree_idx),
                fit.settings.penalty,
                fit.settings.min_curvature,
            )
            sums[fit_idx, tree_idx, first_node] = fit.cuts.best_splits(
                histograms, *split_params
            )
    yield _sums_to_record_batch(sums)


def _sums_to_record_batch(
    sums: dict[tuple[int, int, int], np.ndarray],
) -> pa.RecordBatch:
    keys = np.array(list(sums), np.int32).reshape(-1, 3)
    serialized = pa.array(
        [node_sums.tobytes() for node_sums in sums.values()], pa.binary()
    )
    return pa.record_batch([*keys.T, serialized], ["fit", "tree", "first_node", "sums"])

"""Check boosting's leaf routing and gradient histograms against plain NumPy, and verify checkpoint cleanup."""

from pathlib import Path

import numpy as np
import pytest

from ledgerhound.models.boosting import Boosting, fit_boosted_trees
from ledgerhound.models.histograms import (
    GradientHistogram,
    FeaturePacking,
    find_sparse_row_indices,
)
from ledgerhound.models.trees import SplitCandidates, LeafRouter, Tree
from ledgerhound.session import get_shared_folder


def make_training_examples(spark, num_rows):
    inputs_expr = "array(double(id % 7), double(id % 11)) AS inputs"
    return spark.range(num_rows).selectExpr(
        "xxhash64(id) AS id", inputs_expr, "if(id % 77 > 60, 3D, -1D) AS signed_weight"
    )


@pytest.mark.parametrize("depth", [0, 1, 8, 9, 15])
def test_bitset_routing_matches_naive_tree_traversal(depth):
    rng = np.random.default_rng(depth)
    tree = Tree.root()
    rows = rng.integers(0, 9, (333, 4)).astype(float)
    nodes = np.zeros(333, int)
    rows[::50, 1] = np.nan
    for _ in range(depth):
        split_nodes = np.unique(nodes[nodes >= tree.first_open])[:40]
        tree = tree.split(
            split_nodes,
            rng.integers(0, 4, len(split_nodes)),
            rng.integers(0, 8, len(split_nodes)),
        )
        nodes = tree.left[nodes] + (
            rows[np.arange(333), tree.feature[nodes]] > tree.threshold[nodes]
        )
    splits = SplitCandidates.used_by([tree])
    leaves = LeafRouter(splits.in_bins(tree), splits).pick(
        np.arange(len(tree.left)), splits.exceeding(rows), 333
    )
    assert leaves.tolist() == nodes.tolist()


@pytest.mark.parametrize("crowded_share", [0, 0.8])
def test_packed_histograms_match_per_feature_sums(crowded_share):
    rng = np.random.default_rng(0)
    split_counts = [255, 63, 20, 6, 2, *[1] * 14]
    rows = np.column_stack(
        [
            rng.integers(0, n + 1, 900) if n > 1 else rng.random(900) < 0.005
            for n in split_counts
        ]
    )
    slots = np.where(rng.random(900) < crowded_share, 2, rng.integers(0, 6, 900))
    gradients = rng.integers(-9, 9, 900) + 1j * rng.integers(0, 9, 900)
    splits = SplitCandidates.of([range(n) for n in split_counts])
    packing = FeaturePacking.of(splits)
    histogram = GradientHistogram(packing, 6, GradientHistogram(packing, 1))
    for batch in slice(0, 500), slice(500, 900):
        codes = packing.codes_of(rows[batch])
        assert find_sparse_row_indices(codes) and np.array_equal(
            packing.exceeding(codes), splits.exceeding(rows[batch])
        )
        histogram.everyone.add(
            codes, gradients[batch], find_sparse_row_indices(codes), 0 * slots[batch]
        )
        histogram.add(
            codes, gradients[batch], find_sparse_row_indices(codes), slots[batch]
        )
    bin_indicators = np.column_stack(
        [rows[:, splits.feature] == splits.rank + 1, np.ones(900)]
    )
    expected = ((slots == np.arange(6)[:, None]) * gradients) @ bin_indicators
    assert np.array_equal(histogram.histograms(), [expected.real, expected.imag])


def test_boosting_cleans_up_its_checkpoints(spark):
    shared_dir = Path(get_shared_folder(spark))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    fit_boosted_trees(
        [make_training_examples(spark, 300)], [Boosting(max_depth=1, n_estimators=13)]
    )
    assert set(shared_dir.glob("*/rdd-*")) <= existing_checkpoints

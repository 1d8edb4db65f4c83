"""Test that small in-progress trees share one histogram update and still get correct per-tree sums."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerhound.models import boosting
from ledgerhound.models.histograms import GradientHistogram, FeaturePacking
from ledgerhound.models.trees import SplitCandidates, Tree


@pytest.mark.parametrize("row_share", [0.8, 1.0])
def test_small_trees_share_single_histogram_update(row_share, monkeypatch):
    rng = np.random.default_rng(0)
    splits = SplitCandidates.of([range(20), range(20)])
    rows = rng.integers(0, 21, (500, 2)).astype(float)
    weights = rng.choice([-1.0, 3.0], 500)
    ids = rng.integers(2**64, size=500, dtype=np.uint64)
    stump = Tree.root().split(np.array([0]), 0, 9)
    trees = {0: stump.split(np.array([2]), 1, 4), 1: stump, 2: Tree.root()}
    fit_state = boosting._FitState(
        0, boosting.Boosting(max_depth=3, row_share=row_share), splits, trees, pass_no=2
    )
    table = boosting._BinnedTable(0, FeaturePacking.of(splits), [0])
    batch = pa.record_batch(
        {"id": ids, "inputs": rows.tolist(), "signed_weight": weights}
    )
    blocks = boosting._merge_chunks_into_blocks(
        boosting._to_binned_chunks(0, table.packing, np.array([0, 1]), True, [batch])
    )

    add_calls = []
    original_add = GradientHistogram.add
    monkeypatch.setattr(
        GradientHistogram, "add", lambda *args: add_calls.append(original_add(*args))
    )
    (histograms,) = boosting._histograms([table], [fit_state], blocks)
    assert len(add_calls) == 1

    root_right = rows[:, 0] > 9
    child_right = rows[:, 1] > 4
    node_masks = {
        0: [root_right & ~child_right, root_right & child_right],
        1: [~root_right, root_right],
        2: [np.ones(500, bool)],
    }
    in_bin = np.column_stack([rows[:, splits.feature] == splits.rank + 1, np.ones(500)])
    actual = {
        row["tree"]: np.frombuffer(row["sums"])
        for row in histograms.to_pylist()
        if row["first_node"] == 0
    }
    for tree, masks in node_masks.items():
        sampled_masks = np.array(masks) & fit_state.row_draw(tree)(ids)
        expected = [
            (sampled_masks * derivative) @ in_bin
            for derivative in (-weights / 2, abs(weights) / 4)
        ]
        assert np.array_equal(actual[tree], np.ravel(expected))

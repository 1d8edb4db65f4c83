"""Boosting clusters similar rows into blocks and reads them in small batches without changing the fitted trees."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerhound.models import boosting
from ledgerhound.models.histograms import FeaturePacking
from ledgerhound.models.trees import SplitCandidates, LeafRouter, Tree
from ledgerhound.session import batches_of
from tests.support import settings
from tests.test_tree_passes import make_training_examples

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_each_row_is_assigned_to_exactly_one_block_of_similar_rows():
    rows = np.random.default_rng(0).integers(0, 60, (4000, 2))
    packing = FeaturePacking.of(SplitCandidates.of([range(59), range(59)]))
    blocks = list(packing.similar_rows(packing.codes_of(rows), np.arange(4000), 250))
    assert sorted(np.concatenate(blocks)) == list(range(4000))
    assert all(
        len(block) <= 250 and np.ptp(rows[block], axis=0).max() < 20 for block in blocks
    )


def test_leaf_router_skips_empty_branches():
    visited_splits = []

    class TrackingArray(np.ndarray):
        def take(self, indices, **kwargs):
            visited_splits.extend(indices)
            return super().take(indices, **kwargs)

    tree = Tree.root()
    splits = SplitCandidates.of([range(10)])
    for level in range(10):
        tree = tree.split(np.arange(tree.first_open, len(tree.left)), 0, level)
    split_masks = splits.exceeding(np.repeat([[0.0], [10.0]], 32, axis=0)).view(
        TrackingArray
    )
    assert (
        LeafRouter(tree, splits).pick(np.arange(2047), split_masks, 64).tolist()
        == [1023] * 32 + [2046] * 32
    )
    assert len(visited_splits) < 40


@pytest.mark.parametrize("row_share", [0.8, 1.0])
def test_block_size_does_not_change_fitted_trees(spark, monkeypatch, row_share):
    def fit_trees_as_json() -> str:
        candidate = boosting.Boosting(max_depth=5, n_estimators=5, row_share=row_share)
        with settings(spark, {boosting.TRAINING_PARTITIONS: 1}):
            return boosting.fit_boosted_trees(
                [make_training_examples(spark, 3000)], [candidate]
            )[0][0].to_json()

    single_block_trees = fit_trees_as_json()
    monkeypatch.setattr(boosting, "_BLOCK_ROWS", 200)
    assert fit_trees_as_json() == single_block_trees


def test_boosting_pass_reads_blocks_in_small_arrow_batches(spark, monkeypatch):
    original_histograms = boosting._histograms

    def histograms_with_size_check(layouts, fits, batches):
        def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
            if batch.nbytes > 2 << 20:
                raise ValueError(f"A batch of {batch.nbytes} bytes")
            return batch

        return original_histograms(layouts, fits, map(check_batch_size, batches))

    monkeypatch.setattr(boosting, "_histograms", histograms_with_size_check)
    with settings(spark, {boosting.TRAINING_PARTITIONS: 1}):
        spark.conf.unset(BATCH_BYTES_CONF_KEY)
        boosting.fit_boosted_trees(
            [make_training_examples(spark, 400_000)],
            [boosting.Boosting(max_depth=1, n_estimators=1, row_share=0.8)],
        )
    assert spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None


def test_explicit_session_batch_limit_is_preserved(spark):
    with settings(spark, {BATCH_BYTES_CONF_KEY: 12345}):
        with batches_of(spark, 1):
            assert spark.conf.get(BATCH_BYTES_CONF_KEY) == "12345"
        assert spark.conf.get(BATCH_BYTES_CONF_KEY) == "12345"

"""Tests of the log loss after each boosting round against hand-computed values."""

import math

import numpy as np
import pytest

from ledgerhound.models.boosting import BoostedTrees
from ledgerhound.models.losses import compute_staged_log_losses
from ledgerhound.models.trees import Tree


def test_staged_log_losses_are_weighted_and_clipped_across_partitions(spark):
    model = BoostedTrees(
        [
            Tree.root()._replace(value=np.array([value]))
            for value in (0.0, math.log(3), 1e6)
        ]
    )
    df = spark.range(0, 2, 1, 3).selectExpr(
        "array(1D) AS inputs", "if(id = 0, 3D, -1D) AS signed_weight"
    )
    expected = [
        math.log(2),
        (3 * math.log(4 / 3) + math.log(4)) / 4,
        -math.log(1e-15) / 4,
    ]
    assert compute_staged_log_losses(df, model) == pytest.approx(expected, rel=1e-12)

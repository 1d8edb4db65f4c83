"""Log loss of a boosted-tree model at each boosting stage."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.metrics import PROBABILITY_FLOOR
from ledgerhound.models.boosting import BoostedTrees


def compute_staged_log_losses(
    examples_df: DataFrame, model: BoostedTrees
) -> list[float]:
    """Return the weighted mean log loss after each tree, given the output of ``build_training_examples``.

    Each task emits one partial sum per tree instead of per-row losses.
    """
    max_loss = -math.log(PROBABILITY_FLOOR)

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(len(model.trees))
        total_weight = 0.0
        for batch in filter(len, batches):
            signed_weights = batch["signed_weight"].to_numpy()
            weights = np.abs(signed_weights)
            negated_labels = -np.sign(signed_weights)
            total_weight += weights.sum()
            for stage, log_odds in enumerate(model.running_log_odds(batch["inputs"])):
                loss = np.log1p(
                    np.exp(np.minimum(negated_labels * log_odds, 2 * max_loss))
                )
                losses[stage] += (weights * np.minimum(loss, max_loss)).sum()
        if total_weight:
            yield pa.record_batch(
                {
                    "stage": range(len(losses)),
                    "loss": losses,
                    "weight": np.full_like(losses, total_weight),
                }
            )

    sums_df = examples_df.select("inputs", "signed_weight").mapInArrow(
        sum_losses, "stage long, loss double, weight double"
    )
    return [
        mean
        for _, mean in sorted(
            sums_df.groupBy("stage").agg(F.sum("loss") / F.sum("weight")).collect()
        )
    ]

"""Test shared-pass gradient boosting against a NumPy reference, and the training queries with full hyperparameters."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerhound.models.boosting import TRAINING_PARTITIONS, Boosting, fit_boosted_trees
from ledgerhound.plans import training
from tests.support import data_folder, settings
from tests.test_models import best_f1


def reference_boosting(
    rows: np.ndarray,
    weights: np.ndarray,
    num_trees: int,
    max_depth: int,
    learning_rate: float,
) -> np.ndarray:
    """Fit boosted trees by exhaustive split search and return each row's log-odds.

    Each pass starts a new tree, up to `num_trees`, and splits the active leaves of every unfinished tree.
    """
    log_odds, active_trees = np.zeros(len(rows)), {}
    for pass_no in range(num_trees + max_depth - 1):
        probs = 1 / (1 + np.exp(-log_odds))
        gradients, hessians = abs(weights) * (probs - (weights > 0)), abs(
            weights
        ) * probs * (1 - probs)

        def score_split(masks: list[np.ndarray]) -> float:
            return sum(
                gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)
                for mask in masks
            )

        def split_leaf(leaf: np.ndarray) -> list[tuple[np.ndarray, bool]]:
            splits = [
                [leaf & (col <= threshold), leaf & (col > threshold)]
                for col in rows.T
                for threshold in np.unique(col)
            ]
            valid_splits = [
                masks
                for masks in splits
                if min(hessians[mask].sum() for mask in masks) >= 1
            ]
            best_split = max([[leaf], *valid_splits], key=score_split)
            return [(mask, len(best_split) == 2) for mask in best_split]

        if pass_no < num_trees:
            active_trees[pass_no] = [(np.ones(len(rows), bool), True)]
        for tree, leaves in active_trees.items():
            active_trees[tree] = [
                node
                for leaf, is_active in leaves
                for node in (split_leaf(leaf) if is_active else [(leaf, False)])
            ]
        for leaf, _ in active_trees.pop(pass_no - max_depth + 1, []):
            log_odds[leaf] -= (
                learning_rate * gradients[leaf].sum() / (hessians[leaf].sum() + 1)
            )
    return log_odds


def test_boosted_trees_match_exhaustive_search(spark):
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 6, (1500, 3)).astype(float)
    weights = np.where(
        rng.random(1500) < rows[:, 0] * rows[:, 1] / 30, 2, -1
    ) * rng.uniform(0.5, 1.5, 1500)
    df = spark.createDataFrame(
        pd.DataFrame(
            {"id": range(1500), "inputs": list(rows), "signed_weight": weights}
        )
    )
    with settings(spark, {TRAINING_PARTITIONS: 3}):
        ((model,),) = fit_boosted_trees(
            [df], [Boosting(learning_rate=0.3, max_depth=3, n_estimators=14)]
        )
    actual = (
        df.select("id", model.log_odds(F.col("inputs")).alias("log_odds"))
        .toPandas()
        .sort_values("id")
    )
    assert actual.log_odds.to_numpy() == pytest.approx(
        reference_boosting(rows, weights, 14, 3, 0.3), abs=1e-4
    )


def test_boosted_model_job_detects_held_out_fraud_with_full_hyperparameters(spark):
    predictions_pdf = training.train_boosted_model_job(
        spark, data_folder("sf0.01")
    ).toPandas()
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    f1, threshold = best_f1(test_pdf)
    assert len(test_pdf) == math.ceil(0.3 * len(predictions_pdf))
    assert abs(test_pdf.isFraud.sum() - 0.3 * predictions_pdf.isFraud.sum()) <= 1
    assert f1 >= 0.4 and set(predictions_pdf.threshold) == {threshold}


def test_grid_search_evaluates_all_72_combinations(spark):
    trials = training.tune_grid_search(spark, data_folder("sf0.01")).toPandas()
    assert len(trials.iloc[:, :5].drop_duplicates()) == len(trials) == 72
    assert trials.mean_recall.to_numpy() == pytest.approx(
        np.stack(trials.fold_recalls).mean(axis=1)
    )
    assert trials.mean_recall.nunique() > 1
    assert trials.index[trials.is_best].tolist() == [trials.mean_recall.idxmax()]

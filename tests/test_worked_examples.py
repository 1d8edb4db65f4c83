"""Check queries against hand-calculated results on small datasets with ties and missing labels."""

import math

import pytest

from ledgerhound.plans import evaluation, exploration, scoring
from ledgerhound.schema import FEED, SCORES
from tests import awkward
from tests.awkward import transaction
from tests.support import assert_same_rows

# (step, type, label, score). The last two rows have a null label or score and are excluded from the metrics.
SCORED = [
    (1, "A", 1, 0.9),
    (2, "A", 0, 0.6),
    (2, "A", 1, 0.6),
    (3, "B", 0, 0.2),
    (3, None, 0, 0.2),
    (4, "B", 1, 0.2),
    (5, "B", 0, 0.7),
    (1, "A", None, 0.8),
    (1, "A", 1, None),
]

# The model predicts log-odds of 1 for a sender's first transaction and -1 for later ones.
FIRST = 1 / (1 + math.exp(-1))
LATER = 1 / (1 + math.exp(1))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("worked")
    scores = [dict(zip(SCORES.names, (0, "m", *row), strict=True)) for row in SCORED]
    history = [
        transaction(1, step=2, nameOrig="C1", isFraud=1, type="TRANSFER", amount=100.0),
        transaction(
            2,
            step=5,
            nameOrig="C1",
            isFraud=0,
            type="CASH_OUT",
            amount=0.0,
            oldbalanceOrg=300.0,
        ),
        transaction(3, step=6, nameOrig="C2", isFraud=0, amount=50.0, isFlaggedFraud=1),
        transaction(4, step=6, nameOrig="C3", isFraud=None, amount=1e7),
        transaction(5, step=7, nameOrig="C3", isFraud=0, amount=50.0),
    ]
    feed = [
        transaction(6, step=30, nameOrig="C2", amount=101.0),
        *[transaction(7, nameOrig="C9", isFraud=None)] * 2,
    ]
    awkward.write_table(path / "backtest_scores.parquet", scores, SCORES)
    awkward.write_table(path / "txn_log.parquet", history, awkward.LOG_SCHEMA)
    awkward.write_table(path / "txn_feed.parquet", feed, FEED)
    leaves = [
        ([("tx_count_6hr", None, 2.0)], 1.0),
        ([("tx_count_6hr", 2.0, None)], -1.0),
    ]
    awkward.write_leaves(path / "model_leaves.parquet", leaves)
    return str(path)


def test_roc_auc_counts_ties_as_half(spark, folder):
    assert_same_rows(
        evaluation.roc_auc(spark, folder), [("m", 3, 4, (4 + 2.5 + 1) / 12)]
    )


def test_threshold_tuned_on_early_steps_fails_out_of_time(spark, folder):
    tuning_row = ("m", "choose", 3, 0.6, 5, 2 / 3, 1.0, (4 / 3) / (5 / 3 + 1e-6))
    assert_same_rows(
        evaluation.threshold_out_of_time(spark, folder),
        [tuning_row, ("m", "check", 3, 0.6, 2, 0, 0, 0)],
    )


def test_metrics_by_type_use_the_global_threshold(spark, folder):
    # Over all seven rows F1 is 4/7 at 0.6, and 3/5 at 0.2.
    expected = [
        ("m", "A", 0.2, 2, 1, 0, 0, 1.5 / 2),
        ("m", "B", 0.2, 1, 2, 0, 0, 0.5 / 2),
    ]
    assert_same_rows(evaluation.metrics_by_type(spark, folder), expected)


def test_backtest_uses_unlabelled_rows_for_features_but_not_metrics(spark, folder):
    log_loss = -(3 * math.log(FIRST) + math.log(LATER)) / 4
    assert_same_rows(
        scoring.saved_model_backtest(spark, folder),
        [(0, 1, 1, 0, 2, log_loss, 2.5 / 3)],
    )


def test_resetting_sender_history_causes_a_false_positive(spark, folder):
    expected = (1, 2, 1, math.log(102 / 51) / 2, (FIRST - LATER) / 2, 1, 0)
    assert_same_rows(scoring.history_reset_effect(spark, folder), [expected])


def test_rule_confusion_matrices_cover_labelled_rows(spark, folder):
    assert_same_rows(
        exploration.rule_flag_performance(spark, folder),
        [
            ("risky_type", 1, 1, 0, 2, 0.5, 1),
            ("early_hours", 1, 1, 0, 2, 0.5, 1),
            ("whole_balance", 1, 0, 0, 3, 1, 1),
            ("capped", 0, 0, 1, 3, 0, 0),
            ("combined", 1, 0, 0, 3, 1, 1),
            ("source_flag", 0, 1, 1, 2, 0, 0),
        ],
    )


def test_density_grid_bounds_use_only_labelled_rows(spark, folder):
    grid_df = exploration.pairwise_density_grid(spark, folder).filter(
        "column_x = 'amount' and column_y = 'oldbalanceOrg'"
    )
    assert_same_rows(
        grid_df.drop("column_x", "column_y"),
        [(1, 99, 0, 1), (0, 0, 99, 1), (0, 50, 0, 2)],
    )

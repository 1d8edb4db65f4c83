"""Test that approximate queries stay within their error bounds of a brute-force computation."""

import numpy as np
import pandas as pd
import pytest

from ledgerhound.plans import evaluation, exploration, profiling
from ledgerhound.schema import MONEY_COLUMNS
from tests.support import data_folder


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_data):
    return data_folder("sf0.1") if request.param == "sample" else awkward_data


@pytest.fixture
def history(folder):
    return pd.read_parquet(f"{folder}/txn_log.parquet")


@pytest.fixture
def labelled(history):
    return history[history.isFraud.isin([0, 1])]


@pytest.fixture
def scores(folder):
    """Return the sorted fraud and non-fraud scores for each model."""
    scores_pdf = pd.read_parquet(f"{folder}/backtest_scores.parquet").dropna(
        subset="score"
    )
    return {
        model: [np.sort(group.score[group.isFraud == label]) for label in (1, 0)]
        for model, group in scores_pdf.groupby("model_name")
    }


def test_approx_quartile_ranks_are_within_tolerance(spark, folder, labelled):
    rows = profiling.approx_money_quartiles(spark, folder).collect()
    assert len(rows) == 2 * len(MONEY_COLUMNS) * 3
    for row in rows:
        values = labelled[row.column_name][labelled.isFraud == row.isFraud].dropna()
        assert row.value_count == len(values)
        assert (values == row.estimate).any()
        assert (values <= row.estimate).sum() >= (row.quartile / 4 - 0.001) * len(
            values
        ) - 1
        assert (values < row.estimate).sum() <= (row.quartile / 4 + 0.001) * len(
            values
        ) + 1


def test_approx_distinct_accounts_are_within_five_percent(spark, folder, labelled):
    groups = labelled.groupby(["type", "isFraud"])
    rows = profiling.approx_distinct_accounts(spark, folder).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        group = groups.get_group((row.type, row.isFraud))
        assert row.row_count == len(group)
        assert row.senders_estimate == pytest.approx(group.nameOrig.nunique(), rel=0.05)
        assert row.recipients_estimate == pytest.approx(
            group.nameDest.nunique(), rel=0.05
        )


def test_approx_busy_accounts_includes_heavy_hitters_and_excludes_infrequent_accounts(
    spark, folder, history
):
    rows = profiling.approx_busy_accounts(spark, folder).collect()
    for role, accounts in {
        "sender": history.nameOrig,
        "recipient": history.nameDest,
    }.items():
        counts = accounts.value_counts()
        total = accounts.count()
        reported = {row.account: row for row in rows if row.account_role == role}
        assert (
            set(counts[counts >= 0.002 * total].index)
            <= set(reported)
            <= set(counts[counts >= 0.001 * total].index)
        )
        for account, row in reported.items():
            assert row.role_rows == total
            assert abs(row.rows_estimate - counts[account]) <= 0.001 * total


def test_kde_error_is_within_one_percent_of_peak_density(spark, folder, labelled):
    curves = (
        exploration.log_density_by_type(spark, folder)
        .toPandas()
        .sort_values("point_no")
    )
    assert len(curves) == 2 * 2 * len(MONEY_COLUMNS) * 100
    for (tx_type, label, column), curve in curves.groupby(
        ["type", "isFraud", "column_name"]
    ):
        values = labelled[column][
            (labelled.type == tx_type) & (labelled.isFraud == label)
        ].to_numpy()
        log_values = np.log10(1 + values[values > -1])
        bandwidth = log_values.std(ddof=1) * len(log_values) ** -0.2
        grid = np.linspace(
            log_values.min() - 2 * bandwidth, log_values.max() + 2 * bandwidth, 100
        )
        expected = np.exp(-(((grid[:, None] - log_values) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / (bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(curve.grid_value, grid, atol=1e-9)
        np.testing.assert_allclose(curve.density, expected, atol=0.01 * expected.max())


def test_approx_roc_auc_is_within_tolerance(spark, folder, scores):
    rows = evaluation.approx_roc_auc(spark, folder).collect()
    assert {row.model_name for row in rows} == set(scores)
    for row in rows:
        positives, negatives = scores[row.model_name]
        assert (row.fraud_rows, row.non_fraud_rows) == (len(positives), len(negatives))
        if len(positives) and len(negatives):
            negatives_below = (
                np.searchsorted(negatives, positives, "left")
                + np.searchsorted(negatives, positives, "right")
            ) / 2
            assert row.roc_auc_estimate == pytest.approx(
                negatives_below.mean() / len(negatives), abs=0.002
            )
        else:
            assert row.roc_auc_estimate is None


def test_approx_threshold_curve_meets_target_recall_with_exact_metrics(
    spark, folder, scores
):
    curves = (
        evaluation.approx_threshold_curve(spark, folder)
        .toPandas()
        .sort_values("recall_percent")
    )
    assert set(curves.model_name) == {
        model for model, (positives, _) in scores.items() if len(positives)
    }
    for model, curve in curves.groupby("model_name"):
        positives, negatives = scores[model]
        assert curve.recall_percent.tolist() == list(range(1, 101))
        assert curve.threshold.is_monotonic_decreasing
        for point in curve.itertuples():
            tp = (positives >= point.threshold).sum()
            fp = (negatives >= point.threshold).sum()
            assert point.threshold in positives
            assert (
                (positives > point.threshold).mean() - 0.002
                <= point.recall_percent / 100
                <= tp / len(positives) + 0.002
            )
            assert (point.fraud_rows, point.fraud_recall) == (
                len(positives),
                tp / len(positives),
            )
            assert point.fraud_precision == tp / (tp + fp)

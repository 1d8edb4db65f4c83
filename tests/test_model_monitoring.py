"""Tests of Shapley values and the population stability index (PSI) against brute-force reference implementations."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ledgerhound.jobs.scoring import (
    explain_alerts,
    measure_input_drift,
    predict_batches,
)
from ledgerhound.models.preprocessing import MODEL_INPUTS, with_model_columns
from ledgerhound.operators.features import engineer_features
from ledgerhound.plans import scoring, tables
from tests.support import assert_same_rows, data_folder


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.001")


@pytest.fixture(scope="module")
def history(spark, folder):
    return (
        with_model_columns(engineer_features(tables.history(spark, folder)))
        .where("isFraud in (0, 1)")
        .toPandas()
    )


@pytest.fixture(scope="module")
def scored(spark, folder):
    return with_model_columns(
        predict_batches(
            tables.read_feed(spark, folder), tables.load_saved_model(spark, folder)
        )
    ).toPandas()


def test_contributions_match_brute_force_shapley_values(spark, folder, history, scored):
    columns = MODEL_INPUTS.columns
    leaves = tables.load_saved_model(spark, folder).leaves

    def matches_leaf(pdf, leaf, column):
        mask = np.ones(len(pdf), bool)
        for feature, low, high in leaf.conditions:
            if feature == column or (
                column in MODEL_INPUTS.categorical and feature.startswith(f"{column}_")
            ):
                values = (
                    pdf[column]
                    if feature == column
                    else (f"{column}_" + pdf[column] == feature).astype(float)
                )
                mask &= (low is None or values >= low) & (high is None or values < high)
        return mask

    alerts = scored[scored.predicted_isFraud == 1]
    weights = np.array([leaf.weight for leaf in leaves])
    match_rates = np.array(
        [
            [matches_leaf(history, leaf, column).mean() for column in columns]
            for leaf in leaves
        ]
    )
    alert_masks = np.array(
        [[matches_leaf(alerts, leaf, column) for column in columns] for leaf in leaves]
    )
    payoffs = {
        frozenset(subset): weights
        @ np.where(
            np.isin(columns, subset)[:, None], alert_masks, match_rates[..., None]
        ).prod(axis=1)
        for size in range(10)
        for subset in combinations(columns, size)
    }
    expected = []
    for column in columns:
        subsets = [subset for subset in payoffs if column not in subset]
        gains = sum(
            (payoffs[subset | {column}] - payoffs[subset]) / math.comb(8, len(subset))
            for subset in subsets
        )
        expected += zip(
            alerts.tx_id,
            [column] * len(alerts),
            gains / 9,
            payoffs[frozenset()],
            payoffs[frozenset(columns)],
        )
    assert expected
    assert_same_rows(scoring.explain_alerts_job(spark, folder), expected)


def test_drift_matches_psi_over_historical_deciles_and_categories(
    spark, folder, history, scored
):
    expected = []
    for column in MODEL_INPUTS.columns:
        samples = history[column], scored[column]
        if column in MODEL_INPUTS.scaled:
            bin_edges = np.sort(samples[0].round(6))[
                [math.ceil(k * len(history) / 10) - 1 for k in range(1, 10)]
            ]
            samples = [
                map(str, np.searchsorted(bin_edges, sample.round(6)))
                for sample in samples
            ]
        baseline, current = map(Counter, samples)
        proportions = [
            (
                max(baseline[key] / len(history), 1e-4),
                max(current[key] / len(scored), 1e-4),
            )
            for key in baseline | current
        ]
        psi = sum(
            (p_current - p_baseline) * math.log(p_current / p_baseline)
            for p_baseline, p_current in proportions
        )
        expected += [
            (column, key, baseline[key], current[key], psi)
            for key in baseline | current
        ]
    assert_same_rows(scoring.input_drift_job(spark, folder), expected)


def test_empty_history_returns_no_explanations_or_drift(spark, folder):
    empty_history_df = tables.history(spark, folder).limit(0)
    feed_df = tables.read_feed(spark, folder)
    assert (
        explain_alerts(
            feed_df, empty_history_df, tables.load_saved_model(spark, folder)
        ).collect()
        == []
    )
    assert measure_input_drift(empty_history_df, feed_df).collect() == []

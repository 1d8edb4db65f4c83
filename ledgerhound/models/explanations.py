"""Exact Shapley values for a leaf model: each input's contribution to a transaction's log-odds of fraud.

The value of a coalition of inputs is the expected log-odds when those inputs are fixed at the transaction's values
and every other input is sampled independently from the history. Each leaf is then a product with one factor per
input: 0 or 1 if the input is in the coalition, otherwise the fraction of historical rows that satisfy the leaf's
predicate on it. An input's Shapley value for such a product is the integral of a low-degree polynomial, which
Gauss-Legendre quadrature evaluates exactly with a few points.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.models.leaves import LeafModel, column_behind, input_value
from ledgerhound.models.preprocessing import MODEL_INPUTS
from ledgerhound.schema import ROW_ID

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# All of a leaf's conditions on one input: the input's index in MODEL_INPUTS, and each (feature, low, high).
_Predicate = tuple[int, tuple[tuple[str, float | None, float | None], ...]]


def compute_feature_contributions(
    df: DataFrame, history_df: DataFrame, model: LeafModel
) -> DataFrame:
    """Return ``tx_id``, ``input_name``, ``contribution``, ``base_log_odds`` and ``log_odds`` per row and model input.

    Both DataFrames must include the sender features, and each is scanned once. The result is empty if
    ``history_df`` is empty.
    """
    predicate_ids: dict[_Predicate, int] = {}
    leaves = [
        (
            [
                predicate_ids.setdefault(predicate, len(predicate_ids))
                for predicate in _build_predicates(leaf.conditions)
            ],
            leaf.weight,
        )
        for leaf in model.leaves
    ]
    features = model.input_names or ["hour"]
    feature_columns = [
        input_value(name).alias(f"feature{i}") for i, name in enumerate(features)
    ]
    pass_rates = _compute_pass_rates(
        history_df.select(feature_columns), features, list(predicate_ids)
    )
    base_log_odds = (
        sum(weight * math.prod(pass_rates[i] for i in ids) for ids, weight in leaves)
        if pass_rates
        else 0.0
    )
    broadcast_state = df.sparkSession.sparkContext.broadcast(
        (list(predicate_ids), leaves, np.array(pass_rates))
    )
    num_inputs = len(MODEL_INPUTS.columns)

    @F.arrow_udf("array<double>")
    def contributions(*columns: pa.Array) -> pa.Array:
        shapley_values = _compute_shapley_values(
            _to_numpy_by_name(features, columns), *broadcast_state.value, num_inputs
        )
        return pa.ListArray.from_arrays(
            num_inputs * np.arange(len(shapley_values) + 1), shapley_values.ravel()
        )

    contributions_df = df.filter(F.lit(bool(pass_rates))).select(
        ROW_ID,
        model.log_odds().alias("log_odds"),
        F.posexplode(contributions(*feature_columns)).alias("place", "contribution"),
    )
    return contributions_df.select(
        ROW_ID,
        F.get(F.lit(MODEL_INPUTS.columns), "place").alias("input_name"),
        "contribution",
        F.lit(float(base_log_odds)).alias("base_log_odds"),
        "log_odds",
    )


def _build_predicates(conditions: Sequence[tuple]) -> list[_Predicate]:
    conditions_by_input = defaultdict(list)
    for condition in conditions:
        conditions_by_input[
            MODEL_INPUTS.columns.index(column_behind(condition[0]))
        ].append(tuple(condition))
    return [
        (input_idx, tuple(input_conditions))
        for input_idx, input_conditions in conditions_by_input.items()
    ]


def _compute_pass_rates(
    history_df: DataFrame, features: list[str], predicates: list[_Predicate]
) -> list[float]:
    """Return the fraction of rows satisfying each predicate plus a trailing 1, or an empty list for no rows."""
    predicates_with_total = [*predicates, (0, ())]

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match_counts = np.zeros(len(predicates_with_total), np.int64)
        for batch in batches:
            inputs = _to_numpy_by_name(features, batch.columns)
            match_counts += [
                np.count_nonzero(_evaluate_predicate(inputs, predicate))
                for predicate in predicates_with_total
            ]
        yield pa.record_batch(
            {"test": np.arange(len(match_counts)), "passing": match_counts}
        )

    counts = sorted(
        history_df.mapInArrow(count_matches, "test long, passing long")
        .groupBy("test")
        .sum("passing")
        .collect()
    )
    total = counts[-1][1] if counts else 0
    return [match_count / total for _, match_count in counts] if total else []


def _to_numpy_by_name(
    features: list[str], columns: Sequence[pa.Array]
) -> dict[str, np.ndarray]:
    return {
        name: column.to_numpy(zero_copy_only=False)
        for name, column in zip(features, columns)
    }


def _evaluate_predicate(
    inputs: Mapping[str, np.ndarray], predicate: _Predicate
) -> np.ndarray:
    mask = np.ones(len(next(iter(inputs.values()))), bool)
    for feature, low, high in predicate[1]:
        if low is not None:
            mask &= inputs[feature] >= low
        if high is not None:
            mask &= inputs[feature] < high
    return mask


def _compute_shapley_values(
    inputs: Mapping[str, np.ndarray],
    predicates: list[_Predicate],
    leaves: list[tuple],
    pass_rates: np.ndarray,
    num_inputs: int,
) -> np.ndarray:
    points, point_weights = np.polynomial.legendre.leggauss((num_inputs + 1) // 2)
    values = np.zeros((num_inputs, len(next(iter(inputs.values())))))
    for predicate_ids, weight in leaves:
        if not predicate_ids:
            continue
        deltas = (
            np.array(
                [_evaluate_predicate(inputs, predicates[i]) for i in predicate_ids]
            )
            - pass_rates[predicate_ids, None]
        )
        factors = (
            pass_rates[predicate_ids, None, None]
            + (points[:, None] + 1) / 2 * deltas[:, None]
        )
        for position, predicate_id in enumerate(predicate_ids):
            other_factors = np.delete(factors, position, axis=0).prod(axis=0)
            values[predicates[predicate_id][0]] += (
                weight
                * deltas[position]
                * (point_weights[:, None] / 2 * other_factors).sum(axis=0)
            )
    return values.T

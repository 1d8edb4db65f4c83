"""Scoring with an externally trained boosted-tree model exported as a table of leaves."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.arrays import explode_records
from ledgerhound.functions.scalars import flag, logistic
from ledgerhound.models.preprocessing import (
    MODEL_INPUTS,
    model_column,
    get_source_columns,
)
from ledgerhound.operators.features import DEFAULT_WINDOW_SIZE
from ledgerhound.schema import PREDICTION, PROBABILITY, require_columns

log = logging.getLogger(__name__)


class Condition(NamedTuple):
    """The predicate ``low <= feature < high``, where None means unbounded."""

    feature: str | None
    low: float | None
    high: float | None


class Leaf(NamedTuple):
    """Adds ``weight`` to the log-odds of fraud for the rows that meet all its conditions."""

    conditions: tuple[Condition, ...]
    weight: float


@dataclass(frozen=True)
class LeafModel:
    """An additive model of leaves over unscaled inputs and one-hot indicators such as ``type_TRANSFER``."""

    leaves: Sequence[Leaf]
    window_size: int = DEFAULT_WINDOW_SIZE
    median_gap: float | None = None

    @classmethod
    def from_table(cls, leaves_df: DataFrame) -> LeafModel:
        """Load the model from a table of leaves, dropping any leaf that references an unknown input."""
        require_columns(leaves_df, ["leaf_id", "conditions", "weight"])
        rows = sorted(
            leaves_df.select("leaf_id", "conditions", "weight").collect(),
            key=lambda row: row.leaf_id,
        )
        return cls(
            [
                Leaf(
                    tuple(
                        Condition(cond.feature, cond.low, cond.high)
                        for cond in row.conditions
                    ),
                    row.weight,
                )
                for row in rows
                if all(cond and column_behind(cond.feature) for cond in row.conditions)
            ]
        )

    @property
    def input_names(self) -> list[str]:
        """The inputs referenced by the leaf conditions."""
        return sorted(
            {condition.feature for leaf in self.leaves for condition in leaf.conditions}
        )

    @property
    def required_columns(self) -> list[str]:
        """The transaction columns required to derive the model inputs."""
        return get_source_columns(map(column_behind, self.input_names))

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the fraud probability, and predict fraud where the log-odds are non-negative."""
        log_odds = F.col("_log_odds")
        # Use a generator so that a downstream filter on the scores does not evaluate the model twice.
        scores = explode_records(
            [{PROBABILITY: logistic(log_odds), PREDICTION: flag(log_odds >= 0)}]
        )
        log_odds_df = features_df.drop(PROBABILITY, PREDICTION).withColumn(
            "_log_odds", self.log_odds()
        )
        return log_odds_df.select("*", scores).drop("_log_odds")

    def log_odds(self) -> Column:
        """Sum the weights of the matching leaves in a deterministic order.

        Leaves share common path prefixes, and each condition is evaluated only on the rows that reach it.
        The cost per row therefore scales with tree depth rather than with the number of leaves.
        """
        names = self.input_names or ["hour"]
        broadcast_trie = self._shared_steps

        @F.arrow_udf("double")
        def sum_leaf_weights(*columns: pa.Array) -> pa.Array:
            inputs = {
                name: column.to_numpy(zero_copy_only=False)
                for name, column in zip(names, columns)
            }
            total = np.zeros(len(columns[0]))
            stack = [(0, np.arange(len(total)))]
            while stack:
                node, indices = stack.pop()
                weights, branches = broadcast_trie.value[node]
                for weight in weights:
                    total[indices] += weight
                for (feature, low, high), child in reversed(branches.items()):
                    matched = (
                        indices
                        if low is None
                        else indices[inputs[feature][indices] >= low]
                    )
                    matched = (
                        matched
                        if high is None
                        else matched[inputs[feature][matched] < high]
                    )
                    if len(matched):
                        stack.append((child, matched))
            return pa.array(total)

        return sum_leaf_weights(*map(input_value, names))

    @cached_property
    def _shared_steps(self) -> Broadcast:
        """The leaf paths as a trie, broadcast once to each executor. Each node holds its leaf weights and branches.

        Uses only built-in types so that workers can deserialise it without this package. Its size depends on the
        model, not on the data.
        """
        trie: list[tuple[list[float], dict[tuple, int]]] = [([], {})]
        for leaf in self.leaves:
            node = 0
            for condition in leaf.conditions:
                node = trie[node][1].setdefault(tuple(condition), len(trie))
                if node == len(trie):
                    trie.append(([], {}))
            trie[node][0].append(leaf.weight)
        log.info(
            "Broadcasting a model of %d leaves and %d conditions",
            len(self.leaves),
            len(trie) - 1,
        )
        return SparkContext.getOrCreate().broadcast(trie)


def column_behind(input_name: str | None) -> str | None:
    """Return the model column that an input is derived from, or None if the input is unknown."""
    if input_name is None or input_name in MODEL_INPUTS.scaled:
        return input_name
    return next(
        (
            name
            for name in MODEL_INPUTS.categorical
            if input_name.startswith(f"{name}_")
        ),
        None,
    )


def input_value(input_name: str) -> Column:
    name = column_behind(input_name)
    value = model_column(name)
    return (
        value
        if name == input_name
        else flag(value == input_name.removeprefix(f"{name}_"))
    ).cast("double")

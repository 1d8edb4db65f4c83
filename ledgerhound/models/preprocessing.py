"""Scaling, encoding and assembly of feature columns into a model's input vector."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, fields, replace
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.arrays import string_array
from ledgerhound.functions.scalars import (
    finite,
    flag,
    hour_of_day,
    log_money,
    moves_whole_balance,
    party_pair,
)
from ledgerhound.models.vectors import compact_inputs, one_hot_array
from ledgerhound.operators.features import SENDER_FEATURES
from ledgerhound.schema import (
    MONEY_COLUMNS,
    RECIPIENT,
    SENDER,
    STEP,
    TRANSACTION_TYPES,
    require_columns,
)
from ledgerhound.session import run_concurrently


@dataclass(frozen=True)
class InputColumns:
    """A model's input columns: standardised, one-hot encoded, or passed through."""

    scaled: Sequence[str] = ()
    categorical: Sequence[str] = ()
    plain: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return [*self.scaled, *self.categorical, *self.plain]


# The inputs of the fraud model, in vector order.
MODEL_INPUTS = InputColumns(
    scaled=(
        "hour",
        "log_amount",
        "tx_count_6hr",
        "cum_amount_sent",
        "oldbalanceOrg",
        "zscore_amount",
        "time_since_last_tx",
    ),
    categorical=("type", "tx_type"),
)

# The inputs of the random forest, which needs neither scaling nor sender history features.
FOREST_INPUTS = InputColumns(
    plain=(
        *MONEY_COLUMNS,
        "log_amount",
        STEP,
        "hour",
        *[f"type_{name}" for name in TRANSACTION_TYPES],
    )
)


def _has_type(name: str) -> Column:
    return flag(F.col("type") == name)


# Row-level derived columns: name -> (expression builder, source columns).
_DERIVED_COLUMNS: dict[str, tuple[Callable[[], Column], list[str]]] = {
    "hour": (hour_of_day, [STEP]),
    "tx_type": (party_pair, [SENDER, RECIPIENT]),
    "log_amount": (partial(log_money, "amount"), ["amount"]),
    "is_balance_drained": (
        lambda: flag(moves_whole_balance()),
        ["amount", "oldbalanceOrg"],
    ),
    **{
        f"type_{name}": (partial(_has_type, name), ["type"])
        for name in TRANSACTION_TYPES
    },
}


def model_column(name: str) -> Column:
    """Return the expression for a row-level derived column, or a column reference for any other name."""
    return _DERIVED_COLUMNS[name][0]() if name in _DERIVED_COLUMNS else F.col(name)


def with_model_columns(
    features_df: DataFrame, names: Iterable[str] = tuple(MODEL_INPUTS.columns)
) -> DataFrame:
    """Add the row-level derived columns among ``names``, such as ``hour``."""
    return features_df.withColumns(
        {name: model_column(name) for name in names if name in _DERIVED_COLUMNS}
    )


def get_source_columns(names: Iterable[str]) -> list[str]:
    """Return the transaction columns needed to derive the sender features and the named model columns."""
    sources = {STEP, "amount", SENDER}
    for name in set(names).difference(SENDER_FEATURES):
        sources.update(
            _DERIVED_COLUMNS[name][1] if name in _DERIVED_COLUMNS else [name]
        )
    return sorted(sources)


def get_stored_columns(names: Sequence[str]) -> set[str]:
    """Return the feature table columns that ``with_model_columns`` needs to produce all of ``names``."""
    return set(names).difference(_DERIVED_COLUMNS).union(get_source_columns(names))


@dataclass(frozen=True)
class Preprocessor:
    """Scaling and encoding parameters fitted on the training data.

    Attributes:
        means: Each scaled column's mean; None if the column had no finite value.
        scales: Each scaled column's population standard deviation, or 1 if it was constant.
        categories: Each categorical column's values in code point order, with the first dropped.
        plain: The passthrough columns.
    """

    means: dict[str, float | None]
    scales: dict[str, float]
    categories: dict[str, list[str]]
    plain: list[str]

    @classmethod
    def fit(cls, rows: DataFrame, inputs: InputColumns = MODEL_INPUTS) -> Preprocessor:
        """Fit means, scales and categories, ignoring missing and infinite values."""
        require_columns(rows, inputs.columns)
        scaling_stats, categories = run_concurrently(
            rows.sparkSession,
            partial(_compute_scaling_stats, rows, inputs.scaled),
            partial(_collect_categories, rows, inputs.categorical),
        )
        return cls(
            means={name: mean for name, (mean, _) in scaling_stats.items()},
            scales={name: scale or 1.0 for name, (_, scale) in scaling_stats.items()},
            categories={name: values[1:] for name, values in categories.items()},
            plain=list(inputs.plain),
        )

    @classmethod
    def from_json(cls, text: str) -> Preprocessor:
        """Deserialise a preprocessor from the output of ``to_json``."""
        params = json.loads(text)
        return cls(**{field.name: params[field.name] for field in fields(cls)})

    def to_json(self) -> str:
        """Serialise the fitted parameters to JSON, along with the input names in vector order."""
        return json.dumps({"input_names": self.input_names, **asdict(self)}, indent=2)

    def steadied(self) -> Preprocessor:
        """Return a copy with means and scales rounded to ten significant digits.

        Their low-order bits depend on summation order and could flip the branch taken by a value that lies
        exactly on a split threshold.
        """

        def round_values(values: dict[str, float | None]) -> dict[str, float | None]:
            return {
                name: value and float(f"{value:.10g}") for name, value in values.items()
            }

        return replace(
            self, means=round_values(self.means), scales=round_values(self.scales)
        )

    @property
    def columns(self) -> list[str]:
        """The columns that the preprocessor reads."""
        return [*self.means, *self.categories, *self.plain]

    @property
    def input_names(self) -> list[str]:
        """The name of each element of the input vector."""
        indicators = [
            f"{name}_{value}"
            for name, values in self.categories.items()
            for value in values
        ]
        return [*self.means, *indicators, *self.plain]

    def scaled(self, name: str) -> Column:
        """Standardise a column using its fitted mean and scale."""
        return (finite(name) - F.lit(self.means[name]).cast("double")) / self.scales[
            name
        ]

    def indicators(self, name: str, element_type: str = "int") -> Column:
        """One-hot encode a column. The dropped category, unseen values and nulls encode as all zeros."""
        return one_hot_array(
            self._place(name), len(self.categories[name]), element_type
        )

    def array(self) -> Column:
        """Assemble the inputs into an array in ``input_names`` order, replacing missing and infinite values with 0."""

        def fill_nulls(values: Iterable[Column]) -> Column:
            # The lambda also excludes this from the preceding codegen stage, which would get too large for the JVM to compile.
            return F.transform(
                F.array(*values).cast("array<double>"),
                lambda value: F.coalesce(value, F.lit(0.0)),
            )

        indicators = [self.indicators(name, "double") for name in self.categories]
        return F.concat(
            fill_nulls(map(self.scaled, self.means)),
            *indicators,
            fill_nulls(map(finite, self.plain)),
        )

    def vector(self) -> Column:
        """Return ``array`` as an MLlib vector."""
        return array_to_vector(self.array())

    def compact(self) -> Column:
        """Return ``array`` as a ``compact_inputs`` struct, whose size does not grow with the number of categories."""
        scaled = [F.zeroifnull(self.scaled(name)) for name in self.means]
        categorical = [
            (self._place(name), len(values)) for name, values in self.categories.items()
        ]
        return compact_inputs(
            [
                *scaled,
                *categorical,
                *[F.zeroifnull(finite(name)) for name in self.plain],
            ]
        )

    def _place(self, name: str) -> Column:
        return F.array_position(string_array(self.categories[name]), F.col(name)).cast(
            "int"
        )


def _compute_scaling_stats(
    rows: DataFrame, names: Sequence[str]
) -> dict[str, tuple[float | None, float | None]]:
    def build_stats_expr(name: str) -> Column:
        value = finite(name)
        has_variance = F.min(value) < F.max(value)
        mean = F.when(has_variance, F.avg(value)).otherwise(F.min(value))
        return F.struct(
            mean.alias("mean"), F.when(has_variance, F.stddev_pop(value)).alias("scale")
        ).alias(name)

    return (
        rows.agg(*map(build_stats_expr, names)).collect()[0].asDict() if names else {}
    )


def _collect_categories(rows: DataFrame, names: Sequence[str]) -> dict[str, list[str]]:
    """Collect each column's sorted distinct values. The result is only about the size of one input vector."""
    if not names:
        return {}
    distinct_pairs = sorted(
        rows.unpivot([], list(names), "name", "value").dropna().distinct().collect()
    )
    return {
        name: [value for column_name, value in distinct_pairs if column_name == name]
        for name in names
    }

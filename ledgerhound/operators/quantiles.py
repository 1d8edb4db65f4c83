"""Exact quantiles that never gather a group's values in one task, as ``percentile`` does."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.operators.joins import lookup_join
from ledgerhound.operators.running import WindowFrame, Total, with_running_aggregates
from ledgerhound.session import materialize

QUARTILES = {"q1_value": 0.25, "median_value": 0.5, "q3_value": 0.75}

# A sketch of this accuracy misses a rank by at most 1/1000 of the values. The bracket is three times as
# wide on each side, which from 10,000 values on leaves at least 20 ranks to spare.
_SKETCH_ACCURACY = 1000
_BRACKET_MARGIN = 3 / _SKETCH_ACCURACY
_MIN_BRACKETED_VALUES = 10_000


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    shares: Mapping[str, float],
    **alongside: Column,
) -> DataFrame:
    """Per group, a column for each named share: the linearly interpolated quantile of the ``value`` column.

    A sketch first brackets each quantile. Values outside all brackets are then moved to a bracket's edge,
    which keeps every rank inside the brackets but lets map-side aggregation collapse 98% of the rows.
    ``alongside`` names further aggregates to return, which share the sketch's scan.
    """
    value, edges = F.col("value"), F.col("_edges")
    ascending = sorted(shares.values())
    edge_shares = [
        min(1.0, max(0.0, share + side * _BRACKET_MARGIN))
        for share in ascending
        for side in (-1, 1)
    ]
    sketch = F.when(
        F.count(value) >= _MIN_BRACKETED_VALUES,
        F.percentile_approx(value, edge_shares, _SKETCH_ACCURACY),
    )
    aggregates = [
        aggregate.alias(name)
        for name, aggregate in {"_edges": sketch, **alongside}.items()
    ]
    sketched = materialize(values.groupBy(*keys).agg(*aggregates))

    moved = F.when(edges.isNull(), value)
    for index in range(0, len(edge_shares), 2):
        moved = moved.when(value <= edges[index + 1], F.greatest(value, edges[index]))
    bracketed = lookup_join(
        values.select(*keys, value).filter(value.isNotNull()),
        sketched.select(*keys, edges),
        keys,
    )
    quantiles = discrete_quantiles(
        bracketed.withColumn("value", moved.otherwise(F.array_max(edges))), keys, shares
    )
    both = sketched.unionByName(quantiles, allowMissingColumns=True)
    return both.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in (*alongside, *shares)]
    )


def discrete_quantiles(
    values: DataFrame, keys: Sequence[str], shares: Mapping[str, float]
) -> DataFrame:
    """As ``exact_quantiles``, by counting each distinct value; the better way when values repeat a lot."""
    return _interpolate_quantiles(
        _with_cumulative_counts(value_counts(values, keys), keys), keys, shares
    )


def median_from_counts(counts: DataFrame) -> float | None:
    """The exact median of each distinct ``value`` taken ``count`` times, or None without values."""
    return (
        _interpolate_quantiles(_with_cumulative_counts(counts, []), [], {"median": 0.5})
        .collect()[0]
        .median
    )


def inverse_cdf_quantiles(
    values: DataFrame, keys: Sequence[str], shares: Mapping[str, float]
) -> DataFrame:
    """Per group and named share, the smallest ``value`` that has at least that share of the values at or below it."""

    def lowest(share: Fraction) -> Column:
        through, size = (
            F.col(name).cast("decimal(19)") for name in ("_through", "_size")
        )
        return F.min(
            F.when(
                through * share.denominator >= size * share.numerator, F.col("value")
            )
        )

    ranked = _with_cumulative_counts(value_counts(values, keys), keys)
    return ranked.groupBy(*keys).agg(
        *[lowest(Fraction(str(share))).alias(name) for name, share in shares.items()]
    )


def value_counts(values: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The ``count`` of each group's distinct non-null values."""
    return values.filter(F.col("value").isNotNull()).groupBy(*keys, "value").count()


def _interpolate_quantiles(
    ranked: DataFrame, keys: Sequence[str], shares: Mapping[str, float]
) -> DataFrame:
    def quantile(share: float) -> Column:
        place = (F.col("_size") - 1) * share

        def value_at(position: Column) -> Column:
            holds_it = (F.col("_through") - F.col("count") <= position) & (
                position < F.col("_through")
            )
            return F.max(F.when(holds_it, F.col("value").cast("double")))

        below = value_at(F.floor(place))
        above = value_at(F.ceil(place))
        weight = F.max(place - F.floor(place))
        return F.when(below == above, below).otherwise(
            below * (1 - weight) + above * weight
        )

    return ranked.groupBy(*keys).agg(
        *[quantile(share).alias(name) for name, share in shares.items()]
    )


def _with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add to ``value_counts`` the number of values up to each, and the group's size."""
    measures = {
        "_through": Total("count", WindowFrame.THROUGH),
        "_size": Total("count", WindowFrame.WHOLE),
    }
    return with_running_aggregates(materialize(counts), keys, ["value"], measures)

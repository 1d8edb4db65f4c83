"""Mergeable summary statistics for computing the mean and standard deviation.

A summary is a struct of count, mean, sum of squared deviations from the mean (M2), min and max. Summaries
of disjoint sets merge without the catastrophic cancellation of raw sums of squares (Chan, Golub and
LeVeque, 1979), so a sender's history can be aggregated across tasks and batches.
A null summary represents the empty set.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Scope = Callable[[Column], Column]


def per_group(aggregate: Column) -> Column:
    """Return the aggregate unchanged for ``groupBy``. For a window scope, use ``lambda agg: agg.over(window)``."""
    return aggregate


def _summary_struct(
    count: Column, mean: Column, m2: Column, min_value: Column, max_value: Column
) -> Column:
    fields = {
        "count": count,
        "mean": mean,
        "squares": m2,
        "low": min_value,
        "high": max_value,
    }
    return F.when(
        count > 0, F.struct(*[value.alias(name) for name, value in fields.items()])
    )


def summarize(value: Column, scope: Scope = per_group) -> Column:
    """Aggregate the non-null values into a summary."""
    count = scope(F.count(value))
    return _summary_struct(
        count,
        scope(F.avg(value)),
        scope(F.var_pop(value)) * count,
        scope(F.min(value)),
        scope(F.max(value)),
    )


def merge_summaries(summary: Column, shift: Column, scope: Scope) -> Column:
    """Aggregate partial summaries into one. ``shift`` must be close to their means and the same for all of them."""
    offset = summary["mean"] - shift
    count = scope(F.sum(summary["count"]))
    mean_offset = scope(F.sum(summary["count"] * offset)) / count
    m2 = (
        scope(F.sum(summary["squares"] + summary["count"] * offset * offset))
        - count * mean_offset * mean_offset
    )
    return _summary_struct(
        count,
        shift + mean_offset,
        F.greatest(m2, F.lit(0.0)),
        scope(F.min(summary["low"])),
        scope(F.max(summary["high"])),
    )


def merge(left: Column, right: Column) -> Column:
    """Merge the summaries of two disjoint sets."""
    count = left["count"] + right["count"]
    delta = right["mean"] - left["mean"]
    right_weight = right["count"] / count
    merged = _summary_struct(
        count,
        left["mean"] + delta * right_weight,
        left["squares"]
        + right["squares"]
        + delta * delta * left["count"] * right_weight,
        F.least(left["low"], right["low"]),
        F.greatest(left["high"], right["high"]),
    )
    return F.coalesce(merged, left, right)


def count(summary: Column) -> Column:
    """Return the number of values in the summary."""
    return F.coalesce(summary["count"], F.lit(0))


def mean(summary: Column) -> Column:
    """Return the mean, or null for an empty summary. The result is exact when all values are equal."""
    return F.when(summary["low"] == summary["high"], summary["low"]).otherwise(
        summary["mean"]
    )


def safe_stddev(summary: Column) -> Column:
    """Return the sample standard deviation, or 1 with fewer than two distinct values to avoid division by zero."""
    has_variance = (summary["low"] < summary["high"]) & (summary["squares"] > 0)
    return F.when(
        has_variance, F.sqrt(summary["squares"] / (summary["count"] - 1))
    ).otherwise(1.0)


def zscore(value: Column, summary: Column) -> Column:
    """Return the z-score of ``value`` using ``safe_stddev``, or 0 for an empty summary."""
    return F.when(summary.isNull(), 0.0).otherwise(
        (value - mean(summary)) / safe_stddev(summary)
    )

"""Distributions of the money columns by label, used for bar, violin and scatter charts."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.arrays import explode_records
from ledgerhound.functions.scalars import (
    finite,
    has_risky_type,
    is_labelled,
    log10_money,
    nan_to_null,
)
from ledgerhound.operators.joins import lookup_join
from ledgerhound.operators.quantiles import QUARTILES, exact_quantiles
from ledgerhound.schema import LABEL, MONEY_COLUMNS
from ledgerhound.session import materialize, repartition_small_input

_CURVE_KEYS = ["type", LABEL, "column_name"]

# Sentinel "type" for summary rows of raw values across all types; all other summary rows are log-scale.
_ALL_TYPES = ""

# Values in a bin are replaced by their mean. At this resolution, the error is well under 1% of the peak density.
_BINS_PER_BANDWIDTH = 32


def unpivot_money_columns(
    df: DataFrame, keys: Sequence[str], transform: Callable[[str], Column] = nan_to_null
) -> DataFrame:
    """Apply ``transform`` to the money columns and unpivot to long format: the keys, ``column_name`` and ``value``."""
    transformed_df = repartition_small_input(
        df.select(*keys, *[transform(name).alias(name) for name in MONEY_COLUMNS])
    )
    return transformed_df.unpivot(
        list(keys), list(MONEY_COLUMNS), "column_name", "value"
    )


def summarize_money(transactions: DataFrame) -> DataFrame:
    """Compute the statistics for ``means_and_medians``, ``log_quartiles`` and ``log_densities`` in two shared scans."""
    values_df = unpivot_money_columns(
        transactions.filter(F.col(LABEL).isNotNull()), ["type", LABEL]
    )
    log_value = log10_money("value")
    include_log_value = has_risky_type() & is_labelled() & log_value.isNotNull()
    scales = [
        {"type": _ALL_TYPES, "value": F.col("value")},
        {"type": F.when(include_log_value, F.col("type")), "value": log_value},
    ]
    return materialize(
        _summarize_values(
            values_df.select(LABEL, "column_name", explode_records(scales)).dropna(
                subset=["type"]
            )
        )
    )


def means_and_medians(
    transactions: DataFrame, summary: DataFrame | None = None
) -> DataFrame:
    """Return the mean and exact median of each money column per label, one statistic per row."""
    raw_stats_df = (
        summary or _summarize_values(_unpivot_raw_values(transactions))
    ).filter(F.col("type") == _ALL_TYPES)
    renamed_df = raw_stats_df.withColumnRenamed("median_value", "median")
    return renamed_df.unpivot(
        [LABEL, "column_name"], ["mean", "median"], "statistic", "stat_value"
    )


def log_quartiles(
    transactions: DataFrame, summary: DataFrame | None = None
) -> DataFrame:
    """Return the five-number summary of each log-scale money column, per risky type and label."""
    log_stats_df = (
        summary or _summarize_values(_unpivot_log_values(transactions))
    ).filter(F.col("type") != _ALL_TYPES)
    return log_stats_df.select(
        *_CURVE_KEYS, "value_count", "min_value", *QUARTILES, "max_value"
    )


def log_densities(
    transactions: DataFrame, summary: DataFrame | None = None, points: int = 100
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of each log-scale money column, per risky type and label.

    The bandwidth follows Scott's rule. Values are first aggregated into narrow bins, so the kernel is
    evaluated per bin rather than per transaction.
    """
    values_df = _unpivot_log_values(transactions)
    bandwidth = F.col("bandwidth")
    stats_df = summary or values_df.groupBy(*_CURVE_KEYS).agg(
        *[expr.alias(name) for name, expr in _build_moment_aggregates().items()]
    )
    kde_params_df = materialize(
        stats_df.select(
            *_CURVE_KEYS,
            (F.col("std") * F.pow("value_count", -1 / 5)).alias("bandwidth"),
            F.col("min_value").alias("low"),
            F.col("max_value").alias("high"),
        ).filter((F.col("low") < F.col("high")) & (bandwidth > 0))
    )
    bin_no = F.floor((F.col("value") - F.col("low")) / bandwidth * _BINS_PER_BANDWIDTH)
    bins_df = (
        lookup_join(values_df, kde_params_df, _CURVE_KEYS, "inner")
        .groupBy(*kde_params_df.columns, bin_no.alias("bin_no"))
        .agg(F.count("*").alias("copies"), F.avg("value").alias("centre"))
    )
    grid_start = F.col("low") - 2 * bandwidth
    grid_stop = F.col("high") + 2 * bandwidth
    distance = (F.col("grid_value") - F.col("centre")) / bandwidth
    kernel = F.exp(-distance * distance / 2) / (bandwidth * math.sqrt(2 * math.pi))
    return (
        bins_df.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
        )
        .withColumn(
            "grid_value",
            grid_start + (grid_stop - grid_start) * F.col("point_no") / (points - 1),
        )
        .groupBy(*_CURVE_KEYS, "point_no", "bandwidth", "grid_value")
        .agg((F.sum(F.col("copies") * kernel) / F.sum("copies")).alias("density"))
    )


def compute_pairwise_histograms(
    transactions: DataFrame, num_bins: int = 100
) -> DataFrame:
    """Compute a 2D histogram for each pair of money columns and each label, omitting empty bins."""
    labelled_df = transactions.filter(is_labelled())
    min_max_exprs = [
        F.array(F.min(finite(name)), F.max(finite(name))).alias(name)
        for name in MONEY_COLUMNS
    ]
    ranges = labelled_df.agg(*min_max_exprs).collect()[0]

    def assign_bin(name: str) -> Column:
        value, (low, high) = finite(name), ranges[name]
        bin_index = (
            F.lit(0)
            if low == high
            else F.least(num_bins * (value - low) / (high - low), F.lit(num_bins - 1))
        )
        return F.when(value.isNotNull(), bin_index.cast("int")).alias(name)

    pairs = list(combinations(MONEY_COLUMNS, 2))
    return (
        labelled_df.select(LABEL, *map(assign_bin, MONEY_COLUMNS))
        .select(
            LABEL,
            explode_records(
                {"pair": n, "bin_x": F.col(x), "bin_y": F.col(y)}
                for n, (x, y) in enumerate(pairs)
            ),
        )
        .dropna()
        .groupBy("pair", LABEL, "bin_x", "bin_y")
        .agg(F.count("*").alias("row_count"))
        .select(
            F.get(F.lit([x for x, _ in pairs]), "pair").alias("column_x"),
            F.get(F.lit([y for _, y in pairs]), "pair").alias("column_y"),
            LABEL,
            "bin_x",
            "bin_y",
            "row_count",
        )
    )


def _build_moment_aggregates() -> dict[str, Column]:
    aggregates = {
        "value_count": F.count,
        "mean": F.avg,
        "std": F.stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    return {name: aggregate("value") for name, aggregate in aggregates.items()}


def _summarize_values(values_df: DataFrame) -> DataFrame:
    return exact_quantiles(
        values_df, _CURVE_KEYS, QUARTILES, **_build_moment_aggregates()
    )


def _unpivot_raw_values(transactions: DataFrame) -> DataFrame:
    return unpivot_money_columns(
        transactions.filter(F.col(LABEL).isNotNull()), [LABEL]
    ).withColumn("type", F.lit(_ALL_TYPES))


def _unpivot_log_values(transactions: DataFrame) -> DataFrame:
    risky_df = transactions.filter(has_risky_type() & is_labelled())
    return unpivot_money_columns(risky_df, ["type", LABEL], log10_money).filter(
        F.col("value").isNotNull()
    )

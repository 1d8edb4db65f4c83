"""Pearson correlations, and the leakage and collinearity checks built on them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.functions.scalars import all_of, flag, is_labelled, named, nan_to_null
from ledgerhound.operators.features import SENDER_FEATURES, with_row_features
from ledgerhound.schema import LABEL, MONEY_COLUMNS, STEP, split_columns_by_type
from ledgerhound.session import create_summary_df

# Correlations equal to this many decimals are ties. Also sets the cutoff below which singular values are treated as noise.
_SIGNIFICANT_DECIMALS = 12

# Statistics per column pair, over the rows with both values present: count, means, 2x2 scatter matrix, minima and maxima.
_SUMMARY_SCHEMA = "pair long, size long, mean array<double>, scatter array<double>, low array<double>, high array<double>"


def compute_correlations(
    rows: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute each column pair's Pearson correlation and count of pairwise-complete rows in a single scan.

    The correlation is null if there are fewer than two such rows, or if either column is constant over them.
    """
    column_names = sorted({name for pair in pairs for name in pair})
    partition_stats_df = rows.select(
        *[named(name).cast("double") for name in column_names]
    ).mapInArrow(
        _make_partition_summarizer(
            [[column_names.index(a), column_names.index(b)] for a, b in pairs]
        ),
        _SUMMARY_SCHEMA,
    )
    all_pairs_df = rows.sparkSession.range(len(pairs), numPartitions=1).toDF("pair")
    size = F.col("size")
    pair_window = Window.partitionBy("pair")

    def offset_from_global_mean(axis: int) -> Column:
        mean = F.col("mean")[axis]
        return mean - F.try_divide(
            F.sum(size * mean).over(pair_window), F.sum(size).over(pair_window)
        )

    def merge_scatter(i: int, j: int) -> Column:
        return F.sum(
            F.col("scatter")[2 * i + j] + size * F.col("offset")[i] * F.col("offset")[j]
        )

    both_vary = all_of(
        F.min(F.col("low")[axis]) < F.max(F.col("high")[axis]) for axis in (0, 1)
    )
    pearson = F.try_divide(
        merge_scatter(0, 1), F.sqrt(merge_scatter(0, 0)) * F.sqrt(merge_scatter(1, 1))
    )
    return (
        partition_stats_df.unionByName(all_pairs_df, allowMissingColumns=True)
        .withColumn(
            "offset", F.array(offset_from_global_mean(0), offset_from_global_mean(1))
        )
        .groupBy("pair")
        .agg(
            F.zeroifnull(F.sum(size)).alias("pair_rows"),
            F.when(both_vary, pearson).alias("pearson"),
        )
        .select(
            F.lit([a for a, _ in pairs])[F.col("pair")].alias("column_a"),
            F.lit([b for _, b in pairs])[F.col("pair")].alias("column_b"),
            "pair_rows",
            _clip_correlation(F.col("pearson")).alias("correlation"),
        )
    )


def correlate_all(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute correlations for every ordered pair of ``columns`` (default: all numeric columns except the ID)."""
    triangle_df = compute_correlations(
        rows,
        list(
            combinations_with_replacement(columns or split_columns_by_type(rows)[0], 2)
        ),
    )
    swapped_pair = F.struct(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b")
    )
    ordered_pairs = F.array_distinct(
        F.array(F.struct("column_a", "column_b"), swapped_pair)
    )
    return triangle_df.select(F.inline(ordered_pairs), "pair_rows", "correlation")


def compute_correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Return the correlation matrix of ``columns``. All entries for a constant column are zero."""
    matrix = np.zeros((len(columns), len(columns)))
    for pair in correlate_all(rows, columns).collect():
        matrix[columns.index(pair.column_a), columns.index(pair.column_b)] = (
            pair.correlation or 0.0
        )
    return np.nan_to_num(matrix)


def compute_label_correlations(
    rows: DataFrame, candidates: Mapping[str, Column], cutoff: float = 0.8
) -> DataFrame:
    """Correlate each candidate feature with the label, flagging absolute correlations of at least ``cutoff`` as leakage."""
    candidates_df = rows.filter(is_labelled()).select(
        LABEL, *[expr.alias(name) for name, expr in candidates.items()]
    )
    return compute_correlations(
        candidates_df, [(name, LABEL) for name in candidates]
    ).select(
        F.col("column_a").alias("feature"),
        "pair_rows",
        "correlation",
        F.coalesce(F.abs(nan_to_null("correlation")) >= cutoff, F.lit(False)).alias(
            "is_leak"
        ),
    )


def screen_for_leakage(features: DataFrame, cutoff: float = 0.8) -> DataFrame:
    """Check every candidate feature of the fraud model for target leakage using ``compute_label_correlations``."""
    numeric = (
        STEP,
        *MONEY_COLUMNS,
        *SENDER_FEATURES,
        "hour",
        "is_balance_drained",
        "max_tx_amount",
    )
    one_hot = {
        f"tx_type_{pair}": flag(F.col("tx_type") == pair) for pair in ("C-C", "C-M")
    }
    return compute_label_correlations(
        with_row_features(features),
        {name: F.col(name) for name in numeric} | one_hot,
        cutoff,
    )


def compute_collinearity(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's R-squared when regressed on the others, and the column most correlated with it.

    All regressions are solved from the correlation matrix, so the input is scanned once.
    """
    matrix = compute_correlation_matrix(rows, columns)
    non_constant = [index for index in range(len(columns)) if matrix[index, index]]

    def regress_on_others(index: int) -> tuple[float | None, str | None, float | None]:
        predictors = [other for other in non_constant if other != index]
        if index not in non_constant or not predictors:
            return (0.0 if index in non_constant else None), None, None
        correlations = matrix[index, predictors]
        weights, *_ = np.linalg.lstsq(
            matrix[np.ix_(predictors, predictors)],
            correlations,
            rcond=10.0**-_SIGNIFICANT_DECIMALS,
        )
        strongest = np.abs(correlations).round(_SIGNIFICANT_DECIMALS).argmax()
        return (
            float(np.clip(weights @ correlations, 0, 1)),
            columns[predictors[strongest]],
            float(correlations[strongest]),
        )

    return create_summary_df(
        rows.sparkSession,
        [(name, *regress_on_others(index)) for index, name in enumerate(columns)],
        "feature string, r_squared double, closest_feature string, closest_correlation double",
    )


def _make_partition_summarizer(
    pairs: list[list[int]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that reduces a partition to one ``_SUMMARY_SCHEMA`` row per pair of column indexes.

    The function is a closure, so this package need not be installed on the workers. Dozens of pairs require
    hundreds of aggregates, which NumPy updates several times faster than Spark does.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        size = np.zeros(len(pairs), dtype=np.int64)
        mean = np.zeros((len(pairs), 2))
        scatter = np.zeros((len(pairs), 2, 2))
        low = np.full_like(mean, np.inf)
        high = np.full_like(mean, -np.inf)
        for batch in batches:
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            is_present = ~np.isnan(values)
            for pair, column_indexes in enumerate(pairs):
                points = values[column_indexes].compress(
                    is_present[column_indexes].all(axis=0), axis=1
                )
                if batch_count := points.shape[1]:
                    batch_mean = points.mean(axis=1)
                    centred = points - batch_mean[:, None]
                    delta = batch_mean - mean[pair]
                    weight = batch_count / (size[pair] + batch_count)
                    scatter[pair] += (
                        np.einsum("in,jn", centred, centred)
                        + np.outer(delta, delta) * size[pair] * weight
                    )
                    mean[pair] += delta * weight
                    size[pair] += batch_count
                    low[pair] = np.minimum(low[pair], points.min(axis=1))
                    high[pair] = np.maximum(high[pair], points.max(axis=1))
        stats = {
            "mean": mean,
            "scatter": scatter.reshape(-1, 4),
            "low": low,
            "high": high,
        }
        yield pa.record_batch(
            {"pair": range(len(pairs)), "size": size}
            | {k: v.tolist() for k, v in stats.items()}
        )

    return summarize_partition


def _clip_correlation(correlation: Column) -> Column:
    return F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation)

"""Approximate aggregates with known error bounds. Only fixed-size sketches and counts are shuffled, never rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.functions.arrays import with_count_at_most
from ledgerhound.functions.scalars import flag, is_fraud, is_labelled
from ledgerhound.operators.distributions import unpivot_money_columns
from ledgerhound.operators.evaluation import area_under_roc, filter_valid_scores
from ledgerhound.operators.joins import lookup_join
from ledgerhound.schema import LABEL, RECIPIENT, SENDER
from ledgerhound.session import materialize

# At this accuracy, a quantile sketch has a relative rank error of at most 1/5000.
_ACCURACY = 5000


def estimate_quartiles(transactions_df: DataFrame) -> DataFrame:
    """Estimate each money column's quartiles per label, with a rank error of at most 0.02% of the rows."""
    quartiles_df = (
        unpivot_money_columns(transactions_df.filter(is_labelled()), [LABEL])
        .groupBy(LABEL, "column_name")
        .agg(
            F.count("value").alias("value_count"),
            F.percentile_approx("value", [0.25, 0.5, 0.75], _ACCURACY).alias(
                "estimates"
            ),
        )
    )
    return quartiles_df.select(
        "*", F.posexplode("estimates").alias("index", "estimate")
    ).select(
        LABEL,
        "column_name",
        (F.col("index") + 1).alias("quartile"),
        "value_count",
        "estimate",
    )


def estimate_distinct_accounts(
    transactions_df: DataFrame, lg_nom_entries: int = 14
) -> DataFrame:
    """Estimate the number of distinct senders and recipients per type and label using theta sketches.

    Counts are exact up to 2^``lg_nom_entries`` accounts; above that, the default has a standard error of 0.8%.
    """

    def estimate_distinct_count(column_name: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        account_hash = F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name))
        return F.theta_sketch_estimate(F.theta_sketch_agg(account_hash, lg_nom_entries))

    return (
        transactions_df.filter(is_labelled() & F.col("type").isNotNull())
        .groupBy("type", LABEL)
        .agg(
            F.count("*").alias("row_count"),
            estimate_distinct_count(SENDER).alias("senders_estimate"),
            estimate_distinct_count(RECIPIENT).alias("recipients_estimate"),
        )
    )


def estimate_busy_accounts(
    transactions_df: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find every sender and recipient with at least ``min_support`` of the rows, and none with under half of that.

    The frequent-items sketch has an error of at most an eighth of ``min_support``, and accounts are reported
    when their estimate reaches three quarters of it.
    """
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(24 / min_support)

    def sketch_top_accounts(role: str, column_name: str) -> Column:
        top_accounts = F.call_function(
            "approx_top_k", F.col(column_name), F.lit(top_k), F.lit(max_items_tracked)
        )
        return F.struct(
            F.lit(role).alias("account_role"),
            F.count(column_name).alias("role_rows"),
            top_accounts.alias("busiest"),
        )

    return (
        transactions_df.agg(
            F.array(
                sketch_top_accounts("sender", SENDER),
                sketch_top_accounts("recipient", RECIPIENT),
            ).alias("roles")
        )
        .select(F.inline("roles"))
        .select(
            "account_role",
            "role_rows",
            F.inline("busiest").alias("account", "rows_estimate"),
        )
        .filter(
            F.col("account").isNotNull()
            & (F.col("rows_estimate") >= 0.75 * min_support * F.col("role_rows"))
        )
        .select("account_role", "account", "role_rows", "rows_estimate")
    )


def estimate_roc_auc(
    scores_df: DataFrame, keys: Sequence[str], num_bins: int = 400
) -> DataFrame:
    """Estimate each group's ROC AUC to within 1/(2 * ``num_bins``) + 0.0002, without sorting the scores.

    Scores are binned by quantiles of the fraud scores, with a separate bin for each edge value.
    Only pairs strictly inside the same bin are approximated as ties, and each such bin holds only a small
    fraction of the frauds, regardless of class imbalance or how tightly the scores cluster.
    """
    edges_df = _estimate_fraud_quantiles(
        scores_df, keys, [index / num_bins for index in range(num_bins + 1)]
    )
    binned_df = _place(scores_df, edges_df, keys, num_bins + 1, "left")
    on_edge = F.get("edges", F.col("edges_reached") - 1) == F.col("score")
    descending_window = Window.partitionBy(*keys).orderBy(
        F.desc("edges_reached"), "on_edge"
    )
    return (
        binned_df.groupBy(*keys, "edges_reached", flag(on_edge).alias("on_edge"))
        .agg(
            F.count_if(is_fraud()).alias("frauds"),
            F.count_if(~is_fraud()).alias("non_frauds"),
        )
        .withColumn("true_positives", F.sum("frauds").over(descending_window))
        .groupBy(*keys)
        .agg(
            F.sum("frauds").alias("fraud_rows"),
            F.sum("non_frauds").alias("non_fraud_rows"),
            area_under_roc().alias("roc_auc_estimate"),
        )
    )


def estimate_threshold_curve(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate a threshold per percent of recall, with its exact precision and recall, for each group with frauds."""
    edges_df = _estimate_fraud_quantiles(
        scores_df, keys, [percent / 100 for percent in range(100)]
    )
    counts_df = (
        _place(scores_df, edges_df, keys, 100, "inner")
        .groupBy(*keys, "edges_reached")
        .agg(F.count_if(is_fraud()).alias("frauds"), F.count("*").alias("rows"))
    )
    thresholds_df = edges_df.select(
        *keys, F.posexplode("edges").alias("index", "threshold")
    )
    group_window = Window.partitionBy(*keys)
    descending_window = group_window.orderBy(F.desc("edges_reached"))
    true_positives = F.sum("frauds").over(descending_window)
    fraud_count = F.sum("frauds").over(group_window)
    return (
        thresholds_df.withColumn("edges_reached", F.col("index") + 1)
        .join(counts_df, [*keys, "edges_reached"], "left")
        .select(
            *keys,
            (100 - F.col("index")).alias("recall_percent"),
            fraud_count.alias("fraud_rows"),
            "threshold",
            (true_positives / F.sum("rows").over(descending_window)).alias(
                "fraud_precision"
            ),
            (true_positives / fraud_count).alias("fraud_recall"),
        )
    )


def _estimate_fraud_quantiles(
    scores_df: DataFrame, keys: Sequence[str], probabilities: list[float]
) -> DataFrame:
    """Estimate the fraud score quantiles of each group with frauds, as an ascending ``edges`` array."""
    fraud_df = filter_valid_scores(scores_df).filter(is_fraud())
    return materialize(
        fraud_df.groupBy(*keys).agg(
            F.percentile_approx("score", probabilities, _ACCURACY).alias("edges")
        )
    )


def _place(
    scores_df: DataFrame,
    edges_df: DataFrame,
    keys: Sequence[str],
    num_edges: int,
    how: str,
) -> DataFrame:
    """Bin the scores by adding ``edges_reached``, the number of the group's edges at or below the row's score."""
    joined_df = lookup_join(
        filter_valid_scores(scores_df).select(*keys, LABEL, "score"),
        edges_df,
        keys,
        how,
    )
    return with_count_at_most(
        joined_df, "edges_reached", F.col("edges"), F.col("score"), num_edges
    )

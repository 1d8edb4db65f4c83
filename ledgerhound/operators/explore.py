"""Exploratory counts and rates that compare fraud with other transactions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhound.functions import metrics, scalars
from ledgerhound.functions.scalars import finite, flag, is_fraud, is_labelled
from ledgerhound.operators.recipients import find_multi_fraud_accounts
from ledgerhound.operators.running import (
    Greatest,
    WindowFrame,
    Total,
    with_running_aggregates,
)
from ledgerhound.schema import LABEL, RECIPIENT, SENDER, SOURCE_FLAG, STEP
from ledgerhound.session import materialize


def count_labels_by_segment(transactions: DataFrame) -> DataFrame:
    """Count rows by type, hour, party pair and label in a single scan shared by the label tables and key findings."""
    involves_merchant = F.col(SENDER).startswith("M") | F.col(RECIPIENT).startswith("M")
    group_keys = (
        "type",
        scalars.hour_of_day().alias("hour"),
        scalars.party_pair().alias("tx_type"),
        LABEL,
    )
    return transactions.groupBy(*group_keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_fraud() & F.col(RECIPIENT).isNotNull()).alias("received_frauds"),
        F.count_if(is_fraud() & involves_merchant).alias("merchant_frauds"),
        F.count_if(is_fraud() & scalars.empties_account()).alias("emptied_frauds"),
        F.count_if(is_fraud() & scalars.hits_amount_cap()).alias("capped_frauds"),
    )


def labels_by(tally: DataFrame, name: str) -> DataFrame:
    """Sum the row counts from ``count_labels_by_segment`` by the column ``name`` and the label, excluding nulls."""
    return (
        tally.dropna(subset=[name, LABEL])
        .groupBy(name, LABEL)
        .agg(F.sum("row_count").alias("row_count"))
    )


def labels_by_hour(tally: DataFrame) -> DataFrame:
    """Return the row count per hour of day and label, and its proportion of that hour's total."""
    counts_df = labels_by(tally, "hour")
    return counts_df.withColumn(
        "proportion",
        F.col("row_count") / F.sum("row_count").over(Window.partitionBy("hour")),
    )


def compute_fraud_rates(transactions: DataFrame, group_col: str = "type") -> DataFrame:
    """Compute the fraud count, non-fraud count and fraud rate for each value of ``group_col``."""
    return (
        transactions.filter(is_labelled() & F.col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(
            F.count_if(~is_fraud()).alias("non_fraud_rows"),
            F.count_if(is_fraud()).alias("fraud_rows"),
            _fraction_where(is_fraud()).alias("fraud_rate"),
        )
    )


def summarize_activity_by_step(transactions: DataFrame) -> DataFrame:
    """Return each step's row count, fraud count, cumulative fraud count and gap since the previous step."""
    step_counts_df = (
        transactions.filter(F.col(STEP).isNotNull())
        .groupBy(STEP)
        .agg(
            F.count("*").alias("row_count"), F.count_if(is_fraud()).alias("fraud_rows")
        )
    )
    aggregates = {
        "frauds_so_far": Total("fraud_rows", WindowFrame.THROUGH),
        "previous": Greatest(STEP, WindowFrame.BEFORE),
    }
    cumulative_df = with_running_aggregates(
        materialize(step_counts_df), [], [STEP], aggregates
    )
    return cumulative_df.withColumn(
        "steps_since_previous", F.try_subtract(STEP, "previous")
    ).drop("previous")


def compute_drained_rates(transactions: DataFrame) -> DataFrame:
    """Compute, per label, how often a transaction empties the sender's account, moves its whole balance or hits the amount cap."""
    is_emptied = scalars.empties_account()
    is_capped = scalars.hits_amount_cap()
    return (
        transactions.filter(is_labelled())
        .groupBy(LABEL)
        .agg(
            F.count("*").alias("row_count"),
            _fraction_where(is_emptied).alias("emptied_share"),
            _fraction_where(scalars.moves_whole_balance()).alias("whole_balance_share"),
            _fraction_where(is_capped).alias("capped_share"),
            _fraction_where(is_emptied | is_capped).alias("emptied_or_capped_share"),
        )
    )


def compute_balance_error_rates(
    transactions: DataFrame, tolerance: float = 0.015
) -> DataFrame:
    """Compute how often sender and recipient balance changes do not match the amount, per type and label.

    Each rate covers only rows that have the amount and both balances. The default tolerance allows one cent of rounding.
    """

    def compute_error_rate(old_balance_col: str, new_balance_col: str) -> Column:
        error = F.abs(
            F.abs(finite(new_balance_col) - finite(old_balance_col))
            - F.abs(finite("amount"))
        )
        return F.avg((error > tolerance).cast("int"))

    return (
        transactions.filter(is_labelled() & F.col("type").isNotNull())
        .groupBy("type", LABEL)
        .agg(
            F.count("*").alias("row_count"),
            compute_error_rate("oldbalanceOrg", "newbalanceOrig").alias(
                "sender_error_share"
            ),
            compute_error_rate("oldbalanceDest", "newbalanceDest").alias(
                "recipient_error_share"
            ),
        )
    )


def get_baseline_rules() -> dict[str, Column]:
    """Return the baseline fraud rules that a model should outperform, including the source system's own flag."""
    is_risky = scalars.has_risky_type()
    is_whole_balance = scalars.moves_whole_balance()
    is_capped = scalars.hits_amount_cap()
    return {
        "risky_type": is_risky,
        "early_hours": scalars.in_early_hours(),
        "whole_balance": is_whole_balance,
        "capped": is_capped,
        "combined": is_risky & (is_whole_balance | is_capped),
        "source_flag": F.col(SOURCE_FLAG) == 1,
    }


def evaluate_rules(transactions: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Compute the confusion counts, precision and recall of each fraud alert rule in a single scan."""

    def aggregate_rule(name: str) -> Column:
        counts = metrics.confusion_counts(
            rules[name], flag(is_fraud()), flag(~is_fraud())
        )
        return F.struct(F.lit(name).alias("rule_name"), *counts)

    confusion_df = transactions.filter(is_labelled()).agg(
        F.array(*map(aggregate_rule, rules)).alias("rules")
    )
    return confusion_df.select(F.inline("rules")).withColumns(
        metrics.precision_and_recall()
    )


def key_findings(transactions: DataFrame, tally: DataFrame) -> DataFrame:
    """Return a one-row summary of the fraud rate, affected transaction types, peak hour and repeat accounts.

    Only fraud rows are read from ``transactions``. Everything else comes from ``tally``, the output of
    ``count_labels_by_segment`` over all rows.
    """
    labelled_df = tally.filter(is_labelled())
    row_count = F.zeroifnull(F.sum("row_count"))
    fraud_count = F.zeroifnull(F.sum(F.when(is_fraud(), F.col("row_count"))))
    fraud_types = F.sort_array(F.collect_set(F.when(is_fraud(), F.col("type")))).alias(
        "fraud_types"
    )
    hourly_df = (
        labelled_df.dropna(subset=["hour"])
        .groupBy("hour")
        .agg((fraud_count / row_count).alias("fraud_rate"))
    )
    peak_hour_df = (
        hourly_df.orderBy(F.desc("fraud_rate"), "hour").limit(1).select("hour")
    )
    is_perpetrator = F.col("account_role") == "perpetrator"
    repeat_stats_df = find_multi_fraud_accounts(transactions).agg(
        F.struct(
            F.count_if(is_perpetrator).alias("perpetrators"),
            F.count_if(~is_perpetrator).alias("victims"),
            F.max(F.when(is_perpetrator, F.col("fraud_rows"))).alias("most"),
        )
    )
    fraud_count_cols = (
        "received_frauds",
        "merchant_frauds",
        "emptied_frauds",
        "capped_frauds",
    )
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in fraud_count_cols]
    totals_df = labelled_df.agg(
        row_count.alias("labelled_rows"),
        fraud_count.alias("fraud_rows"),
        fraud_types,
        *sums,
    )
    return totals_df.withColumn("repeats", repeat_stats_df.scalar()).select(
        "labelled_rows",
        "fraud_rows",
        F.try_divide("fraud_rows", "labelled_rows").alias("fraud_share"),
        "fraud_types",
        peak_hour_df.scalar().alias("peak_hour"),
        F.col("repeats.perpetrators").alias("repeat_perpetrators"),
        F.col("repeats.victims").alias("repeat_victims"),
        F.coalesce("repeats.most", F.least("received_frauds", F.lit(1))).alias(
            "top_recipient_frauds"
        ),
        "merchant_frauds",
        "emptied_frauds",
        "capped_frauds",
    )


def _fraction_where(condition: Column) -> Column:
    return F.count_if(condition) / F.count("*")

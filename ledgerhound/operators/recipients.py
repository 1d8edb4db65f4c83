"""Features and reports based on the fraud history of recipient accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions.arrays import explode_records
from ledgerhound.functions.scalars import (
    day_number,
    flag,
    is_fraud,
    is_labelled,
    named,
    nan_to_null,
)
from ledgerhound.operators.joins import as_of_join, lookup_join, split_by_key_membership
from ledgerhound.operators.ordering import top_n
from ledgerhound.operators.running import (
    Greatest,
    WindowFrame,
    Total,
    with_running_aggregates,
)
from ledgerhound.schema import LABEL, RECIPIENT, SENDER, STEP, require_columns
from ledgerhound.session import materialize

# Recipient feature columns. Despite its name, the count is per recipient.
PERPETRATOR_FLAG = "is_repeat_perpetrator"
PERPETRATOR_COUNT = "fraud_count_orig"


def mark_repeat_perpetrators(
    rows: DataFrame,
    history: DataFrame,
    step: str = STEP,
    recipient: str = RECIPIENT,
    label: str = LABEL,
) -> DataFrame:
    """Add a count and flag for frauds in ``history`` sent to each row's recipient at strictly earlier steps.

    The features are point-in-time correct: they exclude the row's own step and later ones, so they are
    safe to train on even when ``rows`` is the history itself.
    """
    require_columns(rows, [step, recipient])
    enriched = with_known_frauds(
        rows, build_fraud_timeline(history, step, recipient, label), step, recipient
    )
    return _with_perpetrator_columns(enriched, "known_frauds").drop("last_fraud_step")


def mark_time_blind(
    rows: DataFrame,
    history: DataFrame,
    step: str = STEP,
    recipient: str = RECIPIENT,
    label: str = LABEL,
) -> DataFrame:
    """Add perpetrator features that ignore the row's step, for models trained on the whole history at once.

    Each fraud is counted once per distinct history step at or after its own. These features leak future
    data when ``rows`` overlaps the history in time; ``measure_temporal_leakage`` quantifies the leakage.
    """
    require_columns(rows, [recipient])
    timeline = build_fraud_timeline(history, step, recipient, label)
    steps = materialize(history.select(step).dropna().distinct())
    step_counts = with_running_aggregates(
        steps,
        [],
        [step],
        {
            "all": Total(F.lit(1), WindowFrame.WHOLE),
            "before": Total(F.lit(1), WindowFrame.BEFORE),
        },
    )
    weights = step_counts.select(
        step, (F.col("all") - F.col("before")).alias("_weight")
    )
    totals = (
        lookup_join(timeline, weights, [step])
        .groupBy(recipient)
        .agg(F.sum(F.col("_frauds") * F.col("_weight")).alias("_weighted"))
    )
    return _with_perpetrator_columns(
        lookup_join(rows, materialize(totals), [recipient]), "_weighted"
    )


def build_fraud_timeline(
    history: DataFrame, step: str = STEP, recipient: str = RECIPIENT, label: str = LABEL
) -> DataFrame:
    """Count frauds per recipient and step, and materialize the result for ``with_known_frauds``."""
    require_columns(history, [step, recipient, label])
    frauds = history.filter(is_fraud(label)).select(recipient, step).dropna()
    return materialize(
        frauds.groupBy(recipient, step).agg(F.count("*").alias("_frauds"))
    )


def with_known_frauds(
    rows: DataFrame, timeline: DataFrame, step: str = STEP, recipient: str = RECIPIENT
) -> DataFrame:
    """Add the count (``known_frauds``) and latest step (``last_fraud_step``) of the recipient's frauds at earlier steps."""
    measures = {
        "known_frauds": Total("_frauds", WindowFrame.THROUGH),
        "last_fraud_step": Greatest(
            F.when(F.col("_frauds") > 0, F.col(step)), WindowFrame.THROUGH
        ),
    }
    # Only recipients in the timeline can have prior frauds, so the other rows skip the shuffle and sort.
    candidates, unmatched = split_by_key_membership(rows, timeline, [recipient])
    enriched = as_of_join(
        materialize(candidates), timeline, [recipient], step, measures
    )
    combined = enriched.unionByName(
        unmatched.withColumn("known_frauds", F.lit(0)), allowMissingColumns=True
    )
    return combined.select(*map(named, rows.columns), *measures)


def measure_temporal_leakage(transactions: DataFrame) -> DataFrame:
    """Compare, per day and label, the rows flagged by a recipient's frauds at any time with those flagged by prior frauds."""
    labelled = (
        transactions.filter(is_labelled()).select(RECIPIENT, STEP, LABEL).dropna()
    )
    first_frauds = materialize(
        labelled.filter(is_fraud())
        .groupBy(RECIPIENT)
        .agg(F.min(STEP).alias("first_fraud"))
    )
    return (
        lookup_join(labelled, first_frauds, [RECIPIENT])
        .groupBy(day_number().alias("day_no"), LABEL)
        .agg(
            F.count("*").alias("row_count"),
            F.count("first_fraud").alias("flagged_any_time"),
            F.count_if(F.col("first_fraud") < F.col(STEP)).alias("flagged_from_past"),
        )
        .withColumn(
            "leaked_share",
            (F.col("flagged_any_time") - F.col("flagged_from_past"))
            / F.col("row_count"),
        )
    )


def find_multi_fraud_accounts(transactions: DataFrame) -> DataFrame:
    """Return the perpetrators (recipients) and victims (senders) of two or more frauds."""
    roles = {"perpetrator": RECIPIENT, "victim": SENDER}
    return (
        transactions.filter(is_fraud())
        .select(
            STEP,
            explode_records(
                {"account_role": role, "account": F.col(name)}
                for role, name in roles.items()
            ),
        )
        .filter(F.col("account").isNotNull())
        .groupBy("account_role", "account")
        .agg(
            F.count("*").alias("fraud_rows"),
            F.min(STEP).alias("first_step"),
            F.max(STEP).alias("last_step"),
        )
        .filter(F.col("fraud_rows") > 1)
    )


def summarize_repeat_accounts(transactions: DataFrame) -> DataFrame:
    """Return the result of ``find_multi_fraud_accounts`` with the number of such accounts per role."""
    accounts = materialize(find_multi_fraud_accounts(transactions))
    role_counts = accounts.groupBy("account_role").agg(
        F.count("*").alias("accounts_in_role")
    )
    return lookup_join(accounts, role_counts, ["account_role"])


def get_top_recipients(transactions: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` recipients by fraud count, with their distinct victim count and total fraud amount."""
    totals = (
        transactions.filter(is_fraud() & F.col(RECIPIENT).isNotNull())
        .groupBy(RECIPIENT)
        .agg(
            F.count("*").alias("fraud_rows"),
            F.count_distinct(SENDER).alias("victims"),
            F.zeroifnull(F.sum(nan_to_null("amount"))).alias("fraud_amount"),
        )
    )
    return top_n(totals, n, [F.desc("fraud_rows"), F.asc(RECIPIENT)], "recipient_rank")


def _with_perpetrator_columns(rows: DataFrame, fraud_count_col: str) -> DataFrame:
    features = {
        PERPETRATOR_FLAG: flag(F.col(fraud_count_col) > 0),
        PERPETRATOR_COUNT: F.zeroifnull(fraud_count_col),
    }
    return rows.withColumns(features).drop(fraud_count_col)

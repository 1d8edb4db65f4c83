"""Ranked transaction alerts for analyst review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhound.functions import moments
from ledgerhound.functions.scalars import day_number, log_money
from ledgerhound.operators.ordering import top_n
from ledgerhound.operators.running import Moments, WindowFrame, with_running_aggregates
from ledgerhound.schema import PREDICTION, PROBABILITY, RECIPIENT, ROW_ID, SENDER, STEP

# Z-scores are rounded to this many decimals for ranking, so floating-point noise cannot change the order.
_RANKING_DECIMALS = 6


def get_top_anomalies(transactions_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top transactions by absolute z-score of log amount, relative to the sender's prior transactions."""
    amounts_df = transactions_df.select(
        ROW_ID, SENDER, STEP, "amount", log_money("amount").alias("log_amount")
    ).dropna()
    prior_moments = F.col("earlier")
    zscores_df = with_running_aggregates(
        amounts_df,
        [SENDER],
        [STEP, ROW_ID],
        {"earlier": Moments("log_amount", WindowFrame.BEFORE)},
    ).select(
        ROW_ID,
        SENDER,
        STEP,
        "amount",
        moments.count(prior_moments).alias("earlier_rows"),
        moments.zscore(F.col("log_amount"), prior_moments).alias("zscore_amount"),
    )
    return top_n(
        zscores_df,
        limit,
        [F.round(F.abs("zscore_amount"), _RANKING_DECIMALS).desc(), F.asc(ROW_ID)],
        "unusual_rank",
    )


def get_daily_alerts(scored_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return each day's top transactions by fraud probability, breaking ties by descending amount."""
    daily_df = scored_df.select(
        day_number().alias("day_no"),
        ROW_ID,
        SENDER,
        RECIPIENT,
        "amount",
        PROBABILITY,
        PREDICTION,
    )
    return top_n(
        daily_df,
        limit,
        [F.desc(PROBABILITY), F.desc("amount"), F.asc(ROW_ID)],
        "alert_rank",
        per=["day_no"],
    )

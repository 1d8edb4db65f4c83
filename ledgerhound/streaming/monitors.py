"""Running aggregates over streaming transactions and scores, held in Spark's state store.

No watermark is set, so late rows are always counted and duplicates are detected however late they
arrive. State therefore grows with the number of distinct keys and ids, hence the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.functions import moments
from ledgerhound.functions.scalars import (
    day_number,
    is_fraud,
    is_labelled,
    log_money,
    nan_to_null,
)
from ledgerhound.operators.evaluation import count_outcomes, filter_valid_scores
from ledgerhound.operators.features import DEFAULT_WINDOW_SIZE, velocity_column_name
from ledgerhound.schema import LABEL, ROW_ID, SENDER, STEP
from ledgerhound.sources.transactions import deduplicate_transactions
from ledgerhound.streaming.job import StreamJob


class Monitor(StreamJob):
    """A streaming aggregation whose changed groups are upserted into the table ``name`` by ``keys``."""

    output_mode = "update"
    name: str
    keys: tuple[str, ...]

    def handle(self, batch_df: DataFrame, version: int) -> None:
        self.table(self.name, *self.keys).upsert(batch_df, version)

    def result(self) -> DataFrame:
        return self.table(self.name, *self.keys).read()


class StepFraudShare(Monitor):
    """Tracks transaction volume and fraud share per step."""

    name, keys = "steps", (STEP,)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            deduplicate_transactions(
                stream_df.select(ROW_ID, STEP, "amount", LABEL).dropna(subset=[STEP])
            )
            .groupBy(STEP)
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_labelled()).alias("labelled_rows"),
                F.count_if(is_fraud()).alias("fraud_rows"),
                F.try_divide(F.count_if(is_fraud()), F.count_if(is_labelled())).alias(
                    "fraud_share"
                ),
                F.zeroifnull(F.sum(nan_to_null("amount"))).alias("total_amount"),
            )
        )


class SenderProfiles(Monitor):
    """Tracks transaction count, first and last step, and log-amount statistics per sender."""

    name, keys = "senders", (SENDER,)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        amount_moments = moments.summarize(F.col("log_amount"))
        return (
            deduplicate_transactions(
                stream_df.select(ROW_ID, SENDER, STEP, "amount").dropna(
                    subset=[SENDER, STEP]
                )
            )
            .withColumn("log_amount", log_money("amount"))
            .groupBy(SENDER)
            .agg(
                F.count("*").alias("tx_count"),
                F.min(STEP).alias("first_step"),
                F.max(STEP).alias("last_step"),
                F.zeroifnull(F.sum("log_amount")).alias("cum_amount_sent"),
                moments.mean(amount_moments).alias("sender_mean"),
                moments.safe_stddev(amount_moments).alias("sender_std"),
            )
        )


class SenderVelocity(Monitor):
    """Counts each sender's transactions per step and over a trailing window of ``window_size`` steps.

    A transaction is counted in every window that covers it, including windows whose last step has no
    transactions yet, so the count is already correct when a late row causes a window to be emitted.
    """

    name, keys = "velocity", (SENDER, STEP)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        window_size: int = DEFAULT_WINDOW_SIZE,
    ) -> None:
        super().__init__(spark, output_dir)
        self.steps = window_size

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            deduplicate_transactions(stream_df.select(ROW_ID, SENDER, STEP).dropna())
            .withColumn("age", F.explode(F.lit(list(range(self.steps)))))
            .groupBy(SENDER, F.try_add(STEP, "age").alias(STEP))
            .agg(
                F.count_if(F.col("age") == 0).alias("step_rows"),
                F.count("*").alias(velocity_column_name(self.steps)),
            )
            .filter(F.col("step_rows") > 0)
        )


class DailyConfusion(Monitor):
    """Tracks each model's daily confusion matrix, precision and recall at a fixed threshold."""

    name, keys = "days", ("model_name", "day_no")

    def __init__(
        self, spark: SparkSession, output_dir: str, threshold: float = 0.5
    ) -> None:
        super().__init__(spark, output_dir)
        self.threshold = threshold

    def transform(self, stream_df: DataFrame) -> DataFrame:
        scores_df = (
            filter_valid_scores(stream_df)
            .dropna(subset=[STEP])
            .withColumn("day_no", day_number())
        )
        return count_outcomes(scores_df, F.col("score") >= self.threshold, self.keys)

"""Streaming jobs that compare incoming transactions with stored account history.

State is bootstrapped from the full history, so it is kept in stored tables rather than the streaming state store.
Each micro-batch selects the affected accounts with a size-aware semi-join, and is then processed by the
same skew-resistant operators as a batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.functions import moments
from ledgerhound.functions.scalars import is_fraud, log_money
from ledgerhound.operators.features import build_amount_features
from ledgerhound.operators.joins import lookup_join, anti_join
from ledgerhound.operators.recipients import build_fraud_timeline, with_known_frauds
from ledgerhound.operators.running import Moments, WindowFrame, with_running_aggregates
from ledgerhound.schema import LABEL, RECIPIENT, ROW_ID, SENDER, STEP
from ledgerhound.session import materialize, run_concurrently
from ledgerhound.sources.transactions import deduplicate_transactions
from ledgerhound.streaming.job import StreamJob

_ARRIVAL_ORDER = ["arrived_at", STEP, ROW_ID]
_SENDER_HASH = "sender_hash"
_RECIPIENT_HASH = "recipient_hash"

# The step cast to string, with "" for null, because a stored table's keys must be non-null.
_STEP_KEY = "step_key"


class SenderZScores(StreamJob):
    """Scores each new amount against its sender's history as of arrival. Scores are never revised.

    Transactions already in the history are skipped. A backlog is processed as one micro-batch and sorted by the
    job, since its files may be stored in any order. A late transaction that sorts before an already scored row
    from the same sender fails the job, to avoid scores that depend on micro-batch timing.
    """

    max_batch_bytes = None

    def __init__(
        self, spark: SparkSession, output_dir: str, history: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self.zscores = self.table("zscores")
        self.seen = self.table("seen", index=ROW_ID)
        self.senders = self.table("senders", SENDER, index=_SENDER_HASH)
        if not self.senders.exists():
            self.seen.replace(history.select(ROW_ID), version=0)
            amounts = self._amounts(history).withColumn(
                "arrived_at", F.lit(None).cast("timestamp_ntz")
            )
            self.senders.replace(self._summaries(amounts), version=0)

    def handle(self, batch: DataFrame, version: int) -> None:
        deduped = materialize(
            deduplicate_transactions(self._amounts(batch, "arrived_at"))
        )
        unseen = materialize(
            anti_join(
                deduped,
                materialize(self.seen.read_matching(deduped, version)),
                [ROW_ID],
            )
        )
        batch_stats = materialize(self._summaries(unseen))
        prior_stats = materialize(
            self.senders.read_matching(batch_stats, version).select(
                SENDER,
                F.col("amounts").alias("known_amounts"),
                F.col("latest").alias("known_latest"),
            )
        )
        if (
            late := lookup_join(unseen, prior_stats, [SENDER])
            .filter(F.struct(*_ARRIVAL_ORDER) < F.col("known_latest"))
            .take(1)
        ):
            raise ValueError(
                f"Transaction {late[0][ROW_ID]} came out of order, after later ones of its sender"
            )

        aggs = {"ahead": Moments("log_amount", WindowFrame.BEFORE)}
        enriched = lookup_join(
            with_running_aggregates(unseen, [SENDER], _ARRIVAL_ORDER, aggs),
            prior_stats,
            [SENDER],
        )
        prior_moments = F.col("earlier")
        features = {
            "earlier_rows": moments.count(prior_moments),
            **build_amount_features(prior_moments),
        }
        with_moments = enriched.withColumn(
            "earlier", moments.merge(F.col("known_amounts"), F.col("ahead"))
        )
        merged = moments.merge(F.col("known_amounts"), F.col("amounts"))
        senders = (
            lookup_join(batch_stats, prior_stats, [SENDER])
            .withColumn("amounts", merged)
            .select(*batch_stats.columns)
        )
        run_concurrently(
            self.spark,
            lambda: self.zscores.append(
                with_moments.withColumns(features).select(ROW_ID, SENDER, *features),
                version,
            ),
            lambda: self.seen.append(unseen.select(ROW_ID), version),
            lambda: self.senders.upsert(senders, version),
        )

    def result(self) -> DataFrame:
        return self.zscores.read()

    @staticmethod
    def _amounts(transactions: DataFrame, *extra_cols: str) -> DataFrame:
        return transactions.select(
            ROW_ID, SENDER, STEP, log_money("amount").alias("log_amount"), *extra_cols
        ).dropna()

    @staticmethod
    def _summaries(amounts: DataFrame) -> DataFrame:
        return amounts.groupBy(SENDER).agg(
            moments.summarize(F.col("log_amount")).alias("amounts"),
            F.max(F.struct(*_ARRIVAL_ORDER)).alias("latest"),
            F.xxhash64(SENDER).alias(_SENDER_HASH),
        )


class PerpetratorAlerts(StreamJob):
    """Emits one alert per transaction whose recipient has an earlier fraud in the history."""

    def __init__(
        self, spark: SparkSession, output_dir: str, history: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self.timeline = build_fraud_timeline(history)
        self.alerts = self.table("alerts", index=ROW_ID)

    def handle(self, batch: DataFrame, version: int) -> None:
        payments = batch.select(ROW_ID, STEP, SENDER, RECIPIENT).dropna(
            subset=[STEP, RECIPIENT]
        )
        deduped = materialize(deduplicate_transactions(payments))
        timeline = materialize(
            lookup_join(
                self.timeline, deduped.select(RECIPIENT).distinct(), [RECIPIENT], "semi"
            )
        )
        alerts = with_known_frauds(deduped, timeline).filter(F.col("known_frauds") > 0)
        if self.alerts.exists(before=version):
            alerts = materialize(alerts)
            alerts = anti_join(
                alerts,
                materialize(self.alerts.read_matching(alerts, version)),
                [ROW_ID],
            )
        self.alerts.append(alerts, version)

    def result(self) -> DataFrame:
        return self.alerts.read()


class FraudRecipients(StreamJob):
    """Incrementally maintains the fraud recipients table as frauds arrive and label corrections retract them.

    Min and max steps cannot be retracted from an aggregate, so counts per recipient and step are also stored,
    along with the fraud rows that identify which count a correction decrements. A micro-batch reads only the frauds
    matching its ids and the counts of the affected recipients, regardless of how many frauds those have.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, history: DataFrame
    ) -> None:
        super().__init__(spark, output_dir)
        self.frauds = self.table("frauds", ROW_ID, index=ROW_ID)
        self.steps = self.table("steps", RECIPIENT, _STEP_KEY, index=_RECIPIENT_HASH)
        self.recipients = self.table("recipients", RECIPIENT)
        if not self.recipients.exists():
            self.frauds.replace(self._frauds(history), version=0)
            self.steps.replace(
                self._per_step(self._counting(self.frauds.read(), 1)), version=0
            )
            self.recipients.replace(self._totals(self.steps.read()), version=0)

    def handle(self, batch: DataFrame, version: int) -> None:
        deduped = materialize(
            deduplicate_transactions(batch.select(ROW_ID, RECIPIENT, STEP, LABEL))
        )
        added = self._frauds(deduped)
        retracted = materialize(self.frauds.read_matching(deduped, version))
        deltas = materialize(
            self._per_step(
                self._counting(added, 1).unionByName(self._counting(retracted, -1))
            )
        )
        prior_counts = self.steps.read_matching(
            materialize(deltas.select(_RECIPIENT_HASH).distinct()), version
        )
        step_counts = materialize(self._per_step(prior_counts.unionByName(deltas)))
        totals = self._totals(step_counts)
        has_frauds = F.col("fraud_rows") > 0
        run_concurrently(
            self.spark,
            lambda: self.frauds.upsert(
                added, version, removed=retracted.join(added, ROW_ID, "anti")
            ),
            lambda: self.steps.upsert(
                step_counts.filter(has_frauds),
                version,
                removed=step_counts.filter(~has_frauds),
            ),
            lambda: self.recipients.upsert(
                totals.filter(has_frauds), version, removed=totals.filter(~has_frauds)
            ),
        )

    def result(self) -> DataFrame:
        return self.recipients.read()

    @staticmethod
    def _frauds(transactions: DataFrame) -> DataFrame:
        return transactions.filter(is_fraud() & F.col(RECIPIENT).isNotNull()).select(
            ROW_ID, RECIPIENT, STEP
        )

    @staticmethod
    def _counting(frauds: DataFrame, sign: int) -> DataFrame:
        return frauds.select(RECIPIENT, STEP, F.lit(sign).alias("fraud_rows"))

    @staticmethod
    def _per_step(counts: DataFrame) -> DataFrame:
        return counts.groupBy(RECIPIENT, STEP).agg(
            F.sum("fraud_rows").alias("fraud_rows"),
            F.coalesce(F.col(STEP).cast("string"), F.lit("")).alias(_STEP_KEY),
            F.xxhash64(RECIPIENT).alias(_RECIPIENT_HASH),
        )

    @staticmethod
    def _totals(step_counts: DataFrame) -> DataFrame:
        fraud_step = F.when(F.col("fraud_rows") > 0, F.col(STEP))
        return step_counts.groupBy(RECIPIENT).agg(
            F.sum("fraud_rows").alias("fraud_rows"),
            F.min(fraud_step).alias("first_fraud_step"),
            F.max(fraud_step).alias("last_fraud_step"),
        )

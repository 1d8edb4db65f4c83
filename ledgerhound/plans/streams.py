"""Queries that run each streaming job over all available input and return its stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhound.plans import sql_parts as sql
from ledgerhound.plans import tables
from ledgerhound.plans.tables import resolve_output_folder
from ledgerhound.schema import LABEL, ROW_ID
from ledgerhound.streaming import monitors
from ledgerhound.streaming.accounts import (
    FraudRecipients,
    PerpetratorAlerts,
    SenderZScores,
)
from ledgerhound.streaming.job import StreamJob
from ledgerhound.streaming.subsample import IncrementalSubsample


def _run_until_caught_up(job: StreamJob, stream_df: DataFrame) -> DataFrame:
    job.run(stream_df)
    return job.result()


def stream_step_fraud_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate transaction volume and fraud share per step."""
    job = monitors.StepFraudShare(spark, resolve_output_folder(spark, output_dir))
    return _run_until_caught_up(job, tables.read_feed_stream(spark, data_dir))


STREAM_STEP_FRAUD_SHARE_SQL = f"""
    SELECT step, count(*) AS row_count, count(*) FILTER (isFraud IN (0, 1)) AS labelled_rows,
        count(*) FILTER (isFraud = 1) AS fraud_rows, fraud_rows / nullif(labelled_rows, 0) AS fraud_share,
        coalesce(sum(amount), 0) AS total_amount
    FROM {sql.DELIVERED} WHERE step IS NOT NULL GROUP BY step"""


def stream_sender_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running statistics per sender across all batches."""
    job = monitors.SenderProfiles(spark, resolve_output_folder(spark, output_dir))
    return _run_until_caught_up(job, tables.read_feed_stream(spark, data_dir))


STREAM_SENDER_PROFILES_SQL = f"""
    SELECT nameOrig, count(*) AS tx_count, min(step) AS first_step, max(step) AS last_step,
        coalesce(sum(x), 0) AS cum_amount_sent, avg(x) AS sender_mean, {sql.stddev_or_one("x")} AS sender_std
    FROM (SELECT *, {sql.log1p_sql("amount")} AS x FROM {sql.DELIVERED})
    WHERE nameOrig IS NOT NULL AND step IS NOT NULL GROUP BY nameOrig"""


def stream_sender_velocity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each sender's transactions over a six-hour sliding window, updating for late-arriving rows."""
    job = monitors.SenderVelocity(spark, resolve_output_folder(spark, output_dir))
    return _run_until_caught_up(job, tables.read_feed_stream(spark, data_dir))


STREAM_SENDER_VELOCITY_SQL = f"""
    SELECT nameOrig, step, count(*) AS step_rows,
        sum(count(*)) OVER (PARTITION BY nameOrig ORDER BY step RANGE 5 PRECEDING)::BIGINT AS tx_count_last_6_steps
    FROM {sql.DELIVERED} WHERE nameOrig IS NOT NULL AND step IS NOT NULL GROUP BY nameOrig, step"""


def stream_sender_zscores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each new transaction's log-amount z-score against its sender's history as of arrival."""
    job = SenderZScores(
        spark, resolve_output_folder(spark, output_dir), tables.history(spark, data_dir)
    )
    return _run_until_caught_up(
        job, tables.read_feed_stream(spark, data_dir, job.max_batch_bytes)
    )


STREAM_SENDER_ZSCORES_SQL = f"""
    WITH amounts AS (
        SELECT tx_id, nameOrig, step, {sql.log1p_sql("amount")} AS x, NULL AS arrived_at FROM txn_log
        UNION ALL
        SELECT tx_id, nameOrig, step, {sql.log1p_sql("amount")}, arrived_at
        FROM {sql.DELIVERED} WHERE tx_id NOT IN (SELECT tx_id FROM txn_log))
    SELECT tx_id, nameOrig, count(*) OVER earlier AS earlier_rows, avg(x) OVER earlier AS sender_mean,
        {sql.stddev_or_one("x", "OVER earlier")} AS sender_std, coalesce((x - sender_mean) / sender_std, 0) AS zscore_amount
    FROM amounts WHERE {sql.all_not_null(["nameOrig", "step", "x"])}
    WINDOW earlier AS (PARTITION BY nameOrig ORDER BY arrived_at NULLS FIRST, step, tx_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY arrived_at IS NOT NULL"""


def stream_perpetrator_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each incoming payment to a recipient with an earlier fraud in the historical data."""
    job = PerpetratorAlerts(
        spark, resolve_output_folder(spark, output_dir), tables.history(spark, data_dir)
    )
    return _run_until_caught_up(job, tables.read_feed_stream(spark, data_dir))


STREAM_PERPETRATOR_ALERTS_SQL = f"""
    SELECT t.tx_id, t.step, t.nameOrig, t.nameDest, count(*) AS known_frauds, max(f.step) AS last_fraud_step
    FROM {sql.DELIVERED} t JOIN txn_log f ON f.isFraud = 1 AND f.nameDest = t.nameDest AND f.step < t.step
    GROUP BY ALL"""


def stream_fraud_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the list of fraud recipients, adding new frauds and retracting overturned ones."""
    job = FraudRecipients(
        spark, resolve_output_folder(spark, output_dir), tables.history(spark, data_dir)
    )
    return _run_until_caught_up(job, tables.read_feed_stream(spark, data_dir))


STREAM_FRAUD_HISTORY_SQL = f"""
    SELECT nameDest, count(*) AS fraud_rows, min(step) AS first_fraud_step, max(step) AS last_fraud_step
    FROM {sql.MERGED} WHERE isFraud = 1 AND nameDest IS NOT NULL GROUP BY nameDest"""


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each model's daily confusion matrix from labelled scores."""
    job = monitors.DailyConfusion(spark, resolve_output_folder(spark, output_dir))
    return _run_until_caught_up(job, tables.read_score_stream(spark, data_dir))


STREAM_DAILY_CONFUSION_SQL = f"""
    SELECT model_name, {sql.DAY} AS day_no, {sql.outcome_counts_sql("score >= 0.5")}, {sql.PRECISION_AND_RECALL}
    FROM {sql.VALID_SCORES} WHERE step IS NOT NULL GROUP BY model_name, day_no"""


def stream_stratified_subsample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag whether each feed transaction is in the incrementally built training subsample."""
    sample_df = _run_until_caught_up(
        IncrementalSubsample(spark, resolve_output_folder(spark, output_dir)),
        tables.read_feed_stream(spark, data_dir),
    )
    transactions_df = tables.read_new_transactions(spark, data_dir).select(
        ROW_ID, LABEL
    )
    sampled_ids_df = sample_df.select(ROW_ID, F.lit(True).alias("in_sample"))
    return transactions_df.join(sampled_ids_df, ROW_ID, "left").fillna(
        {"in_sample": False}
    )

"""Queries on accounts involved in fraudulent transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.operators import recipients
from ledgerhound.operators.rings import find_rings
from ledgerhound.plans import sql_parts as sql
from ledgerhound.plans import tables
from ledgerhound.schema import RECIPIENT, ROW_ID, STEP


def repeat_perpetrator_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction, count the frauds that its recipient received at earlier steps."""
    history_df = tables.history(spark, data_dir)
    return recipients.mark_repeat_perpetrators(
        history_df.select(ROW_ID, STEP, RECIPIENT), history_df
    )


REPEAT_PERPETRATOR_JOB_SQL = """
    SELECT t.tx_id, t.step, t.nameDest,
        (count(f.tx_id) > 0)::INT AS is_repeat_perpetrator, count(f.tx_id) AS fraud_count_orig
    FROM txn_log t LEFT JOIN (SELECT * FROM txn_log WHERE isFraud = 1) f ON f.nameDest = t.nameDest AND f.step < t.step
    GROUP BY ALL"""


def repeat_perpetrator_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the non-point-in-time recipient features to new transactions, for models trained on those features."""
    transactions_df = tables.read_new_transactions(spark, data_dir).select(
        ROW_ID, RECIPIENT
    )
    flagged_df = recipients.mark_time_blind(
        transactions_df, tables.history(spark, data_dir)
    )
    return flagged_df.select(
        ROW_ID, RECIPIENT, recipients.PERPETRATOR_FLAG, recipients.PERPETRATOR_COUNT
    )


REPEAT_PERPETRATOR_AS_CODED_SQL = """
    WITH weights AS (
        SELECT nameDest, sum((SELECT count(DISTINCT s.step) FROM txn_log s WHERE s.step >= f.step)) AS weight
        FROM txn_log f WHERE isFraud = 1 AND step IS NOT NULL GROUP BY nameDest)
    SELECT DISTINCT tx_id, nameDest,
        (weight IS NOT NULL)::INT AS is_repeat_perpetrator, coalesce(weight, 0)::BIGINT AS fraud_count_orig
    FROM txn_feed LEFT JOIN weights USING (nameDest)"""


def future_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per day and label, the fraction of rows whose recipient is flagged only due to temporal leakage."""
    return recipients.measure_temporal_leakage(tables.history(spark, data_dir))


FUTURE_LEAK_AUDIT_SQL = f"""
    SELECT {sql.DAY} AS day_no, isFraud, count(*) AS row_count, count(first_fraud) AS flagged_any_time,
        count(*) FILTER (first_fraud < step) AS flagged_from_past,
        (flagged_any_time - flagged_from_past) / row_count AS leaked_share
    FROM (SELECT *, min(step) FILTER (isFraud = 1) OVER (PARTITION BY nameDest) AS first_fraud
          FROM txn_log WHERE isFraud IN (0, 1) AND step IS NOT NULL AND nameDest IS NOT NULL)
    GROUP BY day_no, isFraud"""


def repeat_fraud_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipients and senders that appear in more than one fraud."""
    return recipients.summarize_repeat_accounts(tables.history(spark, data_dir))


REPEAT_FRAUD_ACCOUNTS_SQL = """
    SELECT account_role, account, count(*) AS fraud_rows, min(step) AS first_step, max(step) AS last_step,
        count(*) OVER (PARTITION BY account_role) AS accounts_in_role
    FROM (SELECT step, unnest(['perpetrator', 'victim']) AS account_role, unnest([nameDest, nameOrig]) AS account
          FROM txn_log WHERE isFraud = 1)
    WHERE account IS NOT NULL GROUP BY account_role, account HAVING fraud_rows > 1"""


def top_fraud_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 recipients by fraud count, with their victim counts and total fraud amounts."""
    return recipients.get_top_recipients(tables.history(spark, data_dir))


TOP_FRAUD_RECIPIENTS_SQL = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, nameDest)::INT AS recipient_rank, nameDest,
        count(*) AS fraud_rows, count(DISTINCT nameOrig) AS victims, coalesce(sum(amount), 0) AS fraud_amount
    FROM {sql.HISTORY} WHERE isFraud = 1 AND nameDest IS NOT NULL GROUP BY nameDest QUALIFY recipient_rank <= 20"""


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account involved in fraud with its ring: its connected component in the fraud graph."""
    return find_rings(tables.history(spark, data_dir))


FRAUD_RINGS_SQL = """
    WITH RECURSIVE links AS (
        SELECT nameOrig, nameDest FROM txn_log WHERE isFraud = 1 AND nameOrig <> '' AND nameDest <> ''),
    edges AS (SELECT nameOrig AS a, nameDest AS b FROM links UNION SELECT nameDest, nameOrig FROM links),
    reached(account, source) AS (
        SELECT a, a FROM edges UNION SELECT b, source FROM reached JOIN edges ON account = a WHERE source < b),
    members AS (SELECT account, min(source) AS ring_id FROM reached GROUP BY account)
    SELECT account, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_accounts, ring_frauds
    FROM members JOIN (
        SELECT ring_id, count(*) AS ring_frauds FROM links JOIN members ON account = nameOrig GROUP BY ring_id
    ) USING (ring_id)"""

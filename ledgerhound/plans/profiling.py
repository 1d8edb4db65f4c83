"""Exact and approximate data profiling of the transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.jobs.analysis import profile_transactions
from ledgerhound.operators import sketches
from ledgerhound.operators.correlation import correlate_all
from ledgerhound.operators.explore import summarize_activity_by_step
from ledgerhound.operators.ordering import with_order_positions
from ledgerhound.operators.profile import class_balance, find_duplicate_groups
from ledgerhound.plans import sql_parts as sql
from ledgerhound.plans import tables
from ledgerhound.schema import LABEL, ROW_ID, SENDER, STEP, TRANSACTION


def profile_transactions_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each column's type, null count and summary statistics, and write correlations and label counts."""
    return profile_transactions(
        tables.history(spark, data_dir), tables.resolve_output_folder(spark, output_dir)
    )


PROFILE_TRANSACTIONS_JOB_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{"categorical" if data_type == "string" else "numeric"}' AS kind,
        '{data_type}' AS data_type, count(*) AS row_count, count(*) - count(DISTINCT ({sql.COLUMNS})) AS duplicate_rows,
        count(*) - count({name}) AS missing_count, count({name}) AS present_count,
        avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v, 0.25) AS q1_value,
        quantile_cont(v, 0.5) AS median_value, quantile_cont(v, 0.75) AS q3_value, max(v) AS max_value
    FROM (SELECT *, {"NULL" if data_type == "string" else name}::DOUBLE AS v FROM {sql.HISTORY})"""
    for name, data_type in (
        (field.name, field.dataType.simpleString()) for field in TRANSACTION
    )
)


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate transactions that match on every column except the ID."""
    duplicates_df = find_duplicate_groups(tables.history(spark, data_dir))
    return duplicates_df.select(
        "first_tx_id", "last_tx_id", "copies", STEP, SENDER, LABEL
    )


DUPLICATE_TRANSACTIONS_SQL = f"""
    SELECT min(tx_id) AS first_tx_id, max(tx_id) AS last_tx_id, count(*) AS copies, step, nameOrig, isFraud
    FROM {sql.HISTORY} GROUP BY {sql.COLUMNS} HAVING copies > 1"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of numeric columns over rows where both are non-null."""
    return correlate_all(tables.history(spark, data_dir))


_NUMERIC = [
    field.name for field in TRANSACTION if field.dataType.simpleString() != "string"
]
CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_rows,
        CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM {sql.HISTORY} WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in _NUMERIC
    for b in _NUMERIC
)


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's row count and share, with class weights that balance fraud and non-fraud."""
    return class_balance(tables.history(spark, data_dir))


CLASS_BALANCE_WEIGHTS_SQL = """
    SELECT isFraud, row_count, row_count / sum(row_count) OVER () AS share,
        row_number() OVER (ORDER BY row_count DESC, isFraud)::INT AS size_rank,
        CASE isFraud WHEN 0 THEN 1 WHEN 1 THEN (SELECT count(*) FROM txn_log WHERE isFraud = 0) / row_count END
            AS boost_weight,
        CASE WHEN isFraud IN (0, 1) THEN (SELECT count(*) FROM txn_log WHERE isFraud IN (0, 1)) / (2 * row_count) END
            AS balanced_weight
    FROM (SELECT isFraud, count(*) AS row_count FROM txn_log WHERE isFraud IS NOT NULL GROUP BY ALL)"""


def step_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step's transaction count, gap since the previous step and cumulative fraud count."""
    return summarize_activity_by_step(tables.history(spark, data_dir))


STEP_ACTIVITY_SQL = """
    SELECT step, count(*) AS row_count, count(*) FILTER (isFraud = 1) AS fraud_rows,
        sum(fraud_rows) OVER (ORDER BY step)::BIGINT AS frauds_so_far,
        step - lag(step) OVER (ORDER BY step) AS steps_since_previous
    FROM txn_log WHERE step IS NOT NULL GROUP BY step"""


def time_order_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's row index in time order and in sender order, for ordered exports and replays."""
    return with_order_positions(
        tables.history(spark, data_dir).select(ROW_ID, STEP, SENDER)
    )


TIME_ORDER_POSITIONS_SQL = """
    SELECT tx_id, step, nameOrig,
        row_number() OVER (ORDER BY step NULLS LAST, tx_id) - 1 AS time_position,
        row_number() OVER (ORDER BY nameOrig NULLS LAST, step NULLS LAST, tx_id) - 1 AS sender_position
    FROM txn_log"""


def approx_money_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the monetary columns by label in a single scan."""
    return sketches.estimate_quartiles(tables.history(spark, data_dir))


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sender and recipient counts by type and label."""
    return sketches.estimate_distinct_accounts(tables.history(spark, data_dir))


def approx_busy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter senders and recipients (at least 0.2% of transactions) with approximate counts."""
    return sketches.estimate_busy_accounts(tables.history(spark, data_dir))

"""Exploratory queries comparing fraudulent and legitimate transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.jobs.analysis import write_fraud_analysis
from ledgerhound.operators import distributions, explore
from ledgerhound.plans import sql_parts as sql
from ledgerhound.plans import tables
from ledgerhound.schema import MONEY_COLUMNS

_LABELLED = f"(SELECT * FROM {sql.HISTORY} WHERE isFraud IN (0, 1))"
_MONEY_VALUES = f"""(
    SELECT tx_id, type, isFraud, unnest({list(MONEY_COLUMNS)}) AS column_name, unnest(range(5)) AS column_no,
        unnest([{", ".join(MONEY_COLUMNS)}]) AS v
    FROM {sql.HISTORY})"""


def explore_fraud_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the chart source tables and return a single-row summary of key fraud metrics."""
    return write_fraud_analysis(
        tables.history(spark, data_dir), tables.resolve_output_folder(spark, output_dir)
    )


EXPLORE_FRAUD_JOB_SQL = f"""
    WITH frauds AS (SELECT * FROM txn_log WHERE isFraud = 1),
    recipients AS (SELECT count(*) AS n FROM frauds WHERE nameDest IS NOT NULL GROUP BY nameDest),
    senders AS (SELECT count(*) AS n FROM frauds WHERE nameOrig IS NOT NULL GROUP BY nameOrig)
    SELECT count(*) AS labelled_rows, count(*) FILTER (isFraud = 1) AS fraud_rows, avg(isFraud) AS fraud_share,
        (SELECT coalesce(list_sort(list(DISTINCT type)), []) FROM frauds WHERE type IS NOT NULL) AS fraud_types,
        (SELECT {sql.HOUR} AS h FROM {_LABELLED} WHERE step IS NOT NULL
         GROUP BY h ORDER BY sum(isFraud) / count(*) DESC, h LIMIT 1) AS peak_hour,
        (SELECT count(*) FROM recipients WHERE n > 1) AS repeat_perpetrators,
        (SELECT count(*) FROM senders WHERE n > 1) AS repeat_victims,
        (SELECT coalesce(max(n), 0) FROM recipients) AS top_recipient_frauds,
        (SELECT count(*) FROM frauds WHERE nameOrig LIKE 'M%' OR nameDest LIKE 'M%') AS merchant_frauds,
        (SELECT count(*) FROM frauds WHERE newbalanceOrig = 0) AS emptied_frauds,
        (SELECT count(*) FROM frauds WHERE amount = 10000000) AS capped_frauds
    FROM {_LABELLED}"""


def fraud_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud count, non-fraud count and fraud rate for each transaction type."""
    return explore.compute_fraud_rates(tables.history(spark, data_dir))


FRAUD_RATE_BY_TYPE_SQL = f"""
    SELECT type, count(*) FILTER (isFraud = 0) AS non_fraud_rows, count(*) FILTER (isFraud = 1) AS fraud_rows,
        avg(isFraud) AS fraud_rate
    FROM {_LABELLED} WHERE type IS NOT NULL GROUP BY type"""


def label_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by transaction type and label, including non-binary labels, in long format for bar charts."""
    return explore.labels_by(
        explore.count_labels_by_segment(tables.history(spark, data_dir)), "type"
    )


LABEL_COUNTS_BY_TYPE_SQL = """
    SELECT type, isFraud, count(*) AS row_count
    FROM txn_log WHERE type IS NOT NULL AND isFraud IS NOT NULL GROUP BY ALL"""


def hourly_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's share of transactions by hour of day."""
    return explore.labels_by_hour(
        explore.count_labels_by_segment(tables.history(spark, data_dir))
    )


HOURLY_LABEL_SHARE_SQL = f"""
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY hour) AS proportion
    FROM (SELECT {sql.HOUR} AS hour, isFraud, count(*) AS row_count
          FROM txn_log WHERE step IS NOT NULL AND isFraud IS NOT NULL GROUP BY ALL)"""


def party_pair_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by label and sender/recipient account type, such as customer to merchant."""
    return explore.labels_by(
        explore.count_labels_by_segment(tables.history(spark, data_dir)), "tx_type"
    )


PARTY_PAIR_LABEL_COUNTS_SQL = f"""
    SELECT {sql.PARTY_PAIR} AS tx_type, isFraud, count(*) AS row_count
    FROM txn_log WHERE tx_type IS NOT NULL AND isFraud IS NOT NULL GROUP BY ALL"""


def drained_account_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of transactions that drain the sender's account or hit the amount cap, by label."""
    return explore.compute_drained_rates(tables.history(spark, data_dir))


DRAINED_ACCOUNT_SHARE_SQL = f"""
    SELECT isFraud, count(*) AS row_count,
        count(*) FILTER (newbalanceOrig = 0) / row_count AS emptied_share,
        count(*) FILTER (amount = oldbalanceOrg) / row_count AS whole_balance_share,
        count(*) FILTER (amount = 10000000) / row_count AS capped_share,
        count(*) FILTER (newbalanceOrig = 0 OR amount = 10000000) / row_count AS emptied_or_capped_share
    FROM {_LABELLED} GROUP BY isFraud"""


def balance_errors_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatch rate between balance change and amount by type and label, a potential fraud signal."""
    return explore.compute_balance_error_rates(tables.history(spark, data_dir))


def _error_share_sql(before: str, after: str) -> str:
    return f"""avg((abs(abs({after} - {before}) - abs(amount)) > 0.015)::INT)
        FILTER (isfinite(amount) AND isfinite({before}) AND isfinite({after}))"""


BALANCE_ERRORS_BY_TYPE_SQL = f"""
    SELECT type, isFraud, count(*) AS row_count,
        {_error_share_sql("oldbalanceOrg", "newbalanceOrig")} AS sender_error_share,
        {_error_share_sql("oldbalanceDest", "newbalanceDest")} AS recipient_error_share
    FROM {_LABELLED} WHERE type IS NOT NULL GROUP BY type, isFraud"""


def rule_flag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for simple alert rules and the source system's flag as model baselines."""
    return explore.evaluate_rules(
        tables.read_raw_table(spark, data_dir, tables.LOG), explore.get_baseline_rules()
    )


RULE_FLAG_PERFORMANCE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{rule_name}' AS rule_name, {sql.outcome_counts_sql(condition)}, {sql.PRECISION_AND_RECALL}
    FROM txn_log WHERE isFraud IN (0, 1)"""
    for rule_name, condition in {
        "risky_type": "type IN ('CASH_OUT', 'TRANSFER')",
        "early_hours": f"{sql.HOUR} BETWEEN 2 AND 5",
        "whole_balance": "amount = oldbalanceOrg AND NOT isnan(amount)",
        "capped": "amount = 10000000",
        "combined": "type IN ('CASH_OUT', 'TRANSFER') AND amount IN (oldbalanceOrg, 10000000) AND NOT isnan(amount)",
        "source_flag": "isFlaggedFraud = 1",
    }.items()
)


def mean_median_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median of each monetary column by label."""
    return distributions.means_and_medians(tables.history(spark, data_dir))


MEAN_MEDIAN_BY_LABEL_SQL = f"""
    SELECT isFraud, column_name, unnest(['mean', 'median']) AS statistic, unnest([avg(v), median(v)]) AS stat_value
    FROM {_MONEY_VALUES} WHERE isFraud IS NOT NULL GROUP BY isFraud, column_name"""


def log_quartiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-number summaries of log-scaled monetary columns by label for types in which fraud occurs."""
    return distributions.log_quartiles(tables.history(spark, data_dir))


LOG_QUARTILES_BY_TYPE_SQL = f"""
    SELECT type, isFraud, column_name, count(*) AS value_count, min(x) AS min_value,
        quantile_cont(x, 0.25) AS q1_value, quantile_cont(x, 0.5) AS median_value,
        quantile_cont(x, 0.75) AS q3_value, max(x) AS max_value
    FROM (SELECT *, {sql.log1p_sql("v", "log10")} AS x FROM {_MONEY_VALUES})
    WHERE type IN ('CASH_OUT', 'TRANSFER') AND isFraud IN (0, 1) AND x IS NOT NULL GROUP BY ALL"""


def log_density_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves of the log-scaled monetary columns for violin plots, without sampling."""
    return distributions.log_densities(tables.history(spark, data_dir))


def pairwise_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms by label for each pair of monetary columns, for use in a scatter matrix."""
    return distributions.compute_pairwise_histograms(tables.history(spark, data_dir))


PAIRWISE_DENSITY_GRID_SQL = f"""
    WITH bins AS (
        SELECT *, CASE WHEN hi = lo THEN 0 ELSE least(floor((100 * (v - lo)) / (hi - lo)), 99) END::INT AS bin
        FROM (SELECT *, min(v) OVER (PARTITION BY column_no) AS lo, max(v) OVER (PARTITION BY column_no) AS hi
              FROM {_MONEY_VALUES} WHERE isFraud IN (0, 1) AND isfinite(v)))
    SELECT x.column_name AS column_x, y.column_name AS column_y, x.isFraud, x.bin AS bin_x, y.bin AS bin_y,
        count(*) AS row_count
    FROM bins x JOIN bins y ON x.tx_id = y.tx_id AND x.column_no < y.column_no GROUP BY ALL"""

"""Transaction ingestion and incremental updates to the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.jobs.analysis import load_exports
from ledgerhound.jobs.history import FeatureStore, HistoryStore
from ledgerhound.operators.features import SENDER_FEATURES
from ledgerhound.plans import sql_parts as sql
from ledgerhound.plans import tables
from ledgerhound.schema import LABEL, ROW_ID, SENDER, STEP
from ledgerhound.sources.csv_files import parse_exports


def load_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the validated, typed history, converting NaN to null and dropping the source system's flag."""
    return tables.history(spark, data_dir)


LOAD_TRANSACTIONS_JOB_SQL = f"SELECT * FROM {sql.HISTORY}"


def load_csv_files_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load typed rows from all valid, labelled CSV exports in the inbox and report rejected files."""
    return load_exports(
        tables.read_raw_table(spark, data_dir, tables.INBOX_TABLE),
        tables.resolve_output_folder(spark, output_dir),
    )


LOAD_CSV_FILES_JOB_SQL = f"""
    {sql.parsed_files_cte("lower(path) LIKE '%.csv'", ["isFraud"])}
    SELECT file_id, row_no, {sql.COLUMNS} FROM accepted_rows"""


def refused_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected CSV exports with their first validation error so that upstream producers can fix them."""
    return parse_exports(
        tables.read_raw_table(spark, data_dir, tables.INBOX_TABLE)
    ).refusals


def merge_feed_into_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored history and return the result with each row's origin."""
    store = HistoryStore(spark, tables.resolve_output_folder(spark, output_dir))
    store.start_from(tables.history(spark, data_dir))
    store.merge(tables.read_feed(spark, data_dir))
    return store.read()


MERGE_FEED_INTO_LOG_SQL = f"""
    SELECT *, CASE
        WHEN tx_id NOT IN (SELECT tx_id FROM txn_feed) THEN 'kept'
        WHEN tx_id NOT IN (SELECT tx_id FROM txn_log) THEN 'inserted'
        ELSE 'replaced' END AS origin
    FROM {sql.MERGED}"""


def refresh_features_incrementally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute features only for senders affected by the feed and return the updated feature table."""
    store = FeatureStore(spark, tables.resolve_output_folder(spark, output_dir))
    store.start_from(tables.history(spark, data_dir))
    store.refresh(tables.read_feed(spark, data_dir))
    return store.read().select(ROW_ID, STEP, SENDER, LABEL, *SENDER_FEATURES)


REFRESH_FEATURES_INCREMENTALLY_SQL = f"""
    SELECT tx_id, step, nameOrig, isFraud, {sql.FEATURE_COLUMNS} FROM {sql.features(sql.MERGED)}"""

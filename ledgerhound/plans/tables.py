"""Readers for the tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.models.scoring import Scorer, load_model
from ledgerhound.schema import FEED, INBOX, SCORES
from ledgerhound.session import new_work_folder
from ledgerhound.sources.transactions import (
    load_transactions,
    read_by_extension,
    deduplicate_transactions,
)
from ledgerhound.streaming.arrivals import MICRO_BATCH_BYTES, parquet_stream

LOG, FEED_TABLE, INBOX_TABLE, SCORES_TABLE, MODEL_TABLE = TABLES = (
    "txn_log",
    "txn_feed",
    "inbox_files",
    "backtest_scores",
    "model_leaves",
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir}/{name}.parquet"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path accessible to all executors."""
    return output_dir or new_work_folder(spark, "output")


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without transforming it."""
    return read_by_extension(spark, table_path(data_dir, name))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled transaction history."""
    return load_transactions(spark, table_path(data_dir, LOG))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction feed, including batch metadata and redelivered duplicates."""
    return load_transactions(spark, table_path(data_dir, FEED_TABLE), labelled=False)


def read_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated feed with the same columns as the transaction history."""
    return deduplicate_transactions(
        read_feed(spark, data_dir).drop("batch_id", "arrived_at")
    )


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled scores of the models under evaluation."""
    return read_raw_table(spark, data_dir, SCORES_TABLE)


def load_saved_model(spark: SparkSession, data_dir: str) -> Scorer:
    """Load the model used by the scoring queries."""
    return load_model(spark, table_path(data_dir, MODEL_TABLE))


def read_feed_stream(
    spark: SparkSession, data_dir: str, max_bytes: int | None = MICRO_BATCH_BYTES
) -> DataFrame:
    """Read the transaction feed as a stream."""
    return parquet_stream(spark, table_path(data_dir, FEED_TABLE), FEED, max_bytes)


def read_inbox_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of inbox files and their contents as a stream."""
    return parquet_stream(spark, table_path(data_dir, INBOX_TABLE), INBOX)


def read_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled scores as a stream."""
    return parquet_stream(spark, table_path(data_dir, SCORES_TABLE), SCORES)

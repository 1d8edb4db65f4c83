"""Column names, schemas and input validation helpers for operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ROW_ID = "tx_id"
FILE_ID = "file_id"
ROW_NO = "row_no"
STEP = "step"
SENDER = "nameOrig"
RECIPIENT = "nameDest"
LABEL = "isFraud"
SOURCE_FLAG = "isFlaggedFraud"

PROBABILITY = "fraud_probability"
PREDICTION = "predicted_isFraud"

MONEY_COLUMNS = (
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
)

# Known transaction types, the types in which fraud occurs, and the maximum amount of a fraudulent transaction.
TRANSACTION_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")
RISKY_TYPES = ("CASH_OUT", "TRANSFER")
AMOUNT_CAP = 10_000_000.0

DEFAULT_SEED = 42

# Transaction schema, with columns in export order.
TRANSACTION = StructType(
    [
        StructField(STEP, LongType()),
        StructField("type", StringType()),
        StructField("amount", DoubleType()),
        StructField(SENDER, StringType()),
        StructField("oldbalanceOrg", DoubleType()),
        StructField("newbalanceOrig", DoubleType()),
        StructField(RECIPIENT, StringType()),
        StructField("oldbalanceDest", DoubleType()),
        StructField("newbalanceDest", DoubleType()),
        StructField(LABEL, IntegerType()),
    ]
)
TRANSACTION_COLUMNS = tuple(TRANSACTION.fieldNames())

FEED = StructType(
    [
        StructField(ROW_ID, LongType()),
        StructField("batch_id", LongType()),
        StructField("arrived_at", TimestampNTZType()),
        *TRANSACTION.fields,
        StructField(SOURCE_FLAG, IntegerType()),
    ]
)

INBOX = StructType(
    [
        StructField("file_id", LongType()),
        StructField("path", StringType()),
        StructField("arrived_at", TimestampNTZType()),
        StructField("content", StringType()),
    ]
)

SCORES = StructType(
    [
        StructField("case_id", LongType()),
        StructField("model_name", StringType()),
        StructField(STEP, LongType()),
        StructField("type", StringType()),
        StructField(LABEL, IntegerType()),
        StructField("score", DoubleType()),
    ]
)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``TypeError`` if ``df`` is not a DataFrame, or ``ValueError`` if a required column is missing."""
    if not isinstance(df, DataFrame):
        raise TypeError(f"Expected a Spark DataFrame, got {type(df).__name__}")
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise ValueError(f"The input lacks the columns {missing_columns}")


def require_numeric(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the given columns is not numeric."""
    non_numeric = [
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    if non_numeric:
        raise ValueError(f"The columns {non_numeric} must be numeric")


def split_columns_by_type(
    df: DataFrame, ignore: Iterable[str] = (ROW_ID,)
) -> tuple[list[str], list[str]]:
    """Return the numeric and categorical column names, each in schema order."""
    ignored = set(ignore)
    fields = [field for field in df.schema if field.name not in ignored]
    numeric = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    return numeric, [field.name for field in fields if field.name not in numeric]

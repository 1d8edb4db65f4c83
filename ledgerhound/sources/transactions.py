"""Transaction loading and validation, shared by all batch jobs."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType, StructField

from ledgerhound.functions import csv_text
from ledgerhound.functions.scalars import named, nan_to_null
from ledgerhound.schema import LABEL, ROW_ID, SOURCE_FLAG, TRANSACTION, require_columns
from ledgerhound.sources import storage
from ledgerhound.sources.file_order import with_file_position

log = logging.getLogger(__name__)

_DECLARED_TYPES = {
    ROW_ID: LongType(),
    **{field.name: field.dataType for field in TRANSACTION},
}


def load_transactions(
    spark: SparkSession, path: str, *, labelled: bool = True
) -> DataFrame:
    """Load a file or directory of CSV (with a header) or Parquet, inferring the format from the path's extension.

    Columns are matched to the transaction schema by name, and unknown columns pass through. NaN becomes null,
    and the source system's fraud flag is dropped. If ``tx_id`` is missing, it is generated from each row's position
    in the input files. Pass ``labelled=False`` for transactions whose label is not known yet.

    Raises:
        FileNotFoundError: The path does not exist.
        ValueError: The extension is neither .csv nor .parquet, or the label column is missing.
    """
    path = str(path)
    raw = read_by_extension(spark, path)
    if labelled:
        require_columns(raw, [LABEL])
    if ROW_ID not in raw.columns:
        raw = with_file_position(raw, ROW_ID).select(ROW_ID, *map(named, raw.columns))
    transactions = conform_to_schema(raw)
    if log.isEnabledFor(logging.INFO):
        log.info("Loaded %d rows from %s", transactions.count(), path)
    return transactions


def read_by_extension(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its stored schema, or CSV as string columns.

    CSV files in a directory must share the same header, and every line must have the same number of fields.
    Use ``ledgerhound.sources.csv_files`` for exports that have differing headers or may be malformed.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"There is no file or folder at {path}")
    extension = posixpath.splitext(path.rstrip("/"))[1].lower()
    pattern = storage.escape_glob(path)
    if extension == ".parquet":
        return spark.read.parquet(pattern)
    if extension == ".csv":
        raw = spark.read.csv(
            pattern, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
        return raw.select(
            *[
                csv_text.cast_field(named(name), StringType()).alias(name)
                for name in raw.columns
            ]
        )
    raise ValueError(f"Cannot load {path}: the extension must be .csv or .parquet")


def conform_to_schema(raw: DataFrame) -> DataFrame:
    """Cast transaction columns to their declared types, convert NaN to null and drop the source system's flag."""
    return raw.select(
        *[
            _conform_column(field).alias(field.name)
            for field in raw.schema
            if field.name != SOURCE_FLAG
        ]
    )


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Deduplicate a batch or stream by transaction id. Rows that share an id are assumed to be identical."""
    return transactions.dropDuplicates([ROW_ID])


def _conform_column(field: StructField) -> Column:
    value = named(field.name)
    target_type = _DECLARED_TYPES.get(field.name, field.dataType)
    if isinstance(field.dataType, StringType) and field.dataType != target_type:
        error = F.raise_error(
            F.concat(
                F.lit(f"{field.name} must be a {target_type.simpleString()}, got: "),
                value,
            )
        )
        return F.when(
            ~csv_text.is_missing(value),
            F.coalesce(csv_text.cast_field(value, target_type), error),
        )
    if field.name in _DECLARED_TYPES and isinstance(
        field.dataType, (DoubleType, FloatType)
    ):
        value = nan_to_null(value)
    return value if field.dataType == target_type else value.cast(target_type)

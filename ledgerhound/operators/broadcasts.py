"""Broadcast join hints based on a DataFrame's measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from ledgerhound.functions.scalars import named
from ledgerhound.operators.skew import get_int_setting

# Session config key and default for the maximum measured size of a broadcast table.
MAX_BROADCAST_BYTES = ("spark.ledgerhound.maxBroadcastBytes", 32 << 20)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, else a sort-merge join. Intended for unique join keys."""
    return F.broadcast(df) if is_broadcastable(df) else df.hint("merge")


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the measured size of ``df`` is within ``MAX_BROADCAST_BYTES``.

    Counts 16 bytes per row and 8 per value, plus the string size of values that are neither numeric nor boolean.
    """
    row_bytes = F.lit(8 * (len(df.columns) + 2)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType)):
            row_bytes += F.zeroifnull(F.octet_length(named(field.name).cast("string")))
    return (df.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= get_int_setting(
        df, MAX_BROADCAST_BYTES
    )

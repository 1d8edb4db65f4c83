"""Compact input vectors that store one index per categorical column.

Spark builds an array for each row and copies it to Python element by element, even though most elements are zero.
The compact form is transferred as plain columns, and each task expands the one-hot encoding a whole batch at a time.

This module is pickled by value and shipped to executors.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compact_inputs(parts: Sequence[Column | tuple[Column, int]]) -> Column:
    """Build a struct from a vector's parts: doubles, and (position, size) pairs for ``one_hot_array``.

    Each field name is suffixed with the size of its part.
    """
    sized_parts = [
        (F.zeroifnull(part[0]), part[1]) if isinstance(part, tuple) else (part, 1)
        for part in parts
    ]
    fields = [
        value.alias(f"part{index}_{size}")
        for index, (value, size) in enumerate(sized_parts)
    ]
    return F.struct(*fields) if fields else F.array().cast("array<double>")


def one_hot_array(position: Column, size: int, element_type: str = "double") -> Column:
    """Return an array of length ``size`` with a 1 at the 1-based ``position``, or all zeros if that is 0 or null."""
    # Every result is a slice of one constant array: a single 1, zero-padded on both sides.
    zeros = F.array_repeat(F.lit(0), size)
    padded_one = F.concat(zeros, F.lit([1]), zeros).cast(f"array<{element_type}>")
    return F.slice(
        padded_one, F.when(position > 0, size + 2 - position).otherwise(1), size
    )


def to_array_column(df: DataFrame, name: str) -> Column:
    """Expand a ``compact_inputs`` column into an array column. Array columns are returned unchanged."""
    data_type = df.schema[name].dataType
    if not isinstance(data_type, StructType):
        return F.col(name)

    def expand_field(field: StructField) -> Column:
        value = F.col(name)[field.name]
        return (
            F.array(value)
            if field.dataType == DoubleType()
            else one_hot_array(value, _parse_size(field.name))
        )

    return F.concat(*map(expand_field, data_type))


def to_matrix(inputs: pa.Array) -> np.ndarray:
    """Convert a batch of arrays or ``compact_inputs`` structs to a (row, feature) matrix. Runs on executors."""
    if not pa.types.is_struct(inputs.type):
        values = inputs.flatten().to_numpy()
        return values.reshape(len(inputs), len(values) // max(1, len(inputs)))

    def expand_field(field: pa.Field, part: pa.Array) -> np.ndarray:
        values = part.to_numpy()[None]
        return (
            values
            if field.type == pa.float64()
            else values == np.arange(1, _parse_size(field.name) + 1)[:, None]
        )

    return np.concatenate(
        list(map(expand_field, inputs.type, inputs.flatten())), dtype=float
    ).T


def _parse_size(name: str) -> int:
    return int(name.rpartition("_")[2])

"""Column expressions for arrays."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_count_at_most(
    df: DataFrame, name: str, sorted_array: Column, value: Column, max_size: int
) -> DataFrame:
    """Add a column counting elements <= ``value`` in an ascending array of up to ``max_size``; 0 for null input.

    Uses an unrolled binary search with one projection per iteration. Projections benefit from code generation,
    whereas a lambda would be interpreted at several times the cost. The result is emitted through a generator
    as an optimization barrier. Otherwise, a join or filter on the count would cause the optimizer to inline
    the projections into a single exponentially large expression.
    """
    position = F.col("_found")
    df = df.withColumns({"_sought": value, "_found": F.lit(0)})
    for power in reversed(range(max_size.bit_length())):
        stride = 1 << power
        can_advance = F.col("_sought") >= F.get(sorted_array, position + (stride - 1))
        df = df.withColumn(
            "_found", F.when(can_advance, position + stride).otherwise(position)
        )
    return df.select("*", explode_records([{name: position}])).drop("_sought", "_found")


def string_array(values: Iterable[str]) -> Column:
    """Build an array literal of arbitrary strings, avoiding the per-element JVM calls that ``lit`` makes."""
    literals = ", ".join(f"X'{value.encode().hex()}'" for value in values)
    return F.expr(f"array({literals})").cast("array<string>")


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator that explodes each input row into one row per record. Values are columns or literals."""
    return F.inline(
        F.array(
            *[
                F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
                for record in records
            ]
        )
    )
